"""Lexicon-based compound sentiment, evaluated per row in the JVM.

The score follows the rule set of Hutto and Gilbert, "VADER: A Parsimonious
Rule-based Model for Sentiment Analysis of Social Media Text" (ICWSM 2014):

* tokens are the whitespace-separated words, with outer punctuation removed
  unless that leaves two characters or fewer (so ":)" survives);
* each sentiment word contributes its lexicon valence, plus a capitals boost
  when it is written in capitals and the text is not all capitals;
* boosters and dampeners in the three preceding tokens add their scalar
  (sign-matched to the word, scaled by 1, 0.95, 0.9 with distance);
* each negation in the three preceding tokens multiplies by -0.74;
* after a contrastive "but", words weigh 1.5 times, before it 0.5 times;
* the sum gets an emphasis for '!' (0.292 each, up to 4) and for more than
  one '?' (0.18 each, 0.96 beyond 3), towards its sign;
* the compound is sum / sqrt(sum^2 + 15), clamped to [-1, 1], 4 decimals.

The lexicon is a table (token, valence, kind: word, booster, negation,
contrast); multi-word booster entries ("kind of") are matched as bigrams. It
becomes part of the plan, so scoring needs no join or shuffle, and the cost of
a word does not depend on the lexicon's size.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.lookup import word_lookup
from ..functions.text import WS

# Punctuation stripped from word edges (Python's string.punctuation).
_PUNCT = r"""[!"#$%&'()*+,\-./:;<=>?@\[\\\]^_`{|}~]"""


@dataclass(frozen=True)
class SentimentParams:
    caps_boost: float = 0.733
    negation_scalar: float = -0.74
    booster_decay: tuple[float, float, float] = (1.0, 0.95, 0.9)
    before_but: float = 0.5
    after_but: float = 1.5
    exclamation: float = 0.292
    max_exclamations: int = 4
    question: float = 0.18
    max_question_boost: float = 0.96
    alpha: float = 15.0


def lexicon_lookup(lexicon: DataFrame) -> Callable[[Column], Column]:
    """A function from a lower-case token to its (kind, valence) in a lexicon table.

    Tokens must be unique when lower-cased; NULL tokens are left out.
    """
    rows = lexicon.select(F.lower("token").alias("token"), "valence", "kind").filter(F.col("token").isNotNull()).collect()
    entries = {r["token"]: {"kind": r["kind"], "valence": r["valence"]} for r in rows}
    if len(entries) < len(rows):
        raise ValueError("the lexicon lists a token more than once")
    return word_lookup(entries, "struct<kind:string,valence:double>")


def _at(arr: Column, i: Column) -> Column:
    return F.get(arr, i)


def score_sentiment(df: DataFrame, lexicon: DataFrame | Callable[[Column], Column], text: str = "comment_en",
                    out: str = "sentiment_score", params: SentimentParams = SentimentParams()) -> DataFrame:
    """Add ``out``: the compound score in [-1, 1] of ``text`` (NULL scored as '').

    ``lexicon`` is the lexicon table or what ``lexicon_lookup`` made of it (a
    stream does that once, not per micro-batch). The work is staged
    in temporary columns so every intermediate array is computed once per
    row; all of it runs in the JVM.
    """
    p = params
    entry_of = lexicon if callable(lexicon) else lexicon_lookup(lexicon)
    edge = f"^{_PUNCT}+|{_PUNCT}+$"
    t = F.coalesce(F.col(text), F.lit(""))
    staged = df.withColumn("_sx_text", t).withColumn(
        "_sx_tok", F.transform(
            F.filter(F.split(F.col("_sx_text"), f"{WS}+"), lambda w: w != ""),
            lambda w: F.when(F.length(F.regexp_replace(w, edge, "")) <= 2, w)
            .otherwise(F.regexp_replace(w, edge, ""))))
    n = F.size(F.col("_sx_tok"))
    tok = F.col("_sx_tok")

    def token_entries(w: Column, i: Column) -> Column:
        # The lexicon entries of the token and of the two-word phrase it ends.
        low = F.lower(w)
        phrase = F.when(i > 0, F.concat(F.lower(_at(tok, i - 1)), F.lit(" "), low))
        return F.struct(entry_of(low).alias("own"), entry_of(phrase).alias("phrase"),
                        ((w == F.upper(w)) & (w != low)).alias("caps"))

    def token_info(x: Column) -> Column:
        # Phrases are boosters, and go before the token's own entry.
        entry = F.when(x["phrase"]["kind"] == "booster", x["phrase"]).otherwise(x["own"])
        return F.struct(entry["kind"].alias("kind"), entry["valence"].alias("val"), x["caps"].alias("caps"))

    staged = (staged
              .withColumn("_sx_idx", F.when(n > 0, F.sequence(F.lit(0), n - 1))
                          .otherwise(F.array().cast("array<int>")))
              .withColumn("_sx_info", F.transform(F.transform(tok, token_entries), token_info)))
    staged = (staged
              .withColumn("_sx_capdiff", F.exists("_sx_info", lambda x: x["caps"])
                          & ~F.forall("_sx_info", lambda x: x["caps"]))
              .withColumn("_sx_but", F.array_position(
                  F.transform("_sx_info", lambda x: x["kind"]), "contrast") - 1))
    info, capdiff, but_at = F.col("_sx_info"), F.col("_sx_capdiff"), F.col("_sx_but")

    def contribution(i: Column) -> Column:
        me = _at(info, i)
        v0 = me["val"]
        sign = F.when(v0 < 0, F.lit(-1.0)).otherwise(F.lit(1.0))
        caps_boost = F.when(me["caps"] & capdiff, sign * p.caps_boost).otherwise(0.0)
        boosts = F.lit(0.0)
        negations = F.lit(0)
        for k, decay in enumerate(p.booster_decay, start=1):
            other = _at(info, i - k)
            is_booster = (i - k >= 0) & (other["kind"] == "booster")
            boost = (other["val"] * sign
                     + F.when(other["caps"] & capdiff, sign * p.caps_boost).otherwise(0.0)) * decay
            boosts = boosts + F.when(is_booster, boost).otherwise(0.0)
            negations = negations + F.when((i - k >= 0) & (other["kind"] == "negation"), 1).otherwise(0)
        but_factor = (F.when(but_at < 0, F.lit(1.0)).when(i < but_at, F.lit(p.before_but))
                      .when(i > but_at, F.lit(p.after_but)).otherwise(F.lit(1.0)))
        v = (v0 + caps_boost + boosts) * F.pow(F.lit(p.negation_scalar), negations) * but_factor
        return F.when((me["kind"] == "word") & v0.isNotNull(), v).otherwise(F.lit(0.0))

    # Only sentiment-word positions contribute; the others are skipped early.
    words_at = F.filter("_sx_idx", lambda i: _at(info, i)["kind"] == "word")
    staged = staged.withColumn("_sx_total", F.aggregate(
        words_at, F.lit(0.0).cast("double"), lambda acc, i: acc + contribution(i)))
    txt = F.col("_sx_text")
    bangs = F.least(F.length(txt) - F.length(F.replace(txt, F.lit("!"), F.lit(""))),
                    F.lit(p.max_exclamations))
    questions = F.length(txt) - F.length(F.replace(txt, F.lit("?"), F.lit("")))
    q_boost = (F.when(questions <= 1, F.lit(0.0))
               .when(questions <= 3, questions * p.question).otherwise(F.lit(p.max_question_boost)))
    staged = staged.withColumn("_sx_emph", bangs * p.exclamation + q_boost)
    total, emph = F.col("_sx_total"), F.col("_sx_emph")
    staged = staged.withColumn(
        "_sx_sum", F.when(total > 0, total + emph).when(total < 0, total - emph).otherwise(total))
    s_ = F.col("_sx_sum")
    compound = s_ / F.sqrt(s_ * s_ + F.lit(p.alpha))
    staged = staged.withColumn(out, F.round(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), compound)), 4))
    return staged.drop(*[c for c in staged.columns if c.startswith("_sx_")])

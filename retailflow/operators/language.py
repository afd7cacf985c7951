"""Language detection as Spark expressions.

The detector is a small, explainable rule set evaluated per row inside the
JVM (no Python, no shuffle):

1. Writing system. Letters are counted per Unicode script. Kana means
   Japanese, Han without kana Chinese, then Arabic, Devanagari (Hindi),
   Cyrillic (Russian), Hangul, Greek, Hebrew and Thai, whenever that script
   has more letters than the Latin script.
2. Latin-script text is decided by votes of common function words; each
   occurrence of a listed word votes for the languages listing it. Ties go
   to the earlier language in ``LATIN_ORDER``. No vote means no answer.

The result is then resolved to a supported code (unknown -> 'en').
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.lang import resolve_lang
from ..functions.lookup import word_lookup
from ..functions.text import normalize_comment

# Frequent function words (articles, copulas, negations, conjunctions,
# prepositions, pronouns) of the Latin-script languages, lower case.
FUNCTION_WORDS = {
    "en": "the a an and or is are was were be been am it its this that these those of to in "
          "for with on at but not no very so too i my me we our you your they them have has "
          "had do does did don't doesn't isn't wasn't never would will can could should",
    "fr": "le la les l un une des du de d et ou est sont était été très pas ne n je j il elle "
          "nous vous ils elles ce cette ces c qui que qu mais pour avec sur sans au aux mon ma "
          "mes son sa ses bien trop aussi y en",
    "es": "el la los las un una unos unas y o es son era fue muy no ni de del que en por con "
          "sin pero para lo le les está están estaba mi mis al se su sus este esta eso también",
    "pt": "o a os as um uma uns umas e ou é são era foi muito não de do da dos das que em no "
          "na nos nas com sem mas para pelo pela meu minha está estão estava se ao aos seu sua "
          "também",
    "it": "il lo la i gli le un una uno e o è sono era molto non di del della dei delle che in "
          "con senza ma per mi ho ha questo questa troppo anche al alla nel nella",
    "de": "der die das den dem des ein eine einen einem und oder ist sind war waren sehr nicht "
          "kein keine mit aber zu ich es für auf im ohne auch wir sie",
    "nl": "het de een en of is zijn was waren zeer erg niet geen van met maar voor ik te op "
          "ook dat wij",
}
LATIN_ORDER = ("en", "fr", "es", "de", "it", "pt", "nl")

# (code, Java regex class) per non-Latin script, checked in this order.
SCRIPTS = (
    ("ar", r"\p{IsArabic}"),
    ("hi", r"\p{IsDevanagari}"),
    ("ru", r"\p{IsCyrillic}"),
    ("ko", r"\p{IsHangul}"),
    ("el", r"\p{IsGreek}"),
    ("he", r"\p{IsHebrew}"),
    ("th", r"\p{IsThai}"),
)


def _count(text: Column, char_class: str) -> Column:
    return F.length(F.regexp_replace(text, f"[^{char_class}]", ""))


def _votes_of() -> Callable[[Column], Column]:
    voters: dict[str, list[str]] = {}
    for lang in LATIN_ORDER:
        for word in FUNCTION_WORDS[lang].split():
            voters.setdefault(word, [])
            if lang not in voters[word]:
                voters[word].append(lang)
    return word_lookup(voters, "array<string>")


def detect_language(df: DataFrame, text: str = "text", out: str = "lang") -> DataFrame:
    """Add ``out``: the resolved language of ``text`` (already normalised).

    Blank text is 'en'; otherwise the detector's answer resolved to a
    supported code, with undecided and unsupported languages as 'en'.
    The answer depends on the text alone, so equal texts get equal codes.
    Intermediate results are staged in temporary columns, so each is
    computed once per row.
    """
    return with_detected_language(df, text, "_dl_raw").withColumn(
        out, F.when(normalize_comment(F.col(text)) == "", F.lit("en"))
        .otherwise(resolve_lang(F.col("_dl_raw")))).drop("_dl_raw")


def with_detected_language(df: DataFrame, text: str = "text", out: str = "detected") -> DataFrame:
    """Add ``out``: the detector's raw answer (NULL when undecided)."""
    t = F.col(text)
    votes_of = _votes_of()
    # Two passes over the full text: Latin letters, and the letters of every
    # other script (usually none). Per-script counts then scan only the
    # latter, which is short.
    other = F.col("_dl_other")
    counts = [F.length(F.regexp_replace(t, r"\P{IsLatin}", "")).alias("latin"),
              _count(other, r"\p{IsHiragana}\p{IsKatakana}").alias("kana"),
              _count(other, r"\p{IsHan}").alias("han")]
    counts += [_count(other, cls).alias(code) for code, cls in SCRIPTS]
    staged = (df.withColumn("_dl_other", F.regexp_replace(t, r"[\P{L}\p{IsLatin}]", ""))
              .withColumn("_dl_n", F.struct(*counts))
              .withColumn("_dl_words", F.split(F.lower(t), r"[^\p{L}']+")))
    staged = staged.withColumn("_dl_tokens", F.flatten(F.transform(
        "_dl_words", lambda w: F.when(votes_of(w).isNotNull(), F.array(w))
        .otherwise(F.split(w, "'")))))
    staged = staged.withColumn("_dl_votes", F.flatten(F.transform(
        "_dl_tokens", lambda w: F.coalesce(votes_of(w), F.array().cast("array<string>")))))
    votes = F.col("_dl_votes")

    def votes_for(lang: str) -> Column:
        return F.size(F.filter(votes, lambda v: v == F.lit(lang)))

    staged = staged.withColumn("_dl_best", F.greatest(*[
        F.struct(votes_for(lang).alias("n"), F.lit(-i).alias("order"), F.lit(lang).alias("lang"))
        for i, lang in enumerate(LATIN_ORDER)]))
    n, best = F.col("_dl_n"), F.col("_dl_best")
    latin = n["latin"]
    result = (F.when((n["kana"] > 0) & (n["kana"] + n["han"] > latin), F.lit("ja"))
              .when(n["han"] > latin, F.lit("zh")))
    for code, _ in SCRIPTS:
        result = result.when(n[code] > latin, F.lit(code))
    result = result.when((latin > 0) & (best["n"] > 0), best["lang"])
    return (staged.withColumn(out, result)
            .drop("_dl_other", "_dl_n", "_dl_words", "_dl_tokens", "_dl_votes", "_dl_best"))

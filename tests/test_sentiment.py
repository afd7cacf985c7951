"""The Spark sentiment scorer against a direct Python version of the same rules."""

from __future__ import annotations

import math
import random
import string
import time

import pytest

from retailflow.operators.sentiment import SentimentParams, score_sentiment

# A small made-up lexicon in the table's shape.
LEXICON = [("good", 1.9, "word"), ("bad", -2.5, "word"), ("great", 3.1, "word"), ("hate", -2.7, "word"),
           (":)", 2.0, "word"), ("\U0001F44D", 0.6, "word"), ("very", 0.293, "booster"),
           ("slightly", -0.293, "booster"), ("kind of", -0.293, "booster"), ("not", None, "negation"),
           ("never", None, "negation"), ("but", None, "contrast")]
FILLER = ["the", "box", "service", "it", "was", "and", "kind", "of", "Is"]


def python_score(text: str, p: SentimentParams = SentimentParams()) -> float:
    lex = {t: (v, k) for t, v, k in LEXICON}
    tokens = []
    for w in (text or "").split():
        stripped = w.strip(string.punctuation)
        tokens.append(w if len(stripped) <= 2 else stripped)
    low = [t.lower() for t in tokens]
    caps = [t.isupper() for t in tokens]
    cap_diff = any(caps) and not all(caps)
    kinds, vals = [], []
    for i, w in enumerate(low):
        big = lex.get(low[i - 1] + " " + w) if i > 0 else None
        if big and big[1] == "booster":
            kinds.append("booster"), vals.append(big[0])
        else:
            entry = lex.get(w)
            kinds.append(entry[1] if entry else None), vals.append(entry[0] if entry else None)
    but = kinds.index("contrast") if "contrast" in kinds else -1
    total = 0.0
    for i, k in enumerate(kinds):
        if k != "word" or vals[i] is None:
            continue
        v0 = vals[i]
        sign = -1.0 if v0 < 0 else 1.0
        v = v0 + (sign * p.caps_boost if caps[i] and cap_diff else 0.0)
        negs = 0
        for d, decay in enumerate(p.booster_decay, start=1):
            j = i - d
            if j < 0:
                continue
            if kinds[j] == "booster":
                v += (vals[j] * sign + (sign * p.caps_boost if caps[j] and cap_diff else 0.0)) * decay
            if kinds[j] == "negation":
                negs += 1
        v *= p.negation_scalar ** negs
        if but >= 0:
            v *= p.before_but if i < but else p.after_but if i > but else 1.0
        total += v
    bangs = min(text.count("!"), p.max_exclamations)
    q = text.count("?")
    emph = bangs * p.exclamation + (0.0 if q <= 1 else q * p.question if q <= 3 else p.max_question_boost)
    s = total + emph if total > 0 else total - emph if total < 0 else total
    return round(max(-1.0, min(1.0, s / math.sqrt(s * s + p.alpha))), 4)


def random_text(rng: random.Random) -> str:
    words = [t for t, _, _ in LEXICON] + FILLER
    out = []
    for _ in range(rng.randint(0, 12)):
        w = rng.choice(words)
        w = w.upper() if rng.random() < 0.15 else w
        w = w + rng.choice(["", "", ",", "!", "?", "."])
        out.append(w)
    return rng.choice([" ", "  ", "\t"]).join(out)


def test_scores_match_the_direct_rules(spark):
    rng = random.Random(7)
    texts = [random_text(rng) for _ in range(400)] + ["", "GOOD", "not good", "very good but bad!!!",
                                                       "kind of good", "never not good", ":) :)", None]
    lexicon = spark.createDataFrame(LEXICON, "token string, valence double, kind string")
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, comment_en string")
    got = {r["id"]: r["sentiment_score"] for r in score_sentiment(df, lexicon).collect()}
    for i, t in enumerate(texts):
        assert math.isclose(got[i], python_score(t or ""), abs_tol=1e-4), (t, got[i])
        assert -1.0 <= got[i] <= 1.0


def test_rule_directions(spark):
    lexicon = spark.createDataFrame(LEXICON, "token string, valence double, kind string")
    texts = ["good", "very good", "not good", "good!", "good but bad", "bad but good"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, comment_en string")
    s = [r["sentiment_score"] for r in score_sentiment(df, lexicon).orderBy("id").collect()]
    assert s[1] > s[0] > 0 and s[2] < 0 and s[3] > s[0] and s[4] < 0 < s[5]


def test_cost_does_not_grow_with_the_lexicon(spark):
    rng = random.Random(3)
    texts = [(i, " ".join(random_text(rng) for _ in range(30))) for i in range(2000)]
    df = spark.createDataFrame(texts, "id int, comment_en string")
    more = LEXICON + [(f"word{i}", 1.0, "word") for i in range(7500)]

    def scored(entries):
        rows = score_sentiment(df, spark.createDataFrame(entries, "token string, valence double, kind string"))
        rows.collect()  # compiles the plan
        began = time.perf_counter()
        return rows.collect(), time.perf_counter() - began

    (small, small_s), (large, large_s) = scored(LEXICON), scored(more)
    assert small == large
    assert large_s < 5 * small_s + 1


def test_repeated_token_is_refused(spark):
    lexicon = spark.createDataFrame([("good", 1.9, "word"), ("Good", 1.0, "word")], "token string, valence double, kind string")
    with pytest.raises(ValueError, match="more than once"):
        score_sentiment(spark.createDataFrame([("good",)], "comment_en string"), lexicon)

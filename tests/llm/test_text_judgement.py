"""Benchmark overlap, nearest vectors, quality, scoring and tool calls on small rows."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from retailflow.llm.decontamination import drop_contaminated, find_benchmark_text, words_hit
from retailflow.llm.lm_scoring import score_documents
from retailflow.llm.nearest import nearest_vectors
from retailflow.llm.quality import judge_documents
from retailflow.llm.tool_calls import link_tool_calls

ITEM = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda"


def test_benchmark_windows_are_found_word_by_word(spark):
    items = spark.createDataFrame([(1, ITEM), (2, "Short one"), (3, None), (4, "?!"), (5, ITEM)], "item_id long, text string")
    texts = ["x " + ITEM.upper().replace(" ", ", ") + " y", " ".join(ITEM.split()[:10]), " ".join(ITEM.split()[:9]),
             "a short-one, short one", None, "", "shortone"]
    docs = spark.createDataFrame([(i, t, "w") for i, t in enumerate(texts)], "doc_id long, text string, words string")
    found = find_benchmark_text(docs, items).select("doc_id", "n_words", words_hit(F.col("spans")), F.array_sort("items")).collect()
    assert sorted(map(tuple, found)) == [
        (0, 13, 11, [1, 5]), (1, 10, 10, [1, 5]), (2, 9, 0, None), (3, 5, 4, [2]), (4, 0, 0, None), (5, 0, 0, None), (6, 1, 0, None)]
    clean = drop_contaminated(docs, items)
    assert clean.columns == docs.columns and {r.doc_id for r in clean.collect()} == {2, 4, 5, 6}
    assert drop_contaminated(docs, items.limit(0)).count() == len(texts)


@pytest.mark.parametrize("relax,least", [(1.0, 1.0), (1.2, 0.9)])
def test_nearest_against_all_pairs(spark, monkeypatch, relax, least):
    monkeypatch.setattr("retailflow.llm.nearest.SHARD_VECTORS", 400)
    monkeypatch.setattr("retailflow.llm.nearest.BLOCK_QUERIES", 10)
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(1500, 8)).round(3)
    vectors[100:400] = vectors[100]  # many copies of one vector
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(2000, None), (2050, [0.0] * 8), (2100, [float("nan")] * 8), (2150, [None] * 8), (2200, []), (2250, [1.0, 2.0])]
    found = nearest_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"), F.col("vec_id") % 50 == 0, 5, relax)
    got = {}
    for row in found.orderBy("query_id", "rank").collect():
        got.setdefault(row.query_id, []).append(row.vec_id)
    unit, hits = vectors / np.linalg.norm(vectors, axis=1, keepdims=True), 0
    for query in range(0, 1500, 50):
        scores = (unit @ unit[query]).round(12)
        scores[query] = -2
        hits += len(set(np.lexsort((np.arange(1500), -scores))[:5].tolist()) & set(got[query]))
    assert set(got) == set(range(0, 1500, 50)) and hits >= least * 150


def test_parallel_vectors_are_ties(spark):
    rows = [(i, [float(length), 2.0 * length]) for i, length in enumerate([1, 12, 11, 3, 7, 0.1, 5, 9, 13, 6, 1e6, 1 / 3, 1])]
    found = nearest_vectors(spark.createDataFrame([*rows, (20, [1.0, 0.0])], "vec_id long, embedding array<double>"),
                            F.col("vec_id") == 0, 5, 1.2).orderBy("rank").collect()
    assert [(row.vec_id, round(row.score, 12)) for row in found] == [(i, 1.0) for i in range(1, 6)]


def test_no_vectors(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<double>")
    assert nearest_vectors(empty, F.col("vec_id") % 50 == 0, 5, 1.2).count() == 0


def _made_up(kind: str, seed: int) -> str:
    """Made-up text of ordinary words, with marks or insults mixed in for the bad kinds."""
    rng = random.Random(seed)
    words = rng.choices("the river runs past old houses and green fields where people walk at noon".split(), k=60)
    extra = {"good": "", "marks": "$$$ &&& ###", "toxic": "loser idiot"}[kind].split()
    return " ".join(rng.sample(words + extra, len(words) + len(extra)))


def test_quality_on_documents_held_out(spark):
    kinds = ["good", "good", "marks", "toxic"]
    docs = [(i, _made_up(kinds[i % 4], i), None if i % 9 == 0 else f"s{i % 3}", "en", 1.0) for i in range(600)] + [(900, None, "s1", None, 1.0)]
    docs = spark.createDataFrame(docs, "doc_id long, text string, source string, lang string, evidence double")
    labels = spark.createDataFrame([(i, i % 4 < 2) for i in range(300)] + [(301, None)], "doc_id long, good boolean")
    judged = {r.doc_id: r.keep for r in judge_documents(docs, labels, "source", "lang").collect()}
    assert len(judged) == 601 and sum(judged[i] == (i % 4 < 2) for i in range(300, 600)) >= 290
    assert judge_documents(docs, labels.limit(0), "source", "lang").count() == 601
    assert judge_documents(docs.limit(0), labels, "source", "lang").count() == 0


def test_sparse_sites_are_shrunk_towards_all(spark):
    docs = [(i, _made_up("good" if i % 10 else "marks", i), "large", "en") for i in range(400)]
    docs += [(1000 + i, _made_up("marks", i), "bad", "en") for i in range(200)] + [(2000, _made_up("marks", 7), "tiny", "en")]
    labels = spark.createDataFrame([(d[0], d[0] < 1000 and d[0] % 10 > 0) for d in docs], "doc_id long, good boolean")
    judged = judge_documents(spark.createDataFrame(docs, "doc_id long, text string, source string, lang string"), labels, "source", "lang")
    share = {r.doc_id: r.site_share for r in judged.collect()}
    assert share[1000] < share[2000] < share[1]


def test_documents_like_the_target_score_lower(spark):
    rng = random.Random(2)
    kinds = ["sun moon star sky cloud rain".split(), "tax form law code rule fee".split()]
    docs = [(i, " ".join(rng.choices(kinds[i % 2], k=50))) for i in range(200)] + [(500, None), (501, "")]
    target = spark.createDataFrame([(i,) for i in range(0, 100, 2)] + [(0,), (None,)], "doc_id long")
    scored = {r.doc_id: r.score for r in score_documents(spark.createDataFrame(docs, "doc_id long, text string"), target).collect()}
    assert scored[500] is None and scored[501] is None
    assert max(scored[i] for i in range(100, 200, 2)) < min(scored[i] for i in range(101, 200, 2))


def test_losses_come_from_exact_counts(spark, monkeypatch):
    monkeypatch.setattr("retailflow.llm.lm_scoring.BLOCK_BYTES", 50_000)
    rng = random.Random(3)
    big = 2 ** 60 + 1
    docs = [(big + i, "".join(rng.choices("abcdefghijklmnopqrstuvwxyz é", k=4000))) for i in range(60)]
    docs += [(big, "the first id again"), (None, "no id"), (None, None)]
    target = [big + i for i in range(0, 60, 3)]

    def grams(text):
        data = bytes(4) + (text or "").encode()
        return [data[i:i + 5] for i in range(len(data) - 4)]

    models = []
    for texts in ([t for i, t in docs if i in target], [t for _, t in docs]):
        whole = Counter(gram for text in texts for gram in grams(text))
        context = Counter()
        for gram, count in whole.items():
            context[gram[:4]] += count
        models.append((whole, context, whole.total()))
    expected = [(i, len(grams(t)), *(
        sum(math.log((context[g[:4]] / n + 256 * 5e-9) / (whole[g] / n + 5e-9)) for g in grams(t)) / len(grams(t)) if t else None
        for whole, context, n in models)) for i, t in docs]
    scored = score_documents(spark.createDataFrame(docs, "doc_id long, text string").repartition(3),
                             spark.createDataFrame([(i,) for i in target], "doc_id long"))
    got = [tuple(r)[:4] for r in scored.collect()]
    assert len(got) == len(expected)
    for row, wanted in zip(*(sorted(rows, key=lambda r: (r[0] or 0, r[1])) for rows in (got, expected))):
        assert row[:2] == wanted[:2] and row[2:] == (pytest.approx(wanted[2:], rel=1e-9) if wanted[1] else (None, None))


def test_tool_calls_are_linked_ordered_and_checked(spark):
    rows = [  # a made-up chat
        (1, 1, "user", "weather?", None, None, None),
        (1, 2, "call", '{"b": 1, "place":"Rome"}', "c2", "weather", ["c1"]),
        (1, 3, "tool", "12 degrees", "c2", None, None),
        (1, 4, "call", '{"place": "Rome"}', "c1", "weather", []),
        (1, 5, "tool", "found", "c1", None, None),
        (1, 6, "tool", "lost", "c9", None, None),
        (1, 7, "call", "[1]", "c3", "weather", ["c4"]), (1, 8, "call", '{"place":1}', "c4", "weather", ["c3"]),
        (1, 9, "call", "{}", None, "other", None), (None, None, None, None, None, None, None)]
    messages = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, call_id string, tool string, uses array<string>")
    schemas = spark.createDataFrame([("weather", {"place": "string"}, ["place"])], "tool string, fields map<string,string>, required array<string>")
    linked = link_tool_calls(messages, schemas).where("conv_id = 1").orderBy("place", "step", "turn").collect()
    assert [r.turn for r in linked][:5] == [1, 4, 5, 2, 3]
    problems = {r.turn: r.problems for r in linked}
    assert problems == {1: [], 2: ["unknown argument b"], 3: [], 4: [], 5: [], 6: ["no call"],
                        7: ["arguments are not one JSON object", "circular use", "no result"],
                        8: ["circular use", "no result", "wrong kind of argument place"], 9: ["no result", "unknown tool"]}
    assert linked[3].line == '{"arguments":{"b":1,"place":"Rome"},"call_id":"c2","role":"call","tool":"weather"}'
    assert link_tool_calls(messages.limit(0), schemas).count() == 0

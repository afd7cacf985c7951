"""Line removal and near-copy groups against plain Python versions of their rules."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from retailflow.llm import components, jaccard_join
from retailflow.llm.components import connected_components
from retailflow.llm.jaccard_join import links_within, signatures, similar_groups
from retailflow.llm.line_dedup import drop_repeated_lines
from retailflow.llm.storage import stored

DOCS = "doc_id long, text string, doc_count int, key string"


def table(spark, texts):
    """Documents with two extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, text, 1, "x") for i, text in enumerate(texts)], DOCS).repartition(3)


def test_lines_repeated_in_enough_documents_go(spark):
    texts = ["One\n two \nthree", "ONE\t\nTwo\n\n", "one\nOne\nfour", None, "", "É\né", "\n \n", "two"]
    rows = {r.doc_id: r for r in drop_repeated_lines(table(spark, texts), min_documents=3, keep_first=False).collect()}
    assert {i: r.text for i, r in rows.items()} == {
        0: "three", 1: "\n", 2: "four", 3: "", 4: "", 5: "É\né", 6: "\n \n", 7: ""}
    assert [(rows[i].n_lines, rows[i].n_dropped) for i in (0, 1, 2, 3, 7)] == [(3, 2), (4, 2), (3, 2), (1, 0), (1, 1)]


def test_first_occurrence_can_stay(spark):
    texts = ["a\nb\na", "a\nc", "A", "d"]
    rows = drop_repeated_lines(table(spark, texts), min_documents=2, keep_first=True).collect()
    assert {r.doc_id: r.text for r in rows} == {0: "a\nb", 1: "c", 2: "", 3: "d"}


def test_lines_of_rows_without_or_with_repeated_ids(spark):
    rows = [(None, "a\nb"), (None, "a\nc"), (5, "a\nd"), (5, "d\ne"), (6, "e"), (2 ** 60 + 1, "a")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    for keep_first, texts in ((False, ["b", "c", "", "", "", ""]), (True, ["b", "c", "a\nd", "d\ne", "", ""])):
        found = drop_repeated_lines(table, min_documents=2, keep_first=keep_first).collect()
        assert sorted((str(r.doc_id), r.text) for r in found) == sorted((str(doc_id), text) for (doc_id, _), text in zip(rows, texts))


def test_a_line_in_most_documents_and_a_long_text(spark):
    texts = [f"common\nown {i}" for i in range(2000)] + ["\n".join(f"line {i}" for i in range(50_000)) + "\ncommon"]
    rows = {r.doc_id: r for r in drop_repeated_lines(table(spark, texts), min_documents=10, keep_first=False).collect()}
    assert all(rows[i].text == text.replace("common\n", "").removesuffix("\ncommon") for i, text in enumerate(texts))


def test_empty_tables(spark):
    empty = spark.createDataFrame([], DOCS)
    assert drop_repeated_lines(empty, 2, True).count() == 0
    assert similar_groups(empty, 3, 90).count() == 0


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 30)] + [(7, 7)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "node long, other long")).collect()}
    assert found == {**{i: 0 for i in range(41)}, **{100 + i: 100 for i in range(30)}}


def test_grouping_broadcasts_no_part_of_the_graph(spark, monkeypatch):
    plans = []

    def noted(df, name):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return stored(df, name)

    monkeypatch.setattr(components, "stored", noted)
    edges = spark.range(40).selectExpr("id AS node", "id + 1 AS other")
    assert {r.component for r in connected_components(edges).collect()} == {0}
    members = stored(edges.selectExpr("node AS doc_id", "node % 7 AS cluster", "other AS n_shingles"), "test_members")
    noted(jaccard_join._blocks(members), "test_blocks")
    assert len(plans) > 3 and not any("Broadcast" in plan for plan in plans)


@pytest.mark.parametrize("percent", [80, 90])
def test_similar_sets_share_a_signature(percent):
    rng = np.random.default_rng(percent)
    tried = 0
    for _ in range(1500):
        size = int(rng.integers(2, 300))
        pool = rng.integers(0, 2 ** 63, size * 2, dtype=np.uint64)
        changes = size * (100 - percent) // 100 + 1
        a = np.unique(pool[:size])
        b = np.unique(np.concatenate([pool[int(rng.integers(0, changes)):size], pool[size:size + int(rng.integers(0, changes))]]))
        shared, union = len(np.intersect1d(a, b)), len(np.union1d(a, b))
        if shared < union and 100 * shared >= percent * union:
            tried += 1
            (own, needs), (other, _) = signatures(a, percent), signatures(b, percent)
            common, band = np.isin(own, other), own & np.uint64(127)
            assert any(common[band == i].sum() >= needs[band == i].max() for i in np.unique(band))
    assert tried > 300


def test_links_across_two_blocks_only():
    sets = [np.arange(20, dtype=np.uint64) + np.uint64(i % 2) for i in range(4)]
    assert all({x, y} & {0, 1} and {x, y} & {2, 3} for x, y in links_within(sets, [0, 0, 1, 1], 90))


def _expected_groups(texts, words, percent):
    sets = []
    for text in texts:
        tokens = (text or "").lower().split()
        size = min(words, len(tokens))
        sets.append({tuple(tokens[i:i + size]) for i in range(len(tokens) - size + 1)} if tokens else set())
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return [(i, len(s), group[i]) for i, s in enumerate(sets)]


def test_groups_match_all_pairs(spark, monkeypatch):
    random.seed(5)
    vocabulary = [f"w{i}" for i in range(300)]
    texts = [None, "", "  \n", "a", "A", "a b", "b a", "a b a b a b a b"]
    for _ in range(25):
        base = random.choices(vocabulary, k=random.choice([4, 12, 60, 200]))
        for _ in range(random.choice([1, 2, 6])):
            copy = base[:]
            for _ in range(random.choice([0, 1, 2, 4])):
                copy[random.randrange(len(copy))] = random.choice(vocabulary)
            texts.append(" ".join(copy))
    for block in (1_000_000, 150):  # all clusters in one block, then large ones cut into many
        monkeypatch.setattr("retailflow.llm.jaccard_join.BLOCK_SHINGLES", block)
        for words, percent in ((3, 90), (5, 80)):
            rows = similar_groups(table(spark, texts), words, percent).collect()
            expected = _expected_groups(texts, words, percent)
            assert sorted(map(tuple, rows)) == expected
            assert max(Counter(g for _, _, g in expected).values()) > 2

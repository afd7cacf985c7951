"""The filter audit against a direct application of the filters in every order."""

from __future__ import annotations

import random
from itertools import permutations

import numpy as np

from retailflow.llm.filter_audit import audit_filters, failed_filters, positional_counts

DOCS = "doc_id long, text string, source string, fails string, part int"
LABELS = "doc_id long, quality int, toxic int, good string"
COLUMNS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def failures(doc_id, text, documents):
    """The letters of the filters that a text fails, straight from their conditions."""
    text = text or ""
    words = [word for word in text.translate({c: " " for c in (9, 10, 11, 12, 13)}).split(" ") if word]
    conditions = {
        "A": len(words) < 200,
        "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * sum("A" <= c <= "Z" for c in text) > 2 * len(text),
        "D": any(c in "#$%&*|" for c in text),
        "E": doc_id is not None and any(other is not None and other < doc_id and (own or "") == text for other, own, *_ in documents)}
    return {letter for letter, fails in conditions.items() if fails}


def expected(documents, labels):
    report = {}
    marks = {kind: {doc_id for doc_id, *own in labels if own[at] == 1} for at, kind in enumerate(("good", "toxic"))}
    for part in {source or "" for _, _, source, *_ in documents}:
        own = [(doc_id, failures(doc_id, text, documents)) for doc_id, text, source, *_ in documents if (source or "") == part]
        shares = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = own
            for step, letter in enumerate(order, 1):
                removed = [doc_id for doc_id, fails in left if letter in fails]
                left = [(doc_id, fails) for doc_id, fails in left if letter not in fails]
                shares[letter] += len(removed)
                report[part, "".join(order), step] = [
                    len(left), len(removed), sum(letter in fails for _, fails in own) - len(removed),
                    sum(fails == {letter} for _, fails in own),
                    sum(doc_id in marks["good"] for doc_id in removed), sum(doc_id in marks["toxic"] for doc_id in removed), letter]
        for (name, *_), values in report.items():
            if name == part:
                values[-1] = shares[values[-1]]
    return report


def test_report_equals_filters_applied_in_every_order(spark):
    random.seed(8)
    texts = [None, "", "ab\x85c " * 250, "word " * 199 + "end", "word " * 100_000]
    for _ in range(60):
        words = random.choices([f"w{i}" for i in range(random.choice([30, 5000]))], k=random.choice([5, 199, 200, 400]))
        texts.append(" ".join(words + random.choices(["", "#", "LOUD" * 20, " A"], k=1)))
    documents = [(i, text, random.choice(["a", "b", "", None]), "x", 1) for i, text in enumerate(texts + random.choices(texts, k=30))]
    documents += [(None, texts[5], "a", "x", 1), (3, texts[5], "b", "x", 1), (3, texts[5], "b", "x", 1)]
    labels = [(i, random.choice([0, 1, None]), random.choice([0, 1]), "x") for i in range(0, 80, 2)] + [(4, 1, 0, "x"), (None, 1, 1, "x")]
    table = spark.createDataFrame(documents, DOCS).repartition(4)
    report = audit_filters(failed_filters(table, "source"), spark.createDataFrame(labels, LABELS), "ABCDE").collect()
    found = {(row.part, row.filter_order, row.step): [row[name] for name in COLUMNS] for row in report}
    labels = [(doc_id, *own) for doc_id, *own in labels if doc_id is not None]
    assert len(found) == len(report) and found == expected(documents, labels)


def test_positional_counts_equal_a_count_of_each_bit():
    for size in (0, 1, 2, 3, 10, 4097):
        words = np.random.default_rng(size).integers(0, 1 << 32, size, np.uint32)
        assert positional_counts(words).tolist() == [int((words >> bit & 1).sum()) for bit in range(32)]


def test_empty_tables(spark):
    documents, labels = spark.createDataFrame([], DOCS), spark.createDataFrame([], LABELS)
    assert audit_filters(failed_filters(documents, "source"), labels, "ABCDE").count() == 0
    one = spark.createDataFrame([(1, "a", "s", "x", 1)], DOCS)
    report = audit_filters(failed_filters(one, "source"), labels, "ABCDE")
    assert report.count() == 600 and report.where("removed = 1").count() == 120

"""What document filters remove, alone and together, in every order.

A document's failed filters decide which of the 32 subsets of five filters it would
survive. Those make one 32-bit word, with a bit for each subset. Carry-save adders
count the documents of each part and label at all bit positions at once; the sums say
how many survive each subset, and from them follows what every filter removes at every
step of every order, without another look at the documents.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial
from hashlib import blake2b
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailflow.llm.storage import stored
from retailflow.sources.tables import read_table

#: Filters that a word has room for: one bit for each subset of them.
MOST_FILTERS = 5
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
MARKS = re.compile(r"[#$%&*|]")

COUNTS = "part string, subset int, documents long, good long, toxic long"
REPORT = ("part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
          "good_lost long, toxic_lost long, shapley long")


def text_failures(text: str) -> int:
    """Which filters a text fails by itself, as bits: 1 under 200 words, 2 fewer than
    half of the words distinct, 4 more than 2% capitals (A-Z), 8 any of the marks #$%&*|.

    Words are separated by ASCII white space, and compared with their case.
    """
    data = text.encode()
    words = data.split()
    capitals = len(data) - len(data.translate(None, CAPITALS))
    return (len(words) < 200) | (100 * len(set(words)) < 50 * len(words)) << 1 | (
        100 * capitals > 2 * len(text)) << 2 | bool(MARKS.search(text)) << 3


def _judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [text or "" for text in batch["text"].to_pylist()]
        yield pa.RecordBatch.from_pydict({
            "doc_id": batch["doc_id"], "part": batch["part"],
            "fails": pa.array(map(text_failures, texts), pa.int32()),
            "text_key": pa.array([blake2b(text.encode(), digest_size=16).digest() for text in texts], pa.binary())})


def failed_filters(documents: DataFrame, part: str) -> DataFrame:
    """The filters that each document of (doc_id, text, ``part``) fails.

    Returns doc_id, part (null as empty) and fails: the bits of ``text_failures``, and
    16 for a text that a smaller doc_id has too. A null text is empty. A null doc_id
    is neither smaller nor greater than another; rows that repeat a doc_id are judged
    each, and aren't copies of each other.
    """
    columns = [F.col("doc_id").cast("long"), F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), "text"]
    judged = stored(documents.select(*columns).mapInArrow(
        _judge, "doc_id long, part string, fails int, text_key binary"), "judged_documents")
    first = judged.groupBy("text_key").agg(F.min("doc_id").alias("doc_id")).withColumn("is_first", F.lit(True))
    is_copy = F.col("is_first").isNull() & F.col("doc_id").isNotNull()
    return judged.join(first, ["doc_id", "text_key"], "left").select(
        "doc_id", "part", F.col("fails").bitwiseOR(F.when(is_copy, 16).otherwise(0)).alias("fails"))


def survival_words() -> np.ndarray:
    """For each set of failed filters, the word of the filter subsets that let a document
    through: those with none of the failed ones."""
    sets = np.arange(1 << MOST_FILTERS, dtype=np.uint64)
    return ((sets[:, None] & sets == 0).astype(np.uint64) << sets).sum(axis=1).astype(np.uint32)


def positional_counts(words: np.ndarray) -> np.ndarray:
    """How many of the words have each of their 32 bits set.

    Carry-save adders turn three words of one weight into a sum of that weight and a
    carry of twice the weight, for all positions at once, until two words a weight are left.
    """
    counts, weight = np.zeros(32, np.int64), 1
    while len(words):
        carries = []
        while len(words) > 2:
            third = len(words) // 3
            a, b, c = words[:third], words[third:2 * third], words[2 * third:3 * third]
            carries.append(a & b | (a ^ b) & c)
            words = np.concatenate([a ^ b ^ c, words[3 * third:]])
        counts += weight * (words[:, None] >> np.arange(32, dtype=np.uint32) & 1).sum(axis=0, dtype=np.int64)
        words, weight = np.concatenate([words[:0], *carries]), weight * 2
    return counts


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents of each part that survive each subset: all, good ones and toxic ones."""
    words_of = survival_words()
    for batch in batches:
        parts = batch["part"].dictionary_encode()
        part, fails, good, toxic = (np.asarray(column) for column in (
            parts.indices, batch["fails"], batch["good"].cast(pa.int8()), batch["toxic"].cast(pa.int8())))
        groups, words = part.astype(np.int64) << 2 | good << 1 | toxic, words_of[fails]
        order = np.argsort(groups, kind="stable")
        starts = np.flatnonzero(np.diff(groups[order], prepend=-1))
        for start, own in zip(starts, np.split(words[order], starts[1:])):
            group = int(groups[order[start]])
            counts = positional_counts(own)
            yield pa.RecordBatch.from_pydict({
                "part": pa.array([parts.dictionary[group >> 2].as_py()] * 32, pa.string()), "subset": pa.array(range(32), pa.int32()),
                "documents": counts, "good": counts * (group >> 1 & 1), "toxic": counts * (group & 1)})


def _report(batches: Iterator[pa.RecordBatch], filters: str) -> Iterator[pa.RecordBatch]:
    """Every step of every order, from each part's survivors of every subset."""
    names = [column.split()[0] for column in REPORT.split(", ")]
    orders, every = list(permutations(range(len(filters)))), (1 << len(filters)) - 1
    for batch in batches:
        for part, *populations in zip(*(column.to_pylist() for column in batch.columns)):
            documents, good, toxic = populations
            rows, shares = [], [0] * len(filters)
            for order in orders:
                before = 0
                for step, own in enumerate(order, 1):
                    after = before | 1 << own
                    removed = documents[before] - documents[after]
                    shares[own] += removed
                    rows.append([part, "".join(filters[i] for i in order), step, documents[after], removed,
                                 documents[0] - documents[1 << own] - removed, documents[every & ~(1 << own)] - documents[every],
                                 good[before] - good[after], toxic[before] - toxic[after], own])
                    before = after
            columns = dict(zip(names, zip(*rows)))
            columns["shapley"] = [shares[own] for own in columns["shapley"]]
            yield pa.RecordBatch.from_pydict(columns | {"step": pa.array(columns["step"], pa.int32())})


def audit_filters(failures: DataFrame, labels: DataFrame, filters: str) -> DataFrame:
    """Report what each filter removes at each step of every order, in each part.

    Takes (doc_id, part, fails), where bit i of ``fails`` stands for the i-th letter of
    ``filters`` (five at most), and ``labels`` (doc_id, quality, toxic). Returns a row
    per part, filter_order and step, with the documents kept after the step, removed by
    it, redundant (they fail its filter too, but an earlier one removed them) and
    unique_fails (they fail no other filter), the good and toxic ones among the removed
    (quality 1, toxic 1), and shapley: what the filter removes, added up over all orders.
    A document with several labels has each of their marks; null labels and documents
    without one have none. Parts without documents don't appear.
    """
    if len(filters) > MOST_FILTERS:
        raise ValueError(f"a survival word has room for {MOST_FILTERS} filters")
    marks = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        *(F.coalesce(F.bool_or(F.col(name) == 1), F.lit(False)).alias(flag) for name, flag in (("quality", "good"), ("toxic", "toxic"))))
    labelled = failures.join(marks, "doc_id", "left").select(
        "part", "fails", *(F.coalesce(flag, F.lit(False)).alias(flag) for flag in ("good", "toxic")))
    names = ("documents", "good", "toxic")
    subsets = labelled.mapInArrow(_count, COUNTS).groupBy("part", "subset").agg(*(F.sum(name).alias(name) for name in names))
    parts = subsets.groupBy("part").agg(F.array_sort(F.collect_list(F.struct("subset", *names))).alias("rows"))
    return parts.select("part", *(F.col("rows")[name].alias(name) for name in names)).mapInArrow(
        partial(_report, filters=filters), REPORT)


def audited_filters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What filters for short (A), repetitive (B), shouting (C), marked-up (D) and copied
    (E) texts remove from each source, in every order."""
    failures = failed_filters(read_table(spark, tables_dir, "documents"), part="source")
    return audit_filters(failures, read_table(spark, tables_dir, "labels"), filters="ABCDE")

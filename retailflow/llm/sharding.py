"""Dealing of documents to shards of near equal size, keeping equal texts together.

Longest processing time first: the largest group goes first, each to the shard with
the least so far, found through a heap. Groups of one size are interchangeable, so the
heap is told only how many groups there are of each size, and answers how many of them
each shard takes. Which ones is then decided in Spark, where groups are numbered within
their size. The driver's list is as long as there are different sizes; at most that is
the root of twice all bytes.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retailflow.llm.storage import stored
from retailflow.sources.tables import read_table

#: Rows numbered by one task.
CELL_ROWS = 100_000
#: A text with more than this share of all documents is joined apart from the others.
COMMON_SHARE = 1e-4


def longest_first(sizes: Iterable[tuple[int, int]], shards: int) -> Iterator[tuple[int, list[int]]]:
    """Deal (size, count) runs of equal items, largest size first, to the least loaded shard.

    Yields per run its size and how many of its items each shard takes. That is
    what placing one item after another gives, ties going to the lower shard.
    """
    loads = [0] * shards
    for size, count in sizes:
        def below(level: int) -> list[int]:
            """Items that each shard takes while its load is under ``level``."""
            return [max(0, -((load - level) // size)) for load in loads]

        # The highest level that all shards reach with no more items than there are.
        low, high = min(loads), max(loads) + size * (count + 1)
        while high - low > 1:
            middle = (low + high) // 2
            low, high = (middle, high) if sum(below(middle)) <= count else (low, middle)
        taken = below(low)
        heap = [(load + size * own, shard) for shard, (load, own) in enumerate(zip(loads, taken))]
        heapq.heapify(heap)
        for _ in range(count - sum(taken)):
            load, shard = heap[0]
            heapq.heapreplace(heap, (load + size, shard))
            taken[shard] += 1
        loads = [load + size * own for load, own in zip(loads, taken)]
        yield size, taken


def _numbered(rows: DataFrame, count: int, within: str, key: str, number: str) -> DataFrame:
    """Number the rows of each ``within`` from 0 without gaps. Rows are numbered in
    small cells, after all cells before, so that no task gets a whole ``within``."""
    rows = rows.withColumn("cell", F.pmod(F.xxhash64(key), F.lit(count // CELL_ROWS * 2 + 32)))
    before = Window.partitionBy(within).orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    cells = rows.groupBy(within, "cell").agg(F.count("*").alias("rows")).select(
        within, "cell", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("first"))
    place = F.row_number().over(Window.partitionBy(within, "cell").orderBy(key)) - 1
    return rows.withColumn("place", place).join(cells, [within, "cell"]).withColumn(
        number, F.col("first") + F.col("place")).drop("cell", "place", "first")


def _shard_at(ends: Column, number: Column) -> Column:
    """The first shard whose share of a run ends after ``number``."""
    return F.size(F.filter(ends, lambda end: end <= number))


def deal_to_shards(documents: DataFrame, shards: int) -> DataFrame:
    """Deal (doc_id, text) to ``shards`` shards whose bytes are near equal.

    Returns doc_id, size (UTF-8 bytes plus one), text_crc32, shard and slot (the
    document's place in its shard, from 0 without gaps). Documents with equal texts
    share a shard; a null text counts as empty, so together with empty ones. Rows
    without a doc_id, or with the same one, are documents of their own; other columns
    are ignored; an empty table gives no rows. A group larger than an even share makes
    its shard that much larger.
    """
    spark = documents.sparkSession
    text = F.coalesce("text", F.lit(""))
    rows = stored(documents.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                                   F.crc32(text.cast("binary")).alias("text_crc32"), F.unhex(F.sha2(text, 256)).alias("text_key")),
                  "document_sizes")
    groups = stored(rows.groupBy("text_key").agg(F.sum("size").alias("total"), F.count("*").alias("copies")), "text_groups")
    count = rows.count()
    runs = groups.groupBy("total").agg(F.count("*").alias("groups")).orderBy(F.desc("total"))
    ends = [(size, list(accumulate(taken))) for size, taken in longest_first(
        ((run.total, run.groups) for run in runs.toLocalIterator()), shards)]
    ends = spark.createDataFrame(ends, "total long, ends array<long>")
    placed = stored(_numbered(groups, count, "total", "text_key", "number").join(ends, "total").select(
        "text_key", "copies", _shard_at(F.col("ends"), F.col("number")).alias("shard")), "text_shards")

    # Very common texts are few, so each task gets them all; the join of the others has no hot key.
    common = F.broadcast(placed.where(F.col("copies") > COMMON_SHARE * count).select("text_key", "shard"))
    others = placed.where(F.col("copies") <= COMMON_SHARE * count).select("text_key", "shard")
    dealt = rows.join(common, "text_key").unionByName(rows.join(common, "text_key", "left_anti").join(others, "text_key"))
    dealt = stored(dealt.select("doc_id", "size", "text_crc32", "shard"), "dealt_documents")
    return _numbered(dealt, count, "shard", "doc_id", "slot").select("doc_id", "size", "text_crc32", "shard", "slot")


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in eight shards of near equal bytes."""
    dealt = deal_to_shards(read_table(spark, tables_dir, "documents"), shards=8)
    return dealt.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))

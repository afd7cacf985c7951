"""Near-duplicate groups by exact Jaccard similarity of word-shingle sets.

Candidates come from PartEnum signatures (Arasu, Ganti and Kaushik, VLDB 2006).
Set sizes fall into bands. Within a band, sets similar enough differ in at most
``k`` shingles. The shingle domain is split into parts of ``CELLS`` cells, with
more parts than ``k / 2``, so some part holds at most one difference, and
leaving out the right cell of it gives both sets the same signature.

Sets that share enough signatures of one band, directly or in a chain, form a cluster. Clusters are
dealt to tasks in blocks of bounded size, where every pair that could be linked
is compared exactly. Only links that connect something new leave a task, so a
large group of copies never becomes all its pairs. A very large cluster of
different texts is compared block against block: that work grows with the square
of the cluster, spread over tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from retailflow.llm.components import connected_components
from retailflow.llm.hashing import GOLDEN, mix, shingles
from retailflow.llm.sieve import may_hold, sieve
from retailflow.llm.storage import stored
from retailflow.sources.tables import read_table

#: Cells of a part; a signature leaves out one of them.
CELLS = 3
#: Other ways to split the domain, for sets that leave many cells of a split empty.
SPLITS = 6
#: The lowest bits of a signature tell its band.
BAND_BITS = 7
#: Shingles that one task compares at once.
BLOCK_SHINGLES = 1_000_000


def size_bands(percent: int, upto: int) -> Iterator[tuple[int, int, int]]:
    """Bands of set sizes as (smallest, largest, most differences between linked sets)."""
    low = 1
    while low <= upto:
        high = max(low, low * 100 * 100 // (percent * percent))
        yield low, high, 2 * high * (100 - percent) // (100 + percent)
        low = high + 1


def signatures(features: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """PartEnum signatures of a set, and how many of a band's it must share.

    Two different sets whose similarity is at least ``percent`` / 100 have at least so
    many signatures of one band in common, and always one.
    """
    size, found, needs, band_mask = len(features), [], [], np.uint64((1 << BAND_BITS) - 1)
    for band, (low, high, most) in enumerate(size_bands(percent, size * 100 // percent)):
        # A smaller set also joins the next band if a partner may be there.
        if most == 0 or high < size or (low > size and size * 100 < percent * low):
            continue
        spare = 1 + most // 8
        parts = most // 2 + 1 + spare
        for split in range(SPLITS):
            salt = np.uint64((low * SPLITS + split) * 2 + 1)
            mixed = mix(features * GOLDEN + salt)
            cell = ((mixed >> np.uint64(32)) * np.uint64(parts * CELLS) >> np.uint64(32)).astype(np.int64)
            order = np.argsort(cell, kind="stable")
            filled, starts = np.unique(cell[order], return_index=True)
            sums, counts = np.zeros(parts * CELLS, np.uint64), np.zeros(parts * CELLS, np.int64)
            sums[filled] = np.add.reduceat(mixed[order], starts)
            counts[filled] = np.diff(np.append(starts, size))
            sums, counts = sums.reshape(parts, CELLS), counts.reshape(parts, CELLS)
            rest = sums.sum(axis=1, dtype=np.uint64)[:, None] - sums
            full = counts.sum(axis=1)[:, None] > counts
            # Empty rests would join unrelated sets. At most ``spare`` parts may have
            # one; a set with more is split anew, and so is any partner of its kind.
            settled = (~full.all(axis=1)).sum() <= spare
            last = split == SPLITS - 1
            place = np.arange(parts * CELLS, dtype=np.uint64).reshape(parts, CELLS)
            signed = mix(rest + mix(place * GOLDEN + salt)) & ~band_mask | np.uint64(band)
            found.append(signed.ravel() if last and not settled else signed[full])
            # At least 1 + spare parts agree; those with an empty rest may not count.
            need = 1 + spare - (~full).sum() if settled and split == 0 else 1
            needs.append(np.full(len(found[-1]), max(1, need), np.int16))
            if settled:
                break
    if not found:
        return np.empty(0, np.uint64), np.empty(0, np.int16)
    return np.concatenate(found), np.concatenate(needs)


def _sets(batch: pd.DataFrame, words: int) -> Iterator[tuple[int, np.ndarray, bytes | None]]:
    for doc_id, text in batch.itertuples(index=False):
        features = shingles(text, words)
        yield doc_id, features, xxh3_128_digest(features.tobytes()) if len(features) else None


def _describe(batches: Iterator[pd.DataFrame], words: int) -> Iterator[pd.DataFrame]:
    """Size and key of each document's set."""
    for batch in batches:
        yield pd.DataFrame([(doc_id, len(features), key) for doc_id, features, key in _sets(batch, words)],
                           columns=["doc_id", "n_shingles", "set_key"])


def _sign(batches: Iterator[pd.DataFrame], words: int, percent: int) -> Iterator[pd.DataFrame]:
    """One row per signature. In one task, equal sets are signed once."""
    seen = set()
    for batch in batches:
        for at in range(0, len(batch), 500):
            ids, signed = [], []
            for doc_id, features, key in _sets(batch[at:at + 500], words):
                if key and key not in seen:
                    seen.add(key)
                    ids.append(doc_id)
                    signed.append(signatures(features, percent))
            if ids:
                found, needs = map(np.concatenate, zip(*signed))
                yield pd.DataFrame({"signature": found.view(np.int64), "need": needs,
                                    "node": np.repeat(ids, [len(own) for own, _ in signed])})


def links_within(sets: list[np.ndarray], sides: list[int], percent: int) -> Iterator[tuple[int, int]]:
    """Pairs of positions whose sets are similar enough, as far as they connect
    sets that no earlier pair connected. If there are two sides, only pairs
    across them are compared."""
    order = sorted(range(len(sets)), key=lambda i: len(sets[i]))
    sizes = np.array([len(sets[i]) for i in order])
    ends = np.cumsum(sizes)
    starts = ends - sizes
    distinct, features = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True)
    side = np.array([sides[i] for i in order])
    crossing = side.min() != side.max()
    group = np.arange(len(order))
    marked = np.zeros(len(distinct), bool)
    for x in range(1, len(order)):
        first = np.searchsorted(sizes, -(-sizes[x] * percent // 100))
        if first >= x or (group[first:x] == group[x]).all():
            continue
        own = features[starts[x]:ends[x]]
        marked[own] = True
        shared = np.add.reduceat(marked[features[starts[first]:starts[x]]], starts[first:x] - starts[first], dtype=np.int64)
        marked[own] = False
        alike = shared * 100 >= percent * (sizes[first:x] + sizes[x] - shared)
        if crossing:
            alike &= side[first:x] != side[x]
        for y in np.flatnonzero(alike) + first:
            if group[y] != group[x]:
                group[group == group[y]] = group[x]
                yield order[x], order[y]


def _link(rows: pd.DataFrame, words: int, percent: int) -> pd.DataFrame:
    """Exact links among the documents of one block, or between two blocks."""
    found = []
    for _, cluster in rows.groupby("cluster"):
        ids = cluster["doc_id"].tolist()
        sets = [shingles(text, words) for text in cluster["text"]]
        found += [(ids[x], ids[y]) for x, y in links_within(sets, cluster["block"].tolist(), percent)]
    return pd.DataFrame(found, columns=["node", "other"], dtype="int64")


def _blocks(members: DataFrame) -> DataFrame:
    """Deal clustered documents to tasks of about ``BLOCK_SHINGLES`` each.

    Small clusters share a task. A cluster beyond the limit is cut into blocks,
    and each pair of its blocks is a task of its own.
    """
    sizes = members.groupBy("cluster").agg(F.sum("n_shingles").alias("total"))
    sizes = sizes.withColumn("blocks", F.ceil(F.col("total") / BLOCK_SHINGLES).cast("int"))
    total = sizes.where("blocks = 1").agg(F.sum("total")).first()[0] or 0
    bins = total // BLOCK_SHINGLES * 2 + 16
    # Stored members take little room, but many times that in memory: they are never broadcast.
    dealt = members.join(sizes.hint("merge"), "cluster").withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int"))
    facing = F.explode(F.transform(F.sequence(F.lit(0), F.col("blocks") - 1),
                                   lambda b: F.struct(F.least(b, "block").alias("a"), F.greatest(b, "block").alias("b"))))
    dealt = dealt.withColumn("facing", facing)
    shared = F.pmod(F.xxhash64("cluster"), F.lit(bins))
    cluster = F.xxhash64("cluster").alias("cluster")
    return dealt.select("doc_id", cluster, "block", F.when(F.col("blocks") == 1, shared).otherwise(cluster).alias("task"),
                        F.when(F.col("blocks") == 1, -1).otherwise(F.col("facing.a")).alias("a"), "facing.b")


def similar_groups(documents: DataFrame, words: int, percent: int) -> DataFrame:
    """Group the documents of (doc_id, text) whose shingle sets are linked.

    Two documents link when their sets' Jaccard similarity is at least
    ``percent`` / 100. Returns one row per document: doc_id, n_shingles (the
    set's size) and component_id (the smallest doc_id reachable by links, the
    document itself included). Documents without words (null and empty texts
    too) link with nothing. Equal sets link always. doc_id must be unique and
    not null; other columns are ignored; an empty table gives no rows.
    """
    spark = documents.sparkSession
    texts = documents.select("doc_id", "text")
    described = stored(texts.mapInPandas(
        partial(_describe, words=words), "doc_id long, n_shingles long, set_key binary"), "shingle_sets")
    classes = described.where("set_key IS NOT NULL").groupBy("set_key").agg(
        F.min("doc_id").alias("class_id"), F.first("n_shingles").alias("n_shingles"))

    signed = texts.mapInPandas(partial(_sign, words=words, percent=percent), "signature long, need short, node long")
    same = Window.partitionBy("signature")
    band = F.col("signature").bitwiseAND((1 << BAND_BITS) - 1).alias("band")
    shared = stored(signed.withColumn("holders", F.count("*").over(same)).where("holders > 1").select(
        band, "signature", "need", "node"), "shared_signatures")
    enough = shared.groupBy("band", "node").agg(F.count("*").alias("n"), F.max("need").alias("least")).where("n >= least")
    pairs = shared.join(enough.select("band", "node"), ["band", "node"]).select(
        "band", "node", F.min("node").over(same).alias("lowest")).where("node != lowest")
    clusters = connected_components(pairs.select(
        F.struct("band", "node").alias("node"), F.struct("band", F.col("lowest").alias("node")).alias("other")))

    # Different sets of one cluster, each by its smallest document.
    labels = described.join(clusters, described["doc_id"] == clusters["node.node"]).groupBy("set_key", "node.band").agg(
        F.min("component").alias("cluster"))
    members = classes.join(labels, "set_key").select(F.col("class_id").alias("doc_id"), "cluster", "n_shingles")
    together = F.count("*").over(Window.partitionBy("cluster"))
    members = stored(members.withColumn("together", together).where("together > 1").drop("together"), "shingle_clusters")
    # Only texts that may be in a cluster are shuffled.
    clustered = texts.where(may_hold(sieve(members.select(F.xxhash64("doc_id").alias("digest"))), F.xxhash64("doc_id")))
    links = _blocks(members).join(clustered, "doc_id").groupBy("task", "a", "b").applyInPandas(
        partial(_link, words=words, percent=percent), "node long, other long")
    linked = connected_components(links).withColumnRenamed("node", "class_id")

    grouped = classes.join(linked, "class_id", "left").select(
        "set_key", F.coalesce("component", "class_id").alias("component_id"))
    return described.select("doc_id", "n_shingles", "set_key").join(grouped, "set_key", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def near_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return similar_groups(read_table(spark, tables_dir, "documents"), words=3, percent=90)

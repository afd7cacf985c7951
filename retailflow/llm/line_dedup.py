"""Removal of lines that many documents repeat.

Two Bloom filters cover the keys of all lines: one of keys seen once, one of keys
seen in a second document. Every task fills its own pair, the pairs are merged
piece by piece, and the second filter tells which lines may repeat. Only those
lines are shuffled, to be counted exactly. The filters have a fixed size, so they
can be sent to every task; the fuller they are, the more lines are shuffled, and
the result stays exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from retailflow.llm.remembering import forget
from retailflow.llm.storage import stored
from retailflow.sources.tables import read_table

#: Bits of one filter, as a power of two: 4 MB each.
FILTER_BITS = 25
#: Bits that a key sets.
PROBES = 4
#: Bytes of a filter that are merged together.
PIECE = 1 << 16


def line_key(line: str) -> bytes:
    """What two lines must share to count as repeats: the line without outer
    ASCII white space, A-Z lower-cased."""
    return line.encode().strip(b" \t\n\r\v\f").lower()


def _keys(text: str | None) -> set[bytes]:
    return {key for line in (text or "").split("\n") if (key := line_key(line))}


def _probes(keys: list[bytes]) -> np.ndarray:
    """Bit positions of the keys, a row of ``PROBES`` for each."""
    hashes = np.array([xxh3_64_intdigest(key) for key in keys], np.uint64)
    step = (hashes >> np.uint64(32)) | np.uint64(1)
    places = hashes[:, None] + step[:, None] * np.arange(PROBES, dtype=np.uint64)
    return (places & np.uint64((1 << FILTER_BITS) - 1)).astype(np.int64)


def _set(bits: np.ndarray, probes: np.ndarray) -> None:
    np.bitwise_or.at(bits, probes >> 3, (1 << (probes & 7)).astype(np.uint8))


def _holds(bits: np.ndarray, probes: np.ndarray) -> np.ndarray:
    return (bits[probes >> 3] >> (probes & 7) & 1).all(axis=1)


def _fill(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Both filters of one task's documents, as pieces."""
    forget()
    once, twice = (np.zeros(1 << FILTER_BITS - 3, np.uint8) for _ in range(2))
    for batch in batches:
        for text in batch["text"]:
            if keys := list(_keys(text)):
                probes = _probes(keys)
                _set(twice, probes[_holds(once, probes)])
                _set(once, probes)
    for at in range(0, len(once), PIECE):
        if once[at:at + PIECE].any():
            yield pd.DataFrame({"piece": [at], "once": [once[at:at + PIECE].tobytes()],
                                "twice": [twice[at:at + PIECE].tobytes()]})


def _merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Merge the tasks' pieces: what two tasks saw once was seen twice."""
    merged: dict[int, list[np.ndarray]] = {}
    for batch in batches:
        for piece, *filters in batch.itertuples(index=False):
            once, twice = (np.frombuffer(bits, np.uint8) for bits in filters)
            own = merged.setdefault(piece, [np.zeros(PIECE, np.uint8), np.zeros(PIECE, np.uint8)])
            own[1] |= twice | own[0] & once
            own[0] |= once
    for piece, (_, twice) in merged.items():
        yield pd.DataFrame({"piece": [piece], "twice": [twice.tobytes()]})


def _suspects(batches: Iterator[pa.RecordBatch], twice) -> Iterator[pa.RecordBatch]:
    """Keys that may be in several documents, once per document."""
    bits = np.frombuffer(twice.value, np.uint8)
    for batch in batches:
        ids, found = [], []
        for doc_id, text in zip(*(column.to_pylist() for column in batch.columns)):
            if keys := list(_keys(text)):
                hits = [keys[i] for i in np.flatnonzero(_holds(bits, _probes(keys)))]
                ids += [doc_id] * len(hits)
                found += map(xxh3_128_digest, hits)
        yield pa.RecordBatch.from_pydict({"doc_id": pa.array(ids, pa.int64()), "key": pa.array(found, pa.binary())})


def _drop(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Take the repeated lines out of each text; ``first_here`` names those whose
    first occurrence is in this document, and stays."""
    for batch in batches:
        rows = []
        for text, repeated, first_here in zip(*(batch[name].to_pylist() for name in ("text", "repeated", "first_here"))):
            lines = (text or "").split("\n")
            kept = lines
            if repeated is not None:
                drop, spare, kept = set(repeated), set(first_here), []
                for line in lines:
                    key = xxh3_128_digest(line_key(line))
                    if key not in drop:
                        kept.append(line)
                    elif key in spare:
                        spare.remove(key)
                        kept.append(line)
            rows.append(("\n".join(kept), len(lines), len(lines) - len(kept)))
        texts, *counts = zip(*rows) if rows else ((), (), ())
        yield pa.RecordBatch.from_arrays(
            [batch["document"], pa.array(texts, pa.string()), *(pa.array(own, pa.int64()) for own in counts)],
            names=["document", "text", "n_lines", "n_dropped"])


def drop_repeated_lines(documents: DataFrame, min_documents: int, keep_first: bool, carried: list[str] | None = None) -> DataFrame:
    """Drop the lines whose key is in at least ``min_documents`` (2 or more) documents.

    With ``keep_first``, the first occurrence in the document with the smallest
    doc_id stays. Takes (doc_id, text) and returns per row doc_id, text (the other
    lines, joined again), n_lines and n_dropped. Rows that repeat a doc_id are
    documents of their own, but are first together; so are those without a doc_id,
    after all others. A null or empty text has one empty line, and lines without a key
    (empty or white space) always stay. Other columns are ignored, but ``carried``
    ones come back as fields of the column ``document``; an empty table gives no rows.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    pieces = texts.select("text").mapInPandas(_fill, "piece long, once binary, twice binary")
    merged = pieces.repartition("piece").mapInPandas(_merge, "piece long, twice binary")
    twice = bytearray(1 << FILTER_BITS - 3)
    for piece, bits in merged.toLocalIterator():
        twice[piece:piece + PIECE] = bits
    suspects = stored(texts.mapInArrow(partial(_suspects, twice=spark.sparkContext.broadcast(bytes(twice))),
                                        "doc_id long, key binary"), "suspected_lines")
    repeated = suspects.groupBy("key").agg(F.count("*").alias("documents"), F.min("doc_id").alias("first_id"))
    # Stored, so that the join below can split a line that very many documents hold over several tasks.
    repeated = stored(repeated.where(F.col("documents") >= min_documents).select("key", "first_id"), "repeated_lines")
    spared = F.col("first_id").eqNullSafe(F.col("doc_id")) if keep_first else F.lit(False)
    drops = suspects.join(repeated, "key").groupBy(F.col("doc_id").alias("dropped_from")).agg(
        F.collect_list("key").alias("repeated"), F.collect_list(F.when(spared, F.col("key"))).alias("first_here"))
    whole = documents.select(F.struct("doc_id", *(name for name in carried or () if name != "doc_id")).alias("document"), "text")
    left = whole.join(drops, F.col("document.doc_id").eqNullSafe(F.col("dropped_from")), "left")
    done = left.select("document", "text", "repeated", "first_here").mapInArrow(_drop, StructType([
        whole.schema["document"], *(StructField(name, kind) for name, kind in (
            ("text", StringType()), ("n_lines", LongType()), ("n_dropped", LongType())))]))
    return done.select("document.doc_id", *(() if carried is None else ("document",)), "text", "n_lines", "n_dropped")


def repeated_lines_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without the lines that ten or more share."""
    kept = drop_repeated_lines(read_table(spark, tables_dir, "documents"), min_documents=10, keep_first=False)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))

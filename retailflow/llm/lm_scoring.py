"""Scoring of documents by cross-entropy difference (Moore and Lewis, ACL 2010).

Two n-gram models with the same settings, one of target text and one of all text,
predict each byte of a document from the four before it. Their vocabulary is the
256 byte values. Every n-gram is counted exactly, in a distributed table that grows
with the corpus. Documents are taken in blocks of some megabytes: a block names each
of its n-grams once, and gets their losses back from the table, which takes far fewer
rows than a join for each document would. The mean difference of the two losses per
byte tells how close a document is to the target: the lower, the closer.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retailflow.llm.sieve import may_hold, sieve
from retailflow.llm.storage import compressed, stored, uncompressed
from retailflow.sources.tables import read_table

#: Bytes of an n-gram: those of the context and the predicted one.
ORDER = 5
#: Bytes of text after which a block ends.
BLOCK_BYTES = 8 << 20
#: Share of all n-grams that every continuation of a context gets besides its own.
SMOOTHING = 5e-9

BLOCKS = "block long, documents binary, gram array<long>, times array<long>"


def ngrams(text: str | None) -> np.ndarray:
    """The n-gram that ends at each byte, as a number with the first byte highest.

    The text starts after ``ORDER - 1`` zero bytes.
    """
    data = np.frombuffer(bytes(ORDER - 1) + (text or "").encode(), np.uint8)
    count = len(data) - ORDER + 1
    grams = np.zeros(count, np.int64)
    for i in range(ORDER):
        grams <<= 8
        grams |= data[i:i + count]
    return grams


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All documents in blocks, compressed, and how often each block holds each of its n-grams."""
    def block(number: int, ids: list, texts: list, grams: list[np.ndarray]) -> pa.RecordBatch:
        documents = pa.RecordBatch.from_pydict({"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())})
        own, times = np.unique(np.concatenate(grams), return_counts=True)
        return pa.RecordBatch.from_pydict({"block": [number], "documents": pa.array([compressed(documents)], pa.binary()),
                                           "gram": pa.array([own]), "times": pa.array([times])})

    number, size, ids, texts, grams = TaskContext.get().partitionId() << 32, 0, [], [], []
    for batch in batches:
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
            ids.append(doc_id)
            texts.append(text.as_py())
            grams.append(ngrams(texts[-1]))
            size += len(grams[-1])
            if size >= BLOCK_BYTES:
                yield block(number, ids, texts, grams)
                number, size, ids, texts, grams = number + 1, 0, [], [], []
    if ids:
        yield block(number, ids, texts, grams)


def ngram_losses(counts: DataFrame) -> DataFrame:
    """Both models' losses for each n-gram of (gram, every, target), whose counts may
    come in several rows: gram, target_loss and background_loss."""
    sums = [F.sum(name).alias(name) for name in ("every", "target")]
    totals = counts.agg(*sums).first()
    context = Window.partitionBy(F.shiftright("gram", 8))  # no more than 256 rows each

    def loss(name):
        total = max(totals[name] or 0, 1)
        return F.log((F.sum(name).over(context) / total + 256 * SMOOTHING) / (F.col(name) / total + SMOOTHING))

    return counts.groupBy("gram").agg(*sums).select(
        "gram", loss("target").alias("target_loss"), loss("every").alias("background_loss"))


def _score(documents: pa.RecordBatch, losses: pa.Table) -> pa.Table:
    """Mean losses of a block's documents, given those of its n-grams."""
    order = np.argsort(np.asarray(losses["gram"]))
    known, *models = (np.asarray(losses[name])[order] for name in ("gram", "target_loss", "background_loss"))
    rows = []
    for doc_id, text in zip(documents["doc_id"].to_pylist(), documents["text"]):
        places = np.searchsorted(known, ngrams(text.as_py()))
        rows.append((doc_id, len(places), *(float(model[places].mean()) if len(places) else None for model in models)))
    return pa.table([pa.array(column, kind) for column, kind in zip(zip(*rows), (pa.int64(), pa.int64(), pa.float64(), pa.float64()))],
                    names=["doc_id", "n_tokens", "target_loss", "background_loss"])


def score_documents(documents: DataFrame, target_ids: DataFrame) -> DataFrame:
    """Score (doc_id, text) against those of them that ``target_ids`` (doc_id) names.

    Returns doc_id, n_tokens (UTF-8 bytes), target_loss and background_loss (mean
    loss per byte, in nats) and score, their difference. Null and empty texts have
    no losses and a null score. Every row is scored by itself, also those with a
    repeated or null doc_id; repeated target ids count once, null ones not at all.
    Without any target text, the target model finds all bytes equally likely. Other
    columns are ignored.
    """
    def score(key: tuple[pa.Scalar, ...], blocks: pa.Table, losses: pa.Table) -> pa.Table:
        return _score(uncompressed(blocks["documents"][0].as_py()), losses)

    texts = documents.select(F.col("doc_id").cast("long"), "text")
    target_ids = target_ids.select(F.col("doc_id").cast("long")).where("doc_id IS NOT NULL").distinct()
    # The bitmap sorts out most other documents, so that few texts but those of the target are shuffled.
    digest = F.xxhash64("doc_id")
    target = texts.where(may_hold(sieve(target_ids.select(digest.alias("digest"))), digest)).join(target_ids, "doc_id", "left_semi")
    blocks = stored(texts.mapInArrow(_blocks, BLOCKS), "ngram_blocks")
    named = blocks.select(F.col("block").alias("asked_by"), F.inline(F.arrays_zip("gram", "times")))
    target_grams = target.mapInArrow(_blocks, BLOCKS).select(F.inline(F.arrays_zip("gram", "times")))
    nothing = F.lit(0).cast("long")
    counts = stored(named.select("gram", F.col("times").alias("every"), nothing.alias("target")).union(
        target_grams.select("gram", nothing, "times")).groupBy("gram").agg(F.sum("every").alias("every"), F.sum("target").alias("target")), "ngram_counts")
    losses = named.select("asked_by", "gram").join(ngram_losses(counts), "gram")
    scored = blocks.select("block", "documents").groupBy("block").cogroup(losses.groupBy("asked_by")).applyInArrow(
        score, "doc_id long, n_tokens long, target_loss double, background_loss double")
    return scored.withColumn("score", F.col("target_loss") - F.col("background_loss"))


def scored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much each document reads like the documents labelled as good ones."""
    good = read_table(spark, tables_dir, "labels").where("quality = 1 AND toxic = 0")
    return score_documents(read_table(spark, tables_dir, "documents"), good)

"""Enrichment stream: the enrichment transform applied to each micro-batch.

Detection, translation and scoring aggregate and join inside a batch, so they
run in ``foreachBatch``. Each batch is classified once and cached, because it
feeds two writers: the enriched table and the quarantine of skipped and
rejected messages. Row ids come from (partition, offset), so a replayed batch
reproduces the same rows and its rewrite is idempotent.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from ..operators.enrichment import enrich_classified, quarantine, release
from ..operators.messages import classify_messages
from ..operators.sentiment import lexicon_lookup
from ..operators.translation import TableBackend
from ..sinks.tables import write_batch
from ..sources.feedback import read_feedback_stream
from . import runner


def enrich_stream(spark: SparkSession, source, target: str, quarantine_target: str, checkpoint: str,
                  memory: DataFrame, lexicon: DataFrame, id_base: int = 0, backend=None,
                  trigger: dict | None = None, max_files_per_trigger: int | None = None,
                  timeout_s: float | None = None) -> None:
    """Run the enrichment stream from ``source`` into ``target``.

    ``memory`` is the translation memory (used unless ``backend`` is given),
    ``lexicon`` the sentiment lexicon, read once when the stream starts.
    """
    backend = backend or TableBackend(memory)
    maps = lexicon_lookup(lexicon)

    def process(batch: DataFrame, batch_id: int) -> None:
        classified = classify_messages(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            if classified.isEmpty():
                return
            enriched, cached = enrich_classified(classified, backend, maps, id_base)
            try:
                write_batch(enriched, target, batch_id)
            finally:
                release(cached)
            write_batch(quarantine(classified), quarantine_target, batch_id)
        finally:
            classified.unpersist()

    stream = read_feedback_stream(spark, source, max_files_per_trigger)
    query = runner.start(stream, process, checkpoint, trigger)
    runner.await_all([query], query, timeout_s)
    nothing = classify_messages(spark.createDataFrame([], stream.schema))
    enriched, cached = enrich_classified(nothing, backend, maps, id_base)
    runner.create_table(enriched, target)
    release(cached)

"""Jobs over the feedback topic (feedback_messages)."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import parse_feedback_date, parse_iso_utc_timestamp, utc_date
from ..functions.lang import resolve_lang
from ..functions.text import normalize_comment
from ..operators import messages as ops
from ..operators.enrichment import enrich_texts, quarantine, release
from ..operators.language import detect_language
from ..operators.translation import TableBackend
from ..session import new_run_dir
from ..sources.tables import read_table

MESSAGE_COLUMNS = ("key", "value", "topic", "partition", "offset", "timestamp", "timestampType")


def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "feedback_messages").select(*MESSAGE_COLUMNS)


def split_bad_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message with ``kept`` and the skip ``reason`` of the enrichment reader."""
    classified = ops.classify_messages(_messages(spark, tables_dir))
    return classified.select("partition", "offset", "kept", F.col("skip_reason").alias("reason"))


def conform_feedback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept messages checked against the enriched table's limits."""
    classified = ops.classify_messages(_messages(spark, tables_dir))
    return (classified.filter(F.col("kept"))
            .select("partition", "offset", F.col("fits"), "reject_reason"))


def feedback_date_parses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct feedback date text the landing reader extracts, beside its date."""
    texts = (_messages(spark, tables_dir)
             .select(ops.landing_fields(F.col("value"))["feedback_date"].alias("feedback_date_text"))
             .filter(F.col("feedback_date_text").isNotNull()).distinct())
    return texts.withColumn("feedback_date", parse_feedback_date(F.col("feedback_date_text")))


def detected_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resolved language of each kept message's normalised comment.

    Detection is a pure function of the text evaluated per row, so the job
    is a single map stage with no shuffle.
    """
    kept = ops.classify_messages(_messages(spark, tables_dir)).filter(F.col("kept"))
    rows = kept.select("partition", "offset", normalize_comment(F.col("comment")).alias("text"))
    return detect_language(rows, "text", "lang").select("partition", "offset", "lang")


def detector_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detector accuracy per source language of the translation memory.

    Truth is the entry's language resolved the same way as detection
    (unsupported ru and nl count as 'en').
    """
    memory = read_table(spark, tables_dir, "translation_memory").select("source_lang", "source_text")
    rows = detect_language(memory.withColumn("text", normalize_comment(F.col("source_text"))), "text", "lang")
    truth = resolve_lang(F.col("source_lang"))
    return (rows.groupBy("source_lang")
            .agg(F.count(F.lit(1)).alias("phrases"), F.count_if(F.col("lang") == truth).alias("correct"))
            .withColumn("accuracy", F.col("correct") / F.col("phrases")))


def write_quarantine(messages: DataFrame, target: str) -> None:
    """Write skipped and rejected messages with their reason to ``target``."""
    quarantine(ops.classify_messages(messages)).write.mode("append").parquet(target)


def message_quarantine_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined messages per reason, with the first (partition, offset)."""
    target = f"{new_run_dir(spark, 'message_quarantine')}/quarantine"
    write_quarantine(_messages(spark, tables_dir), target)
    first = F.min(F.struct("partition", "offset"))
    return (spark.read.parquet(target).groupBy("reason")
            .agg(F.count(F.lit(1)).alias("messages"), first.alias("first"))
            .select("reason", "messages", F.col("first.partition").alias("first_offset_partition"),
                    F.col("first.offset").alias("first_offset")))


def reader_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed campaign: messages landed, skipped, rejected and enrichable.

    Both readers' rules are applied in the same pass over the topic, so the
    comparison needs no join.
    """
    classified = ops.classify_messages(_messages(spark, tables_dir))
    landed = classified.select(
        ops.landing_fields(F.col("value"))["campaign_id"].alias("landed_campaign"), "kept", "fits")
    return (landed.groupBy("landed_campaign")
            .agg(F.count(F.lit(1)).alias("landed"),
                 F.count_if(~F.col("kept")).alias("skipped"),
                 F.count_if(F.col("kept") & ~F.col("fits")).alias("rejected"))
            .withColumn("enrichable", F.col("landed") - F.col("skipped") - F.col("rejected")))


def delivery_lag_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Per UTC day of stamping: message count and approximate p50/p95/p99 of
    the delay from stamping to broker receipt, in seconds."""
    kept = ops.classify_messages(_messages(spark, tables_dir)).filter(F.col("kept"))
    stamped = kept.select("timestamp", parse_iso_utc_timestamp(F.col("ingested_at")).alias("at")) \
        .filter(F.col("at").isNotNull())
    lag = (F.unix_micros("timestamp") - F.unix_micros("at")) / F.lit(1e6)
    q = F.percentile_approx(lag, [0.5, 0.95, 0.99], accuracy)
    return (stamped.groupBy(utc_date(F.col("at")).alias("day"))
            .agg(F.count(F.lit(1)).alias("messages"), q.alias("q"))
            .select("day", "messages", F.col("q")[0].alias("p50_lag_seconds"),
                    F.col("q")[1].alias("p95_lag_seconds"), F.col("q")[2].alias("p99_lag_seconds")))


def daily_enrichment_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day of broker time: messages, skipped, rejected and enriched,
    enriched rows not in English, and how many of those fell back to their
    untranslated text (the signal of a failing translation backend).

    Enrichment runs once per distinct text; the daily counts are written to
    the run folder and read back, so the cached intermediate results can be
    released before returning.
    """
    run = new_run_dir(spark, "daily_enrichment_health")
    classified = ops.classify_messages(_messages(spark, tables_dir)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rows = classified.select(
            utc_date(F.col("timestamp")).alias("day"), "kept", "fits",
            normalize_comment(F.col("comment")).alias("text"))
        texts = rows.filter(F.col("fits")).select("text").distinct()
        per_text, cached = enrich_texts(
            texts, TableBackend(read_table(spark, tables_dir, "translation_memory")),
            read_table(spark, tables_dir, "sentiment_lexicon"))
        try:
            joined = rows.join(per_text.select("text", "lang", "sentiment_method"), "text", "left")
            fits = F.col("fits")
            foreign = fits & (F.col("lang") != "en")
            fallback = fits & (F.col("sentiment_method") == "vader_fallback")
            daily = (joined.groupBy("day")
                     .agg(F.count(F.lit(1)).alias("messages"),
                          F.count_if(~F.col("kept")).alias("skipped"),
                          F.count_if(F.col("kept") & ~fits).alias("rejected"),
                          F.count_if(fits).alias("enriched"),
                          F.count_if(foreign).alias("non_english"),
                          F.count_if(fallback).alias("fallback"))
                     .withColumn("fallback_rate", F.when(F.col("non_english") > 0,
                                                         F.col("fallback") / F.col("non_english"))))
            daily.write.parquet(f"{run}/daily")
        finally:
            release(cached)
    finally:
        classified.unpersist()
    return spark.read.parquet(f"{run}/daily")

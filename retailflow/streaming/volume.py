"""Hourly message volume per campaign on the live topic.

Messages are counted per (UTC hour of broker time, campaign) as they arrive.
No watermark is set, because every message must count however late it
arrives; the state holds one row per (hour, campaign) and survives restarts.
In update mode each micro-batch emits the new running totals of the groups
it touched; ``read_hourly_volume`` keeps the latest total per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.messages import landing_fields
from ..sinks.tables import BATCH_COLUMN
from ..sources.feedback import read_feedback_stream
from . import runner

KEYS = ("window_start", "campaign_id")


def hourly_counts(messages: DataFrame) -> DataFrame:
    """Messages and messages with a non-empty comment per hour and campaign."""
    parsed = messages.select("timestamp", landing_fields(F.col("value")).alias("m"))
    comment = F.col("m.comment")
    return (parsed.groupBy(F.window("timestamp", "1 hour").alias("w"),
                           F.col("m.campaign_id").alias("campaign_id"))
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.count_if(comment.isNotNull() & (comment != "")).alias("with_comment"))
            .select(F.col("w.start").alias("window_start"), "campaign_id", "messages", "with_comment"))


def hourly_volume_stream(spark: SparkSession, source, target: str, checkpoint: str,
                         trigger: dict | None = None, max_files_per_trigger: int | None = None,
                         timeout_s: float | None = None) -> None:
    """Run the hourly volume stream into the update log at ``target``."""
    counts = hourly_counts(read_feedback_stream(spark, source, max_files_per_trigger))
    query = runner.start(counts, runner.batch_appender(target), checkpoint, trigger,
                         output_mode="update")
    runner.await_all([query], query, timeout_s)
    runner.create_table(counts, target)


def read_hourly_volume(spark: SparkSession, target: str) -> DataFrame:
    """Latest running totals per (hour, campaign)."""
    log = runner.read_batches(spark, target)
    latest = F.max_by(F.struct("messages", "with_comment"), F.col(BATCH_COLUMN)).alias("t")
    return (log.groupBy(*KEYS).agg(latest)
            .select(*KEYS, F.col("t.messages").alias("messages"), F.col("t.with_comment").alias("with_comment")))

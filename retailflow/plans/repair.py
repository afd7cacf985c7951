"""Repair of the stored feedback table, into which two writers put the same events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import normalize_comment
from ..operators.enrichment import ENRICHED_COLUMNS, enrich_texts, release
from ..operators.translation import TableBackend
from ..session import new_run_dir
from ..sinks.tables import replace_table
from ..sources.tables import read_table
from .feedback import PAYLOAD


def merge_copies(feedback: DataFrame) -> DataFrame:
    """One row of those with equal payloads (NULL equals NULL): an enriched one if there
    is any, else a scored one, and of those the one with the lowest id.

    The choice is an aggregate, so copies are merged before they are shuffled.
    """
    others = [name for name in ENRICHED_COLUMNS if name not in PAYLOAD]
    choice = F.struct(F.col("sentiment_method").isNull().alias("bare"), F.col("sentiment_score").isNull().alias("unscored"), *others)
    return feedback.groupBy(*PAYLOAD).agg(F.min(choice).alias("chosen")).select(
        *(F.col(name) if name in PAYLOAD else F.col(f"chosen.{name}") for name in ENRICHED_COLUMNS))


def repair_feedback(feedback: DataFrame, memory: DataFrame, lexicon: DataFrame, target: str) -> DataFrame:
    """Merge copies, enrich the rows left without a score, and make the result the new
    version of the table at ``target``; returns its rows.

    ``feedback`` has the columns of the enriched table and a unique id. Rows with a
    score stay as they are. Repairing the result again changes nothing.
    """
    spark = feedback.sparkSession
    merged_at = new_run_dir(spark, "merged_feedback")
    merge_copies(feedback).write.parquet(merged_at)
    merged = spark.read.parquet(merged_at)
    unscored = merged.where("sentiment_score IS NULL").select("id", *PAYLOAD, normalize_comment(F.col("comment")).alias("text"))
    per_text, cached = enrich_texts(unscored.select("text").distinct(), TableBackend(memory), lexicon)
    try:
        enriched = unscored.join(per_text, "text").select(*ENRICHED_COLUMNS)
        return replace_table(merged.where("sentiment_score IS NOT NULL").union(enriched), target)
    finally:
        release(cached)


def feedback_table_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored feedback table without copies, and with a sentiment for every row."""
    return repair_feedback(read_table(spark, tables_dir, "feedback_enriched").select(*ENRICHED_COLUMNS),
                           read_table(spark, tables_dir, "translation_memory"), read_table(spark, tables_dir, "sentiment_lexicon"),
                           f"{new_run_dir(spark, 'feedback_table_repair')}/feedback")

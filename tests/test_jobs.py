"""End-to-end jobs: loads, intake, streams (tables written to a scratch folder)."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F
from retailflow.plans import messages, sales
from retailflow.sources.sales import CSV_WRITE_OPTIONS, SALES_COLUMNS, read_sales_csv
from retailflow.streaming.landing import land_feedback
from retailflow.streaming.volume import hourly_counts, hourly_volume_stream, read_hourly_volume

from .helpers import rows_of_spark


@pytest.fixture(scope="module")
def small(data_dir):
    return f"{data_dir}/sf0.001"


def split_topic(spark, tables_dir, folder):
    """Write the topic as one file per broker partition, so streams see several batches."""
    msgs = spark.read.parquet(f"{tables_dir}/feedback_messages.parquet")
    msgs.repartition(6, "partition").sortWithinPartitions("offset").write.parquet(folder)
    return folder


def test_sales_load_appends_with_fresh_ids_and_overwrites(spark, small, scratch_dir):
    source = f"{small}/raw_sales.parquet"
    target = f"{scratch_dir}/sales"
    first = sales.run_sales_load(spark, source, target, fmt="parquet", rejects=f"{scratch_dir}/rej")
    second = sales.run_sales_load(spark, source, target, fmt="parquet")
    assert second.row_count == 2 * first.row_count
    ids = spark.read.parquet(target).agg(F.count("id"), F.countDistinct("id")).first()
    assert ids[0] == ids[1] == second.row_count
    again = sales.run_sales_load(spark, source, target, fmt="parquet", mode="overwrite")
    assert again.row_count == first.row_count
    rejected = spark.read.parquet(f"{scratch_dir}/rej")
    assert rejected.filter(F.col("reject_reason").isNull()).count() == 0


def test_sales_load_fails_on_missing_export(spark, scratch_dir):
    with pytest.raises(Exception, match="PATH_NOT_FOUND|does not exist"):
        sales.run_sales_load(spark, f"{scratch_dir}/nothing.csv", f"{scratch_dir}/t")


def test_csv_reader_binds_by_header(spark, small, scratch_dir):
    raw = spark.read.parquet(f"{small}/raw_sales.parquet")
    shuffled = list(reversed(SALES_COLUMNS))
    raw.select(*shuffled).write.options(**CSV_WRITE_OPTIONS).csv(f"{scratch_dir}/csv")
    back = read_sales_csv(spark, f"{scratch_dir}/csv")
    assert back.columns == list(SALES_COLUMNS)
    assert rows_of_spark(back) == rows_of_spark(raw.select(*SALES_COLUMNS))


def test_hourly_volume_stream_equals_whole_table_count(spark, small, scratch_dir):
    topic = split_topic(spark, small, f"{scratch_dir}/topic")
    hourly_volume_stream(spark, topic, f"{scratch_dir}/vol", f"{scratch_dir}/ckpt", max_files_per_trigger=1)
    got = read_hourly_volume(spark, f"{scratch_dir}/vol")
    expected = hourly_counts(spark.read.parquet(f"{small}/feedback_messages.parquet"))
    assert rows_of_spark(got) == rows_of_spark(expected)


def test_detector_accuracy_on_translation_memory(spark, data_dir):
    acc = messages.detector_accuracy(spark, f"{data_dir}/sf0.01").collect()
    assert acc and all(r["accuracy"] >= 0.9 for r in acc), acc


def test_daily_enrichment_health_reconciles_with_split_and_conform(spark, small):
    health = messages.daily_enrichment_health(spark, small).agg(
        *[F.sum(c).alias(c) for c in ("messages", "skipped", "rejected", "enriched")]).first()
    split = messages.split_bad_messages(spark, small)
    conform = messages.conform_feedback(spark, small)
    assert health["messages"] == split.count()
    assert health["skipped"] == split.filter(~F.col("kept")).count()
    assert health["rejected"] == conform.filter(~F.col("fits")).count()
    assert health["enriched"] == conform.filter(F.col("fits")).count()


def test_landing_stream_stops_with_the_table_sink_error(spark, small, scratch_dir):
    blocked = f"{scratch_dir}/blocked"
    with open(blocked, "w") as f:
        f.write("a file where the table folder should be")
    with pytest.raises(Exception, match="STREAM_FAILED|failed"):
        land_feedback(spark, f"{small}/feedback_messages.parquet", f"{blocked}/landing",
                      f"{scratch_dir}/ckpt", console=False)

"""Quality jobs: daily defect counts, suites, checkpoint runs, reports."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import counts
from ..operators import quality as q
from ..session import new_run_dir
from ..sources.tables import read_table
from .sales import SALES_TABLE_SQL, sales_table

CHECKPOINT_RUN_NAME = "manual_run"
CHECKPOINT_BATCH = "batch"


def daily_quality_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Volume and defect counts of the sales and feedback tables, one row.

    Each table is scanned once for all of its counts; the two one-row
    results are folded into one row without a join.
    """
    return counts.daily_counts(sales_table(spark, tables_dir),
                               read_table(spark, tables_dir, "feedback_enriched"))


def sales_suite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sales suite over the sales table a load of raw_sales builds."""
    return q.run_suite(sales_table(spark, tables_dir), q.SALES_SUITE)


def feedback_suite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feedback suite over feedback_enriched."""
    return q.run_suite(read_table(spark, tables_dir, "feedback_enriched"), q.FEEDBACK_SUITE)


def run_quality_checkpoint(spark: SparkSession, pairs: list[tuple[DataFrame, q.Suite]], store: str,
                           run_name: str = CHECKPOINT_RUN_NAME, batch: str = CHECKPOINT_BATCH,
                           raise_on_failure: bool = False) -> DataFrame:
    """Run every suite on its table, append the rule rows to ``store`` under
    one run (same UTC run time for all suites) and return each suite's
    outcome. Raises ``QualityFailure`` only when ``raise_on_failure``."""
    run_time = datetime.now(timezone.utc)
    results = q.run_checkpoint(pairs)
    q.store_results(results, store, run_name, run_time, batch)
    stored = spark.read.parquet(store)
    key = run_time.strftime(q.STORE_KEY_FORMAT)
    this_run = stored.filter((F.col("run_name") == run_name) & (F.col("run_key") == key))
    outcome = (q.suite_outcomes(this_run)
               .select("suite", "run_name", "batch", "run_time", "rules", "failed_rules", "success"))
    if raise_on_failure:
        failed = [r["suite"] for r in outcome.filter(~F.col("success")).select("suite").collect()]
        if failed:
            raise q.QualityFailure(f"suites failed: {sorted(failed)}")
    return outcome


def _checkpoint_pairs(spark: SparkSession, tables_dir: str):
    return [(sales_table(spark, tables_dir), q.SALES_SUITE),
            (read_table(spark, tables_dir, "feedback_enriched"), q.FEEDBACK_SUITE)]


def quality_checkpoint_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Checkpoint run of both suites into a fresh results store."""
    store = f"{new_run_dir(spark, 'quality_checkpoint')}/results"
    return run_quality_checkpoint(spark, _checkpoint_pairs(spark, tables_dir), store)


def validation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report of the results store after one checkpoint run."""
    store = f"{new_run_dir(spark, 'validation_report')}/results"
    run_quality_checkpoint(spark, _checkpoint_pairs(spark, tables_dir), store)
    return q.validation_report(spark.read.parquet(store))


# Column limits of the campaign mapping, in code points.
MAPPING_KEY_LIMIT = 50
MAPPING_PRODUCT_LIMIT = 255


def check_campaign_mapping(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check of the campaign mapping against its table rules: key unique and non-NULL,
    lengths within limits. Duplicate keys are counted per key first, then
    folded with the row-level counts."""
    m = read_table(spark, tables_dir, "campaign_product_mapping")
    per_key = (m.groupBy("campaign_id")
               .agg(F.count(F.lit(1)).alias("n"),
                    F.count_if(F.length("product") > MAPPING_PRODUCT_LIMIT).alias("long_products"),
                    F.count_if(F.col("product").isNull()).alias("null_products")))
    key = F.col("campaign_id")
    out = per_key.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("rows"),
        F.coalesce(F.sum(F.when(key.isNull(), F.col("n"))), F.lit(0)).cast("long").alias("null_keys"),
        F.count_if(key.isNotNull() & (F.col("n") > 1)).alias("duplicate_keys"),
        F.coalesce(F.sum(F.when(F.length(key) > MAPPING_KEY_LIMIT, F.col("n"))), F.lit(0)).cast("long")
        .alias("long_keys"),
        F.coalesce(F.sum("long_products"), F.lit(0)).cast("long").alias("long_products"),
        F.coalesce(F.sum("null_products"), F.lit(0)).cast("long").alias("null_products"))
    valid = ((F.col("null_keys") == 0) & (F.col("duplicate_keys") == 0)
             & (F.col("long_keys") == 0) & (F.col("long_products") == 0))
    return out.withColumn("valid", valid)


# ------------------------------------------------ reference SQL (DuckDB)

DAILY_QUALITY_COUNTS_SQL = f"""
SELECT s.sales_count, f.feedback_count, s.null_sale_date, s.bad_quantity,
       f.null_feedback_date, f.null_comment
FROM (SELECT count(*) AS sales_count, count(*) FILTER (WHERE sale_date IS NULL) AS null_sale_date,
             count(*) FILTER (WHERE quantity <= 0) AS bad_quantity FROM ({SALES_TABLE_SQL})) s,
     (SELECT count(*) AS feedback_count, count(*) FILTER (WHERE feedback_date IS NULL) AS null_feedback_date,
             count(*) FILTER (WHERE comment IS NULL OR comment = '') AS null_comment FROM feedback_enriched) f
"""

_RULE_COLUMNS = "suite, expectation, \"column\", severity, element_count, missing_count, unexpected_count, success"

SALES_SUITE_SQL = f"""
WITH t AS ({SALES_TABLE_SQL}),
c AS (SELECT count(*) AS n, count(*) FILTER (WHERE sale_date IS NULL) AS null_date,
             count(*) FILTER (WHERE quantity IS NULL) AS null_q, count(*) FILTER (WHERE quantity IS NOT NULL AND quantity < 1) AS bad_q,
             count(*) FILTER (WHERE total_amount IS NULL) AS null_t, count(*) FILTER (WHERE total_amount IS NOT NULL AND total_amount < 0) AS bad_t
      FROM t)
SELECT {_RULE_COLUMNS} FROM (
  SELECT 'sales_suite' AS suite, 'expect_column_to_exist' AS expectation, 'sale_date' AS "column",
         'critical' AS severity, NULL::BIGINT AS element_count, NULL::BIGINT AS missing_count,
         NULL::BIGINT AS unexpected_count, true AS success FROM c
  UNION ALL SELECT 'sales_suite', 'expect_column_values_to_not_be_null', 'sale_date', 'critical',
         n, null_date, null_date, null_date = 0 FROM c
  UNION ALL SELECT 'sales_suite', 'expect_column_values_to_be_between', 'quantity', 'critical',
         n, null_q, bad_q, bad_q = 0 FROM c
  UNION ALL SELECT 'sales_suite', 'expect_column_values_to_be_between', 'total_amount', 'critical',
         n, null_t, bad_t, bad_t = 0 FROM c)
"""

FEEDBACK_SUITE_SQL = f"""
WITH c AS (SELECT count(*) AS n, count(*) FILTER (WHERE campaign_id IS NULL) AS null_c,
                  count(*) FILTER (WHERE sentiment_label IS NULL) AS null_l,
                  count(*) FILTER (WHERE sentiment_label IS NOT NULL
                           AND sentiment_label NOT IN ('positive', 'neutral', 'negative')) AS bad_l
           FROM feedback_enriched)
SELECT {_RULE_COLUMNS} FROM (
  SELECT 'feedback_suite' AS suite, 'expect_column_to_exist' AS expectation, 'campaign_id' AS "column",
         'critical' AS severity, NULL::BIGINT AS element_count, NULL::BIGINT AS missing_count,
         NULL::BIGINT AS unexpected_count, true AS success FROM c
  UNION ALL SELECT 'feedback_suite', 'expect_column_values_to_not_be_null', 'campaign_id', 'critical',
         n, null_c, null_c, null_c = 0 FROM c
  UNION ALL SELECT 'feedback_suite', 'expect_column_values_to_be_in_set', 'sentiment_label', 'critical',
         n, null_l, bad_l, bad_l = 0 FROM c)
"""

CHECK_CAMPAIGN_MAPPING_SQL = """
SELECT rows, null_keys, duplicate_keys, long_keys, long_products, null_products,
       null_keys = 0 AND duplicate_keys = 0 AND long_keys = 0 AND long_products = 0 AS valid
FROM (SELECT count(*) AS rows,
             count(*) FILTER (WHERE campaign_id IS NULL) AS null_keys,
             (SELECT count(*) FROM (SELECT campaign_id FROM campaign_product_mapping
                                    WHERE campaign_id IS NOT NULL GROUP BY campaign_id
                                    HAVING count(*) > 1)) AS duplicate_keys,
             count(*) FILTER (WHERE length(campaign_id) > 50) AS long_keys,
             count(*) FILTER (WHERE length(product) > 255) AS long_products,
             count(*) FILTER (WHERE product IS NULL) AS null_products
      FROM campaign_product_mapping)
"""

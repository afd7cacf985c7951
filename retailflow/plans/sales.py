"""Sales jobs: the export load and the sales reports."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.dates import parse_sale_date
from ..functions.numbers import to_money
from ..functions.text import whitespace_class
from ..operators import sales as ops
from ..session import new_run_dir
from ..sinks.tables import append_table, id_block_end, next_free_id, record_next_id
from ..sources.sales import SALES_COLUMNS, read_sales_export
from ..sources.tables import read_table, table_path


def _raw_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "raw_sales").select(*SALES_COLUMNS)


# ---------------------------------------------------------------- the load

@dataclass
class SalesLoadResult:
    table: str
    rejects: str | None
    row_count: int


def run_sales_load(spark: SparkSession, source: str, target: str, fmt: str = "csv",
                   mode: str = "append", rejects: str | None = None) -> SalesLoadResult:
    """Load the sales export at ``source`` into the Parquet table ``target``.

    Lines with a positive numeric quantity are typed; lines breaking the
    table's limits go to ``rejects`` with their reason; the rest are appended
    with new ids (or replace the table with ``mode='overwrite'``). Each load
    reserves a block of ids after the previous load's block, so no append
    reuses an id. Loads into one table run one at a time. Returns the
    table's row count after the load, as the post-load check reports it.
    A missing ``source`` raises.
    """
    raw = read_sales_export(spark, source, fmt)
    fitting, rejected = ops.split_sales_lines(raw)
    typed = ops.type_sales(fitting)
    start = next_free_id(spark, target) if mode == "append" else 1
    # The typed rows are a narrow map of the scan, so the partition count
    # that assign_ids sees is known before anything runs.
    block_end = id_block_end(start, typed.rdd.getNumPartitions())
    rows = ops.assign_ids(typed, start).select(*ops.SALES_TABLE_COLUMNS)
    if mode == "append":  # reserved first, so a load that stops halfway leaves a gap, not repeated ids
        record_next_id(spark, target, block_end)
    append_table(rows, target, mode=mode)
    if mode != "append":  # replacing the table also removes its ledger
        record_next_id(spark, target, block_end)
    if rejects:
        rejected.write.mode("append").parquet(rejects)
    count = spark.read.parquet(target).count()
    return SalesLoadResult(target, rejects, count)


def sales_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load raw_sales into a new sales table and return the table's rows."""
    run = new_run_dir(spark, "sales_load")
    result = run_sales_load(spark, table_path(tables_dir, "raw_sales"), f"{run}/sales",
                            fmt="parquet", rejects=f"{run}/rejects")
    return spark.read.parquet(result.table)


def sales_row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count of the sales table after loading raw_sales into an empty table."""
    run = new_run_dir(spark, "sales_row_count")
    result = run_sales_load(spark, table_path(tables_dir, "raw_sales"), f"{run}/sales",
                            fmt="parquet")
    return spark.range(1).select(F.lit(result.row_count).cast("long").alias("row_count"))


def sales_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sales table as a load of raw_sales builds it (not written)."""
    return ops.sales_rows(_raw_sales(spark, tables_dir))


# ------------------------------------------------------- per-line transforms

def sale_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sale date text beside its strict ``yyyy-MM-dd`` parse."""
    raw = _raw_sales(spark, tables_dir)
    return raw.select(F.col("sale_date").alias("sale_date_text"),
                      parse_sale_date(F.col("sale_date")).alias("sale_date"))


def money_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unit price and total texts beside their DECIMAL(10,2) values."""
    raw = _raw_sales(spark, tables_dir)
    return raw.select(
        F.col("unit_price").alias("unit_price_text"), to_money(F.col("unit_price")).alias("unit_price"),
        F.col("total_amount").alias("total_amount_text"), to_money(F.col("total_amount")).alias("total_amount"))


def positive_quantity_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export lines the load keeps: quantity is a number greater than 0."""
    return ops.positive_quantity(_raw_sales(spark, tables_dir))


def conformed_sales_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept lines checked against the table's length limits, with the reason."""
    kept = ops.positive_quantity(_raw_sales(spark, tables_dir))
    return ops.conform_sales(kept).select("username", "country", "product", "fits", "reject_reason")


def sales_lines_with_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every export line with a unique surrogate id."""
    return ops.assign_ids(_raw_sales(spark, tables_dir))


# ------------------------------------------------------------------ reports

def sales_duplicate_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export lines occurring more than once (all seven texts equal, NULL
    equal to NULL), with their number of copies. Copies are counted before
    the shuffle, so a hot repeated line does not overload one task.
    """
    raw = _raw_sales(spark, tables_dir)
    return (raw.groupBy(*SALES_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
            .filter(F.col("copies") >= 2))


def sales_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales per (day, country, product): rows, units, revenue, refunds."""
    sales = sales_table(spark, tables_dir)
    return (sales.groupBy("sale_date", "country", "product")
            .agg(F.count(F.lit(1)).alias("sales_rows"),
                 F.sum(F.col("quantity").cast("long")).alias("units"),
                 F.sum("total_amount").cast("decimal(20,2)").alias("revenue"),
                 F.count_if(F.col("total_amount") < 0).alias("refunds")))


def top_products(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` products with the highest revenue in each month.

    Revenue is aggregated per (month, product) first, so the ranking window
    only sees one row per product and month, never the raw sales rows.
    """
    sales = sales_table(spark, tables_dir).filter(
        F.col("sale_date").isNotNull() & F.col("product").isNotNull())
    monthly = (sales.groupBy(F.trunc("sale_date", "month").alias("month"), "product")
               .agg(F.coalesce(F.sum("total_amount"), F.lit(0)).cast("decimal(20,2)").alias("revenue"),
                    F.count(F.lit(1)).alias("sales_rows")))
    w = Window.partitionBy("month").orderBy(F.col("revenue").desc(), F.col("product").asc())
    return (monthly.withColumn("rank", F.row_number().over(w))
            .filter(F.col("rank") <= k)
            .select("month", F.col("rank").cast("int").alias("rank"), "product", "revenue", "sales_rows"))


def approx_sale_amount_quantiles(spark: SparkSession, tables_dir: str,
                                 accuracy: int = 10000) -> DataFrame:
    """Approximate p50/p90/p99 of sale totals per country.

    ``percentile_approx`` keeps a bounded sketch per country and merges
    partial sketches, so a country holding most rows costs no more memory.
    ``accuracy`` 10000 bounds the rank error to 0.01% of the rows.
    """
    sales = sales_table(spark, tables_dir)
    total = F.col("total_amount").cast("double")
    q = F.percentile_approx(total, [0.5, 0.9, 0.99], accuracy)
    return (sales.groupBy("country")
            .agg(F.count(F.lit(1)).alias("sales_rows"),
                 F.count(total).alias("priced_rows"),
                 q.alias("q"))
            .select("country", "sales_rows", "priced_rows",
                    F.col("q")[0].alias("p50_total"), F.col("q")[1].alias("p90_total"),
                    F.col("q")[2].alias("p99_total")))


def country_month_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per country and calendar month of loaded sales: rows, units, revenue,
    refunds, and the country's share of the month's revenue.

    The share window runs over the (country, month) aggregates, one row per
    country in each month, never over sales rows.
    """
    sales = sales_table(spark, tables_dir).filter(F.col("sale_date").isNotNull())
    monthly = (sales.groupBy(F.trunc("sale_date", "month").alias("month"), "country")
               .agg(F.count(F.lit(1)).alias("sales_rows"),
                    F.sum(F.col("quantity").cast("long")).alias("units"),
                    F.coalesce(F.sum("total_amount"), F.lit(0)).cast("decimal(20,2)").alias("revenue"),
                    F.count_if(F.col("total_amount") < 0).alias("refunds")))
    month_total = F.sum("revenue").over(Window.partitionBy("month"))
    return monthly.withColumn(
        "revenue_share",
        F.when(month_total != 0, (F.col("revenue") / month_total).cast("double")))


def buyer_repeat_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per calendar month: distinct buyers, buyers with more than one purchase
    that month, and the repeat buyers' share of the month's revenue.

    Purchases are first counted per (month, buyer) with map-side partial
    aggregation, so a bulk account is one row per month before the second
    aggregation.
    """
    named = F.col("username").isNotNull() & (F.col("username") != "") & F.col("sale_date").isNotNull()
    per_buyer = (sales_table(spark, tables_dir).filter(named)
                 .groupBy(F.trunc("sale_date", "month").alias("month"), "username")
                 .agg(F.count(F.lit(1)).alias("purchases"),
                      F.coalesce(F.sum("total_amount"), F.lit(0)).alias("revenue")))
    repeat = F.col("purchases") > 1
    out = (per_buyer.groupBy("month")
           .agg(F.count(F.lit(1)).alias("buyers"), F.count_if(repeat).alias("repeat_buyers"),
                F.sum("revenue").cast("decimal(20,2)").alias("revenue"),
                F.coalesce(F.sum(F.when(repeat, F.col("revenue"))), F.lit(0)).cast("decimal(20,2)")
                .alias("repeat_revenue")))
    return out.withColumn("repeat_revenue_share",
                          F.when(F.col("revenue") != 0,
                                 (F.col("repeat_revenue") / F.col("revenue")).cast("double")))



# ------------------------------------------------ reference SQL (DuckDB)
# Each constant states a job's result in DuckDB SQL over the tables as
# views; the tests compare the Spark job with it.

_WS = whitespace_class("re2")
def _strip_sql(col: str) -> str:
    return "regexp_replace(" + col + ", '\\A" + _WS + "+|" + _WS + "+\\z', '', 'g')"
_LITERAL = "[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?"


def _money_sql(col: str) -> str:
    s = _strip_sql(col)
    return (f"CASE WHEN regexp_full_match({s}, '{_LITERAL}') "
            f"THEN TRY_CAST(round(TRY_CAST({s} AS DECIMAL(38,18)), 2) AS DECIMAL(10,2)) END")


def _sale_date_sql(col: str) -> str:
    return (f"CASE WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN CAST(try_strptime({col}, '%Y-%m-%d') AS DATE) END")


_Q = _strip_sql("quantity")
POSITIVE_QUANTITY_CONDITION_SQL = (
    f"coalesce(regexp_full_match({_Q}, '{_LITERAL}') AND NOT starts_with({_Q}, '-') "
    f"AND regexp_matches(regexp_replace({_Q}, '[eE].*$', ''), '[1-9]'), false)")
# (The SQL states positivity as sign and digit checks; the Spark job uses one
# equivalent regex.)

POSITIVE_QUANTITY_LINES_SQL = f"""
SELECT username, sale_date, country, product, quantity, unit_price, total_amount
FROM raw_sales WHERE {POSITIVE_QUANTITY_CONDITION_SQL}
"""

# The sales table a load builds from raw_sales (without ids).
SALES_TABLE_SQL = f"""
SELECT username, {_sale_date_sql('sale_date')} AS sale_date, country, product,
       CAST(round_even(TRY_CAST({_Q} AS DECIMAL(38,18)), 0) AS INTEGER) AS quantity,
       {_money_sql('unit_price')} AS unit_price,
       {_money_sql('total_amount')} AS total_amount
FROM raw_sales
WHERE {POSITIVE_QUANTITY_CONDITION_SQL}
  AND coalesce(length(username) <= 255, true)
  AND coalesce(length(country) <= 100, true)
  AND coalesce(length(product) <= 255, true)
  AND round_even(TRY_CAST({_Q} AS DECIMAL(38,18)), 0) <= 2147483647
"""

SALE_DATES_SQL = f"SELECT sale_date AS sale_date_text, {_sale_date_sql('sale_date')} AS sale_date FROM raw_sales"

MONEY_VALUES_SQL = f"""
SELECT unit_price AS unit_price_text, {_money_sql('unit_price')} AS unit_price,
       total_amount AS total_amount_text, {_money_sql('total_amount')} AS total_amount
FROM raw_sales
"""

CONFORMED_SALES_LINES_SQL = f"""
SELECT username, country, product,
       reject_reason IS NULL AS fits, reject_reason
FROM (SELECT username, country, product,
             CASE WHEN length(username) > 255 THEN 'username_too_long'
                  WHEN length(country) > 100 THEN 'country_too_long'
                  WHEN length(product) > 255 THEN 'product_too_long' END AS reject_reason
      FROM raw_sales WHERE {POSITIVE_QUANTITY_CONDITION_SQL})
"""

SALES_ROW_COUNT_SQL = f"SELECT count(*) AS row_count FROM ({SALES_TABLE_SQL})"

SALES_DUPLICATE_LINES_SQL = """
SELECT username, sale_date, country, product, quantity, unit_price, total_amount, count(*) AS copies
FROM raw_sales
GROUP BY ALL
HAVING count(*) >= 2
"""

SALES_SUMMARY_SQL = f"""
SELECT sale_date, country, product, count(*) AS sales_rows,
       sum(quantity)::BIGINT AS units,
       CAST(sum(total_amount) AS DECIMAL(20,2)) AS revenue,
       count(*) FILTER (WHERE total_amount < 0) AS refunds
FROM ({SALES_TABLE_SQL})
GROUP BY sale_date, country, product
"""

TOP_PRODUCTS_SQL = f"""
SELECT month, rank, product, revenue, sales_rows FROM (
  SELECT month, product, revenue, sales_rows,
         CAST(row_number() OVER (PARTITION BY month ORDER BY revenue DESC, product ASC) AS INTEGER) AS rank
  FROM (SELECT date_trunc('month', sale_date)::DATE AS month, product,
               CAST(coalesce(sum(total_amount), 0) AS DECIMAL(20,2)) AS revenue, count(*) AS sales_rows
        FROM ({SALES_TABLE_SQL})
        WHERE sale_date IS NOT NULL AND product IS NOT NULL
        GROUP BY 1, 2))
WHERE rank <= 10
"""

COUNTRY_MONTH_REVENUE_SQL = f"""
SELECT month, country, sales_rows, units, revenue, refunds,
       CASE WHEN sum(revenue) OVER (PARTITION BY month) <> 0
            THEN CAST(revenue AS DOUBLE) / CAST(sum(revenue) OVER (PARTITION BY month) AS DOUBLE) END
            AS revenue_share
FROM (SELECT date_trunc('month', sale_date)::DATE AS month, country, count(*) AS sales_rows,
             sum(quantity)::BIGINT AS units,
             CAST(coalesce(sum(total_amount), 0) AS DECIMAL(20,2)) AS revenue,
             count(*) FILTER (WHERE total_amount < 0) AS refunds
      FROM ({SALES_TABLE_SQL}) WHERE sale_date IS NOT NULL GROUP BY 1, 2)
"""

BUYER_REPEAT_RATE_SQL = f"""
SELECT month, count(*) AS buyers, count(*) FILTER (WHERE purchases > 1) AS repeat_buyers,
       CAST(sum(revenue) AS DECIMAL(20,2)) AS revenue,
       CAST(coalesce(sum(revenue) FILTER (WHERE purchases > 1), 0) AS DECIMAL(20,2)) AS repeat_revenue,
       CASE WHEN sum(revenue) <> 0
            THEN CAST(coalesce(sum(revenue) FILTER (WHERE purchases > 1), 0) AS DOUBLE)
                 / CAST(sum(revenue) AS DOUBLE) END AS repeat_revenue_share
FROM (SELECT date_trunc('month', sale_date)::DATE AS month, username, count(*) AS purchases,
             coalesce(sum(total_amount), 0) AS revenue
      FROM ({SALES_TABLE_SQL})
      WHERE username IS NOT NULL AND username <> '' AND sale_date IS NOT NULL
      GROUP BY 1, 2)
GROUP BY month
"""

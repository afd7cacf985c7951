"""Dashboard queries that combine sales, feedback and the campaign mapping.

Every join here is between aggregates: each side is grouped by the join key
first (with map-side partial aggregation), so hot keys such as the bulk
buyer account or the dominant campaign never reach the join as raw rows.
The campaign mapping is a small dimension; adaptive execution broadcasts it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import strip_ws, whitespace_class
from ..sources.tables import read_table
from .sales import SALES_TABLE_SQL, sales_table


def _valid_score():
    s = F.col("sentiment_score")
    return F.when(s.isNotNull() & ~F.isnan(s), s)


def product_sales_vs_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product: sales rows and revenue beside feedback rows and mean
    score of the campaigns mapped to it (exact text on both joins)."""
    sales = (sales_table(spark, tables_dir).filter(F.col("product").isNotNull())
             .groupBy("product")
             .agg(F.count(F.lit(1)).alias("sales_rows"),
                  F.sum("total_amount").cast("decimal(20,2)").alias("revenue")))
    per_campaign = (read_table(spark, tables_dir, "feedback_enriched")
                    .filter(F.col("campaign_id").isNotNull())
                    .groupBy("campaign_id")
                    .agg(F.count(F.lit(1)).alias("rows"), F.sum(_valid_score()).alias("score_sum"),
                         F.count(_valid_score()).alias("score_n")))
    mapping = (read_table(spark, tables_dir, "campaign_product_mapping")
               .select("campaign_id", "product").filter(F.col("product").isNotNull()))
    feedback = (per_campaign.join(mapping, "campaign_id")
                .groupBy("product")
                .agg(F.sum("rows").cast("long").alias("feedback_rows"),
                     (F.sum("score_sum") / F.sum("score_n")).alias("avg_score")))
    return (sales.join(feedback, "product", "full_outer")
            .select("product",
                    F.coalesce("sales_rows", F.lit(0)).cast("long").alias("sales_rows"),
                    "revenue",
                    F.coalesce("feedback_rows", F.lit(0)).cast("long").alias("feedback_rows"),
                    "avg_score"))


def buyer_feedback_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per username (exact text; NULL and '' left out): purchases and revenue
    beside feedback rows and mean score."""
    named = F.col("username").isNotNull() & (F.col("username") != "")
    sales = (sales_table(spark, tables_dir).filter(named).groupBy("username")
             .agg(F.count(F.lit(1)).alias("purchases"),
                  F.sum("total_amount").cast("decimal(20,2)").alias("revenue")))
    feedback = (read_table(spark, tables_dir, "feedback_enriched").filter(named).groupBy("username")
                .agg(F.count(F.lit(1)).alias("feedback_rows"), F.avg(_valid_score()).alias("avg_score")))
    return (sales.join(feedback, "username", "full_outer")
            .select("username",
                    F.coalesce("purchases", F.lit(0)).cast("long").alias("purchases"),
                    "revenue",
                    F.coalesce("feedback_rows", F.lit(0)).cast("long").alias("feedback_rows"),
                    "avg_score"))


def unmatched_mapping_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mapping rows whose product is NULL or matches no sales product exactly,
    flagged when a sales product matches after trimming and lower-casing."""
    products = sales_table(spark, tables_dir).select("product").filter(F.col("product").isNotNull()).distinct()
    mapping = read_table(spark, tables_dir, "campaign_product_mapping").select("campaign_id", "product")
    unmatched = mapping.join(products, "product", "left_anti")
    norm = F.lower(strip_ws(F.col("product")))
    near = products.select(norm.alias("_norm")).distinct().withColumn("_hit", F.lit(True))
    flagged = unmatched.withColumn("_norm", norm).join(near, "_norm", "left")
    return flagged.select(
        "campaign_id", "product",
        F.when(F.col("product").isNull(), F.lit(None).cast("boolean"))
        .otherwise(F.coalesce(F.col("_hit"), F.lit(False))).alias("near_match"))


LIFT_WINDOW_DAYS = 28


def campaign_sales_lift(spark: SparkSession, tables_dir: str, days: int = LIFT_WINDOW_DAYS) -> DataFrame:
    """Per campaign mapped to a product: the product's sales in the ``days``
    days from the campaign's first feedback date (that day included) against
    the ``days`` days before it.

    The date range is turned into an equi-join: each campaign expands to its
    2 x ``days`` window days (a fixed number) and joins the product's daily
    sales aggregates on (product, day), so no campaign is paired with every
    sales day of its product.
    """
    first = (read_table(spark, tables_dir, "feedback_enriched")
             .filter(F.col("campaign_id").isNotNull() & F.col("feedback_date").isNotNull())
             .groupBy("campaign_id").agg(F.min("feedback_date").alias("first_feedback_date")))
    mapping = (read_table(spark, tables_dir, "campaign_product_mapping")
               .select("campaign_id", "product").filter(F.col("product").isNotNull()))
    campaigns = first.join(mapping, "campaign_id")
    window_days = campaigns.select(
        "campaign_id", "product", "first_feedback_date",
        F.explode(F.sequence(F.lit(-days), F.lit(days - 1))).alias("offset"))
    window_days = window_days.withColumn("day", F.date_add("first_feedback_date", F.col("offset")))
    daily = (sales_table(spark, tables_dir).filter(F.col("product").isNotNull() & F.col("sale_date").isNotNull())
             .groupBy("product", F.col("sale_date").alias("day"))
             .agg(F.count(F.lit(1)).alias("rows"), F.sum("total_amount").alias("revenue")))
    joined = window_days.join(daily, ["product", "day"], "left")
    after = F.col("offset") >= 0
    out = (joined.groupBy("campaign_id", "product", "first_feedback_date")
           .agg(F.coalesce(F.sum(F.when(~after, F.col("rows"))), F.lit(0)).cast("long").alias("sales_before"),
                F.coalesce(F.sum(F.when(~after, F.col("revenue"))), F.lit(0)).cast("decimal(20,2)")
                .alias("revenue_before"),
                F.coalesce(F.sum(F.when(after, F.col("rows"))), F.lit(0)).cast("long").alias("sales_after"),
                F.coalesce(F.sum(F.when(after, F.col("revenue"))), F.lit(0)).cast("decimal(20,2)")
                .alias("revenue_after")))
    return out.withColumn("revenue_lift", (F.col("revenue_after") - F.col("revenue_before")).cast("decimal(20,2)"))



# ------------------------------------------------ reference SQL (DuckDB)

_VALID = "CASE WHEN f.sentiment_score IS NOT NULL AND NOT isnan(f.sentiment_score) THEN f.sentiment_score END"
def _strip_sql(col: str) -> str:
    ws = whitespace_class("re2")
    return "regexp_replace(" + col + ", '\\A" + ws + "+|" + ws + "+\\z', '', 'g')"

PRODUCT_SALES_VS_SENTIMENT_SQL = f"""
WITH s AS (SELECT product, count(*) AS sales_rows, CAST(sum(total_amount) AS DECIMAL(20,2)) AS revenue
           FROM ({SALES_TABLE_SQL}) WHERE product IS NOT NULL GROUP BY product),
fb AS (SELECT m.product, count(*) AS feedback_rows, avg({_VALID}) AS avg_score
       FROM feedback_enriched f JOIN campaign_product_mapping m ON f.campaign_id = m.campaign_id
       WHERE m.product IS NOT NULL GROUP BY m.product)
SELECT coalesce(s.product, fb.product) AS product,
       coalesce(s.sales_rows, 0) AS sales_rows, s.revenue,
       coalesce(fb.feedback_rows, 0) AS feedback_rows, fb.avg_score
FROM s FULL OUTER JOIN fb ON s.product = fb.product
"""

BUYER_FEEDBACK_OVERVIEW_SQL = f"""
WITH s AS (SELECT username, count(*) AS purchases, CAST(sum(total_amount) AS DECIMAL(20,2)) AS revenue
           FROM ({SALES_TABLE_SQL}) WHERE username IS NOT NULL AND username <> '' GROUP BY username),
fb AS (SELECT f.username, count(*) AS feedback_rows, avg({_VALID}) AS avg_score
       FROM feedback_enriched f WHERE f.username IS NOT NULL AND f.username <> '' GROUP BY f.username)
SELECT coalesce(s.username, fb.username) AS username,
       coalesce(s.purchases, 0) AS purchases, s.revenue,
       coalesce(fb.feedback_rows, 0) AS feedback_rows, fb.avg_score
FROM s FULL OUTER JOIN fb ON s.username = fb.username
"""

UNMATCHED_MAPPING_PRODUCTS_SQL = f"""
WITH p AS (SELECT DISTINCT product FROM ({SALES_TABLE_SQL}) WHERE product IS NOT NULL)
SELECT m.campaign_id, m.product,
       CASE WHEN m.product IS NULL THEN NULL
            ELSE EXISTS (SELECT 1 FROM p WHERE lower({_strip_sql('p.product')})
                                           = lower({_strip_sql('m.product')})) END AS near_match
FROM campaign_product_mapping m
WHERE m.product IS NULL OR NOT EXISTS (SELECT 1 FROM p WHERE p.product = m.product)
"""

CAMPAIGN_SALES_LIFT_SQL = f"""
WITH first AS (SELECT campaign_id, min(feedback_date) AS first_feedback_date FROM feedback_enriched
               WHERE campaign_id IS NOT NULL AND feedback_date IS NOT NULL GROUP BY campaign_id),
c AS (SELECT f.campaign_id, m.product, f.first_feedback_date
      FROM first f JOIN campaign_product_mapping m ON f.campaign_id = m.campaign_id
      WHERE m.product IS NOT NULL),
s AS (SELECT product, sale_date, total_amount FROM ({SALES_TABLE_SQL})
      WHERE product IS NOT NULL AND sale_date IS NOT NULL)
SELECT c.campaign_id, c.product, c.first_feedback_date,
       count(s.sale_date) FILTER (WHERE s.sale_date < c.first_feedback_date) AS sales_before,
       CAST(coalesce(sum(s.total_amount) FILTER (WHERE s.sale_date < c.first_feedback_date), 0)
            AS DECIMAL(20,2)) AS revenue_before,
       count(s.sale_date) FILTER (WHERE s.sale_date >= c.first_feedback_date) AS sales_after,
       CAST(coalesce(sum(s.total_amount) FILTER (WHERE s.sale_date >= c.first_feedback_date), 0)
            AS DECIMAL(20,2)) AS revenue_after,
       CAST(coalesce(sum(s.total_amount) FILTER (WHERE s.sale_date >= c.first_feedback_date), 0)
            - coalesce(sum(s.total_amount) FILTER (WHERE s.sale_date < c.first_feedback_date), 0)
            AS DECIMAL(20,2)) AS revenue_lift
FROM c LEFT JOIN s ON s.product = c.product
  AND s.sale_date >= c.first_feedback_date - INTERVAL {LIFT_WINDOW_DAYS} DAY
  AND s.sale_date < c.first_feedback_date + INTERVAL {LIFT_WINDOW_DAYS} DAY
GROUP BY c.campaign_id, c.product, c.first_feedback_date
"""

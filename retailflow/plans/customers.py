"""What buyers purchase and say: sales, feedback and the campaign mapping, per user and product.

A bulk account or a dominant product can hold a large share of all rows. Rows are
therefore counted per day, campaign or word before they are brought together, so
that no window or group holds more than those.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import new_run_dir
from ..sources.tables import read_table
from .sales import SALES_TABLE_SQL, sales_table

#: Products of a basket that one task pairs with the others.
BASKET_SLICE = 1_000
#: Days between two complaints that belong together.
COMPLAINT_DAYS = 30
#: Words reported for a product.
COMPLAINT_WORDS = 10
WORD = r"(\p{L}+(?:'\p{L}+)*)"


def _named(column: str = "username") -> Column:
    return F.col(column).isNotNull() & (F.col(column) != "")


def _product_of_campaign(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "campaign_product_mapping").where("product IS NOT NULL").select("campaign_id", "product")


def verified_buyer_feedback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feedback row on a mapped campaign: the user's purchases of its product up to
    the feedback date, and the last of them.

    Purchases are added up over the days on which a user bought or commented on a
    product, so each feedback row finds its total by its own date.
    """
    feedback = read_table(spark, tables_dir, "feedback_enriched").select("id", "username", "feedback_date", "campaign_id").join(
        _product_of_campaign(spark, tables_dir), "campaign_id")
    key = ["username", "product", "day"]
    bought = sales_table(spark, tables_dir).where(_named() & F.col("product").isNotNull() & F.col("sale_date").isNotNull()).groupBy(
        "username", "product", F.col("sale_date").alias("day")).agg(F.count("*").alias("sales"))
    asked = feedback.where(_named() & F.col("feedback_date").isNotNull()).select(
        "username", "product", F.col("feedback_date").alias("day")).distinct().withColumn("sales", F.lit(None).cast("long"))
    days = bought.union(asked).groupBy(*key).agg(F.sum("sales").alias("sales"), F.bool_or(F.col("sales").isNull()).alias("asked"))
    so_far = Window.partitionBy("username", "product").orderBy("day")
    totals = days.withColumn("purchases", F.sum("sales").over(so_far)).withColumn(
        "last_purchase", F.max(F.when(F.col("sales") > 0, F.col("day"))).over(so_far)).where("asked AND purchases > 0")
    purchases = F.coalesce("purchases", F.lit(0))
    return feedback.withColumnRenamed("feedback_date", "day").join(totals.select(*key, "purchases", "last_purchase"), key, "left").select(
        "id", "product", purchases.alias("purchases"), "last_purchase", (purchases > 0).alias("verified"))


def repeat_complainers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users with negative feedback on two or more campaigns within 30 days, and what they bought.

    Another campaign is near a complaint if the least or the greatest campaign within
    30 days differs from its own; both are found from one row per user and day.
    """
    complaints = read_table(spark, tables_dir, "feedback_enriched").where(
        _named() & (F.col("sentiment_label") == "negative") & F.col("feedback_date").isNotNull() & F.col("campaign_id").isNotNull())
    complaints = complaints.groupBy("username", "feedback_date", "campaign_id").agg(F.count("*").alias("complaints"))
    days = complaints.groupBy("username", "feedback_date").agg(F.min("campaign_id").alias("least"), F.max("campaign_id").alias("greatest"))
    near = Window.partitionBy("username").orderBy(F.unix_date("feedback_date")).rangeBetween(-COMPLAINT_DAYS, COMPLAINT_DAYS)
    days = days.select("username", "feedback_date", F.min("least").over(near).alias("least"), F.max("greatest").over(near).alias("greatest"))
    counting = complaints.join(days, ["username", "feedback_date"]).where("least != campaign_id OR greatest != campaign_id")
    # By campaign first, so that a user's distinct campaigns are counted without collecting them.
    users = counting.groupBy("username", "campaign_id").agg(
        F.sum("complaints").alias("complaints"), F.min("feedback_date").alias("first"), F.max("feedback_date").alias("last")).groupBy("username").agg(
        F.sum("complaints").alias("complaints"), F.count("*").alias("campaigns"), F.min("first").alias("first_complaint"), F.max("last").alias("last_complaint"))
    sales = sales_table(spark, tables_dir).where(_named()).groupBy("username").agg(
        F.count("*").alias("purchases"), F.sum("total_amount").cast("decimal(20,2)").alias("revenue"),
        F.max("sale_date").alias("last_purchase"), F.array_sort(F.collect_set("product")).alias("products"))
    return users.join(sales, "username", "left").select(
        *users.columns, F.coalesce("purchases", F.lit(0)).alias("purchases"), "revenue", "last_purchase",
        F.coalesce("products", F.array().cast("array<string>")).alias("products"))


def product_pairs(baskets: DataFrame, basket: list[str], basket_slice: int = BASKET_SLICE) -> DataFrame:
    """Baskets that hold both of two products: product_a, product_b and baskets.

    ``baskets`` has each product of a basket once. The products of a large basket are
    dealt to slices, and each slice is paired with the whole basket by a task of its
    own, so no basket is too large and no pair is left out.
    """
    sizes = baskets.groupBy(*basket).agg(F.ceil(F.count("*") / basket_slice).alias("slices")).where("slices > 1")
    sliced = baskets.join(sizes, basket, "left").withColumn("slices", F.coalesce("slices", F.lit(1)))
    first = sliced.select(*basket, F.col("product").alias("product_a"), F.pmod(F.xxhash64("product"), "slices").alias("slice"))
    second = sliced.select(*basket, F.col("product").alias("product_b"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("slices") - 1)).alias("slice"))
    return first.join(second, [*basket, "slice"]).where("product_a < product_b").groupBy("product_a", "product_b").agg(F.count("*").alias("baskets"))


def products_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products that the same user buys on the same day, with their lift: how much more
    often than if they were bought independently."""
    basket = ["username", "sale_date"]
    path = new_run_dir(spark, "baskets")  # written, since four counts read them
    sales_table(spark, tables_dir).where(_named() & F.col("product").isNotNull() & F.col("sale_date").isNotNull()).select(
        *basket, "product").distinct().write.parquet(path)
    baskets = spark.read.parquet(path)
    holding = baskets.groupBy("product").agg(F.count("*").alias("held"))
    total = baskets.select(*basket).distinct().agg(F.count("*")).scalar()
    return product_pairs(baskets, basket).join(
        holding.toDF("product_a", "baskets_a"), "product_a").join(holding.toDF("product_b", "baskets_b"), "product_b").select(
        "product_a", "product_b", "baskets", "baskets_a", "baskets_b",
        (F.col("baskets").cast("double") * total / (F.col("baskets_a").cast("double") * F.col("baskets_b"))).alias("lift"))


def complaint_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product, the ten words whose share among negative feedback exceeds that among
    positive feedback most.

    Words are counted per product before they are ranked. They are ranked by the
    difference times both numbers of rows, which is a whole number, so ties are exact.
    """
    is_negative = F.col("sentiment_label") == "negative"
    rows = read_table(spark, tables_dir, "feedback_enriched").where(
        F.col("comment_en").isNotNull() & F.col("sentiment_label").isin("negative", "positive")).join(
        _product_of_campaign(spark, tables_dir), "campaign_id").select("product", is_negative.alias("negative"), "comment_en")
    totals = rows.groupBy("product").agg(F.count_if("negative").alias("all_negative"), F.count_if(~F.col("negative")).alias("all_positive"))
    words = F.array_distinct(F.transform(F.regexp_extract_all("comment_en", F.lit(WORD), 1), F.lower))
    counts = rows.select("product", "negative", F.explode(words).alias("word")).groupBy("product", "word").agg(
        F.count_if("negative").alias("negative_rows"), F.count_if(~F.col("negative")).alias("positive_rows"))
    # Without any rows of a kind, its share is 0.
    negative, positive = (F.greatest(F.col(name), F.lit(1)).cast("decimal(19,0)") for name in ("all_negative", "all_positive"))
    difference = F.col("negative_rows") * positive - F.col("positive_rows") * negative
    order = Window.partitionBy("product").orderBy(F.desc("difference"), "word")
    return counts.join(totals, "product").withColumn("difference", difference).where("difference > 0").withColumn(
        "rank", F.row_number().over(order)).where(F.col("rank") <= COMPLAINT_WORDS).select(
        "product", "rank", "word", "negative_rows", "positive_rows",
        (F.col("negative_rows") / negative.cast("double") - F.col("positive_rows") / positive.cast("double")).alias("excess"))


# ------------------------------------------------ reference SQL (DuckDB)

_MAPPED = "feedback_enriched JOIN (SELECT campaign_id, product FROM campaign_product_mapping WHERE product IS NOT NULL) USING (campaign_id)"

VERIFIED_BUYER_FEEDBACK_SQL = f"""
WITH sales AS ({SALES_TABLE_SQL})
SELECT f.id, f.product, count(s.sale_date) AS purchases, max(s.sale_date) AS last_purchase, count(s.sale_date) > 0 AS verified
FROM (SELECT * FROM {_MAPPED}) f
LEFT JOIN sales s ON s.username = f.username AND f.username <> '' AND s.product = f.product AND s.sale_date <= f.feedback_date
GROUP BY f.id, f.product
"""

REPEAT_COMPLAINERS_SQL = f"""
WITH c AS (SELECT id, username, feedback_date, campaign_id FROM feedback_enriched
           WHERE sentiment_label = 'negative' AND feedback_date IS NOT NULL AND campaign_id IS NOT NULL AND username <> ''),
u AS (SELECT username, count(*) AS complaints, count(DISTINCT campaign_id) AS campaigns,
             min(feedback_date) AS first_complaint, max(feedback_date) AS last_complaint
      FROM c WHERE EXISTS (SELECT 1 FROM c o WHERE o.username = c.username AND o.campaign_id <> c.campaign_id
                           AND abs(o.feedback_date - c.feedback_date) <= 30)
      GROUP BY username),
s AS (SELECT username, count(*) AS purchases, CAST(sum(total_amount) AS DECIMAL(20,2)) AS revenue, max(sale_date) AS last_purchase,
             list_sort(list_distinct(list(product) FILTER (WHERE product IS NOT NULL))) AS products
      FROM ({SALES_TABLE_SQL}) GROUP BY username)
SELECT u.*, coalesce(purchases, 0) AS purchases, revenue, last_purchase, coalesce(products, []) AS products
FROM u LEFT JOIN s USING (username)
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = f"""
WITH b AS (SELECT DISTINCT username, sale_date, product FROM ({SALES_TABLE_SQL})
           WHERE username <> '' AND sale_date IS NOT NULL AND product IS NOT NULL),
n AS (SELECT product, count(*) AS held FROM b GROUP BY product),
p AS (SELECT x.product AS product_a, y.product AS product_b, count(*) AS baskets
      FROM b x JOIN b y ON x.username = y.username AND x.sale_date = y.sale_date AND x.product < y.product GROUP BY ALL)
SELECT product_a, product_b, baskets, x.held AS baskets_a, y.held AS baskets_b,
       baskets * (SELECT count(*) FROM (SELECT DISTINCT username, sale_date FROM b)) / (x.held * y.held) AS lift
FROM p JOIN n x ON x.product = product_a JOIN n y ON y.product = product_b
"""

COMPLAINT_WORDS_SQL = f"""
WITH r AS (SELECT id, product, sentiment_label = 'negative' AS negative, comment_en FROM {_MAPPED}
           WHERE comment_en IS NOT NULL AND sentiment_label IN ('negative', 'positive')),
t AS (SELECT product, greatest(count(*) FILTER (negative), 1)::HUGEINT AS n, greatest(count(*) FILTER (NOT negative), 1)::HUGEINT AS p
      FROM r GROUP BY product),
w AS (SELECT product, word, count(*) FILTER (negative) AS negative_rows, count(*) FILTER (NOT negative) AS positive_rows
      FROM (SELECT DISTINCT id, product, negative,
                   lower(unnest(regexp_extract_all(comment_en, '\\p{{L}}+(?:''\\p{{L}}+)*'))) AS word FROM r) GROUP BY ALL)
SELECT product, CAST(row_number() OVER (PARTITION BY product ORDER BY negative_rows * p - positive_rows * n DESC, word) AS INTEGER) AS rank,
       word, negative_rows, positive_rows, negative_rows / n - positive_rows / p AS excess
FROM w JOIN t USING (product) WHERE negative_rows * p > positive_rows * n
QUALIFY rank <= 10
"""

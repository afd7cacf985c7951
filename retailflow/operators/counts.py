"""Volume and defect counts of the sales and feedback tables.

Each count is an aggregate ``Column``, so any set of them is evaluated in a
single ``agg`` (one scan of the table); the table-level helpers combine
them. Non-zero defect counts are reported, never raised.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_count() -> Column:
    return F.count(F.lit(1))


def null_sale_date() -> Column:
    """Sales rows whose ``sale_date`` is NULL."""
    return F.count_if(F.col("sale_date").isNull())


def bad_quantity() -> Column:
    """Sales rows whose stored quantity is <= 0 (NULL is not counted)."""
    return F.count_if(F.col("quantity") <= 0)


def null_feedback_date() -> Column:
    """Feedback rows whose ``feedback_date`` is NULL."""
    return F.count_if(F.col("feedback_date").isNull())


def null_comment() -> Column:
    """Feedback rows whose comment is NULL or exactly '' (white space is not)."""
    return F.count_if(F.col("comment").isNull() | (F.col("comment") == ""))


def count_rows(df: DataFrame) -> DataFrame:
    """One row, ``row_count``: the table's rows, as the post-load check reports."""
    return df.agg(row_count().alias("row_count"))


def sales_counts(sales: DataFrame) -> DataFrame:
    return sales.agg(row_count().alias("sales_count"), null_sale_date().alias("null_sale_date"),
                     bad_quantity().alias("bad_quantity"))


def feedback_counts(feedback: DataFrame) -> DataFrame:
    return feedback.agg(row_count().alias("feedback_count"),
                        null_feedback_date().alias("null_feedback_date"),
                        null_comment().alias("null_comment"))


def combine_one_row(*frames: DataFrame) -> DataFrame:
    """Fold one-row count frames with disjoint columns into one row.

    The rows are stacked (missing columns as 0) and summed, which avoids a
    join between the single-row results.
    """
    columns = [c for f in frames for c in f.columns]
    zero = F.lit(0).cast("long")
    stacked = None
    for f in frames:
        part = f.select(*[F.col(c) if c in f.columns else zero.alias(c) for c in columns])
        stacked = part if stacked is None else stacked.unionByName(part)
    return stacked.agg(*[F.sum(c).cast("long").alias(c) for c in columns])


def table_counts(sales: DataFrame, feedback: DataFrame) -> DataFrame:
    """One row: ``sales_count`` and ``feedback_count``."""
    return combine_one_row(sales.agg(row_count().alias("sales_count")),
                           feedback.agg(row_count().alias("feedback_count")))


def daily_counts(sales: DataFrame, feedback: DataFrame) -> DataFrame:
    """Volume and defect counts of both tables in one row, one scan per table."""
    out = combine_one_row(sales_counts(sales), feedback_counts(feedback))
    return out.select("sales_count", "feedback_count", "null_sale_date", "bad_quantity",
                      "null_feedback_date", "null_comment")

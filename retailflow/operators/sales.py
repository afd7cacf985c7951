"""Sales export -> ``sales`` table transforms.

The load keeps lines whose quantity is a positive number, types the date and
amounts, checks the table's column limits, and gives each row a surrogate id.
All steps are narrow (no shuffle): a load is a single map stage from the
export's scan to the table's write.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.dates import parse_sale_date
from ..functions.numbers import (is_positive_number, quantity_out_of_int_range,
                                 quantity_to_int, to_money)
from ..functions.text import code_points

# Column length limits of the sales table, in code points.
SALES_LIMITS = (("username", 255), ("country", 100), ("product", 255))

SALES_TABLE_COLUMNS = ("id", "username", "sale_date", "country", "product",
                       "quantity", "unit_price", "total_amount")


def positive_quantity(df: DataFrame) -> DataFrame:
    """Keep lines whose quantity text is a decimal literal greater than 0."""
    return df.filter(is_positive_number(F.col("quantity")))


def length_reject_reason(limits=SALES_LIMITS) -> Column:
    """First column over its limit, as '<column>_too_long'; NULL when all fit."""
    reason = F.lit(None).cast("string")
    for name, limit in reversed(limits):
        reason = F.when(F.coalesce(code_points(F.col(name)) > limit, F.lit(False)),
                        F.lit(f"{name}_too_long")).otherwise(reason)
    return reason


def conform_sales(df: DataFrame) -> DataFrame:
    """Add ``reject_reason`` (column limits) and ``fits`` to sales lines."""
    return (df.withColumn("reject_reason", length_reject_reason())
            .withColumn("fits", F.col("reject_reason").isNull()))


def load_reject_reason() -> Column:
    """Why a kept line cannot enter the table: a length limit, or a quantity
    whose rounded value does not fit an INT."""
    return F.coalesce(
        length_reject_reason(),
        F.when(quantity_out_of_int_range(F.col("quantity")), F.lit("quantity_out_of_range")))


def type_sales(df: DataFrame) -> DataFrame:
    """Typed columns of the sales table (text columns stay unchanged)."""
    return df.select(
        "username",
        parse_sale_date(F.col("sale_date")).alias("sale_date"),
        "country",
        "product",
        quantity_to_int(F.col("quantity")).alias("quantity"),
        to_money(F.col("unit_price")).alias("unit_price"),
        to_money(F.col("total_amount")).alias("total_amount"),
    )


def assign_ids(df: DataFrame, start: int = 1, column: str = "id") -> DataFrame:
    """Add a unique, non-NULL BIGINT id, all >= ``start``.

    Ids come from ``monotonically_increasing_id``: partition index in the
    upper bits, row position in the lower bits, so no shuffle or global sort
    is needed. They are unique but not dense; pass ``start`` = current max + 1
    so an append never reuses an id already in the table.
    """
    return df.select((F.monotonically_increasing_id() + F.lit(start)).alias(column), "*")


def split_sales_lines(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(fitting, rejected) kept lines; rejected lines carry ``reject_reason``."""
    kept = positive_quantity(raw).withColumn("reject_reason", load_reject_reason())
    fitting = kept.filter(F.col("reject_reason").isNull()).drop("reject_reason")
    rejected = kept.filter(F.col("reject_reason").isNotNull())
    return fitting, rejected


def build_sales_table(raw: DataFrame, start_id: int = 1) -> DataFrame:
    """The rows a load appends to the sales table, with ids."""
    fitting, _ = split_sales_lines(raw)
    return assign_ids(type_sales(fitting), start_id).select(*SALES_TABLE_COLUMNS)


def sales_rows(raw: DataFrame) -> DataFrame:
    """The sales table's rows without ids, for reports that do not need them."""
    fitting, _ = split_sales_lines(raw)
    return type_sales(fitting)

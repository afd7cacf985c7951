"""Sales export reader.

The export is a headed CSV. Every column is read as text and bound by its
header name, so a file whose columns are reordered reads the same, and no
type inference pass runs over the data. A missing path raises instead of
returning an empty frame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

SALES_COLUMNS = ("username", "sale_date", "country", "product",
                 "quantity", "unit_price", "total_amount")

# CSV dialect of the export: RFC 4180 quoting; an empty field is NULL and a
# quoted empty string ("") is ''. When reading, Spark maps a value equal to
# ``nullValue`` to NULL, so that option gets a marker that never occurs in
# text; the parser hands an unquoted empty field over as the marker and a
# quoted one as ''.
NULL_MARKER = "\u0000"
_DIALECT = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
CSV_OPTIONS = {**_DIALECT, "nullValue": NULL_MARKER, "emptyValue": "", "mode": "PERMISSIVE"}
# Writing the same dialect: NULL as an empty field, '' as a quoted "".
CSV_WRITE_OPTIONS = {**_DIALECT, "nullValue": "", "emptyValue": '""'}


def read_sales_csv(spark: SparkSession, path: str, infer: bool = False,
                   multiline: bool = False) -> DataFrame:
    """Read the headed sales CSV at ``path`` as the seven text columns.

    ``infer=True`` returns the types that Spark infers instead, at the cost of
    one more pass over the file. ``multiline`` allows quoted line breaks but
    makes each file one task, so it is off by default.
    """
    reader = spark.read.options(**CSV_OPTIONS).option("multiLine", str(multiline).lower())
    df = reader.option("inferSchema", str(infer).lower()).csv(path)
    missing = [c for c in SALES_COLUMNS if c not in df.columns]
    if missing:
        raise ValueError(f"sales export {path} lacks columns {missing}")
    return df.select(*SALES_COLUMNS)


def read_sales_export(spark: SparkSession, path: str, fmt: str = "csv") -> DataFrame:
    """Read the export in ``fmt`` ('csv' or 'parquet'), columns bound by name."""
    if fmt == "csv":
        return read_sales_csv(spark, path)
    df = spark.read.format(fmt).load(path)
    return df.select(*[F.col(c).cast("string") for c in SALES_COLUMNS])


SALES_TEXT_SCHEMA = StructType([StructField(c, StringType()) for c in SALES_COLUMNS])

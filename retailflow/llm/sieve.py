"""A bitmap of fixed size that tells built-in functions what may be in a set.

Every task gets the bitmap, whatever the size of the set. Nothing of the set is ever
missed; the fuller the bitmap, the more else passes and is sorted out later.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: 64-bit cells of the bitmap (512 KB).
CELLS = 1 << 16


def _cell(digest: Column) -> Column:
    return F.shiftrightunsigned(digest, 6).bitwiseAND(CELLS - 1).cast("int")


def sieve(digests: DataFrame) -> Column:
    """The bitmap of a table's 64-bit hashes in the column ``digest``, as a value for any row."""
    bits = digests.select(_cell(F.col("digest")).alias("cell"), F.expr("shiftleft(1L, cast(digest & 63 as int))").alias("bit"))
    empty = digests.sparkSession.range(CELLS).select(F.col("id").cast("int").alias("cell"), F.lit(0).cast("long").alias("bit"))
    cells = bits.union(empty).groupBy("cell").agg(F.bit_or("bit").alias("bits"))
    return cells.agg(F.transform(F.array_sort(F.collect_list(F.struct("cell", "bits"))), lambda c: c["bits"])).scalar()


def may_hold(bitmap: Column, digest: Column) -> Column:
    """Whether the set may hold a hash; false only if it doesn't."""
    return F.getbit(F.get(bitmap, _cell(digest)), digest.bitwiseAND(63).cast("int")) == 1

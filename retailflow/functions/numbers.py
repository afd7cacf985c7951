"""Numeric text parsing for the sales export.

A "decimal literal" is, after outer whitespace is stripped, an optional sign,
digits with at most one point, and an optional exponent: ``3``, ``+2``,
``2.0``, ``.5``, ``1e3``. Anything else (``1,5``, ``12.50 EUR``, words, '')
does not convert.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import strip_ws

DECIMAL_LITERAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# A decimal literal greater than zero: no minus sign and a non-zero digit in
# the mantissa (exact, no rounding of tiny or huge values).
POSITIVE_LITERAL = (r"^\+?(?:[0-9]*[1-9][0-9]*(?:\.[0-9]*)?|[0-9]*\.[0-9]*[1-9][0-9]*)"
                    r"(?:[eE][+-]?[0-9]+)?\z")
# Wide enough for every value that can round into INT or DECIMAL(10,2).
_WIDE = "decimal(38,18)"
INT_MAX = 2147483647


def is_decimal_literal(col: Column) -> Column:
    """True when the stripped text is a decimal literal (NULL -> False)."""
    return F.coalesce(strip_ws(col).rlike(DECIMAL_LITERAL), F.lit(False))


def is_positive_number(col: Column) -> Column:
    """True when the stripped text is a decimal literal greater than 0.

    Decided on the text itself (no minus sign, a non-zero mantissa digit),
    so tiny and huge values are decided exactly.
    """
    return F.coalesce(strip_ws(col).rlike(POSITIVE_LITERAL), F.lit(False))


def literal_value(col: Column, type_: str = _WIDE) -> Column:
    """Numeric value of a decimal literal, NULL for anything else or overflow."""
    return F.when(is_decimal_literal(col), strip_ws(col).try_cast(type_))


def to_money(col: Column) -> Column:
    """Text -> DECIMAL(10,2), rounded half away from zero to two places.

    NULL when the text is not a decimal literal or the rounded value needs
    more than 8 integer digits. Exponents are accepted (``1e3`` -> 1000.00).
    """
    return literal_value(col, "decimal(10,2)")


def _rounded_digits(text: Column) -> Column:
    """A positive literal rounded half to even, from its digits; NULL from 10^10 on.

    Exact however many digits there are.
    """
    mantissa = F.regexp_replace(text, r"^\+|[eE].*$", "")
    exponent = F.regexp_extract(text, r"[eE](.*)$", 1)
    # An exponent beyond INT moves the point further than any text has digits.
    shift = F.when(exponent == "", F.lit(0)).otherwise(F.coalesce(
        exponent.try_cast("int"), F.when(exponent.startswith("-"), F.lit(-INT_MAX)).otherwise(F.lit(INT_MAX))))
    all_digits = F.replace(mantissa, F.lit("."), F.lit(""))
    digits = F.ltrim(all_digits, F.lit("0"))
    # Digits before the point, counted from the first that isn't zero.
    before = (F.length(F.substring_index(mantissa, ".", 1)) - F.length(all_digits) + F.length(digits)).cast("long") + shift
    before = F.greatest(F.lit(-1), F.least(F.lit(11), before)).cast("int")
    whole = F.rpad(F.left(digits, before), before, F.lit("0")).try_cast("long")
    rest = F.rtrim(F.substr(digits, before + 1), F.lit("0"))
    up = (rest > "5") | ((rest == "5") & (whole % 2 == 1))
    return (F.when(before < 0, F.lit(0)).when(before == 0, F.when(rest > "5", 1).otherwise(0))
            .when(before <= 10, whole + up.cast("long")))


def _rounded_quantity(col: Column) -> Column:
    """A quantity rounded half to even; NULL when it isn't a literal or is far beyond INT."""
    text = strip_ws(col)
    # Up to 18 characters, no digit is lost in the wide decimal.
    return F.when((F.length(text) <= 18) | ~is_positive_number(col), F.bround(literal_value(col), 0)).otherwise(_rounded_digits(text))


def quantity_to_int(col: Column) -> Column:
    """Quantity rounded half to even to INT; NULL outside INT range."""
    rounded = _rounded_quantity(col)
    return F.when(rounded.between(-INT_MAX - 1, INT_MAX), rounded.cast("int"))


def quantity_out_of_int_range(col: Column) -> Column:
    """True for a positive literal whose rounded value does not fit an INT,
    including literals too large for the wide decimal."""
    rounded = _rounded_quantity(col)
    return is_positive_number(col) & (rounded.isNull() | (rounded > INT_MAX))

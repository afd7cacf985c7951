"""Date parsing for sales and feedback."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import strip_ws

STRICT_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# yyyy, yyyy-M or yyyy-M-d; the last may be followed by 'T' or a space and
# anything else (a time, a zone), line breaks included.
LENIENT_DATE = r"(?s)^([0-9]{4})(?:-([0-9]{1,2})(?:-([0-9]{1,2})(?:[T ].*)?)?)?\z"


def parse_sale_date(col: Column) -> Column:
    """Strict ``yyyy-MM-dd``: exactly that shape and a real calendar day, else NULL."""
    return F.when(col.rlike(STRICT_DATE), F.try_to_date(col, "yyyy-MM-dd"))


def parse_feedback_date(col: Column) -> Column:
    """Lenient date: ``yyyy``, ``yyyy-M`` or ``yyyy-M-d[T...| ...]`` after
    stripping outer whitespace; missing month or day mean the first. Days
    that do not exist and every other shape give NULL."""
    s = strip_ws(col)
    pattern = LENIENT_DATE
    year = F.regexp_extract(s, pattern, 1)
    month = F.regexp_extract(s, pattern, 2)
    day = F.regexp_extract(s, pattern, 3)
    month = F.when(month == "", F.lit("1")).otherwise(month)
    day = F.when(day == "", F.lit("1")).otherwise(day)
    text = F.concat_ws("-", year, F.lpad(month, 2, "0"), F.lpad(day, 2, "0"))
    return F.when(s.rlike(pattern), F.try_to_date(text, "yyyy-MM-dd"))


ISO_OFFSET_TS = (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?"
                 r"(Z|[+-][0-9]{2}:[0-9]{2})\z")


def parse_iso_utc_timestamp(col: Column) -> Column:
    """ISO-8601 date-time with a UTC offset (``Z`` or ``+hh:mm``) -> TIMESTAMP.

    Text without an offset is not accepted, since its instant is unknown.
    """
    return F.when(col.rlike(ISO_OFFSET_TS),
                  F.try_to_timestamp(col, F.lit("yyyy-MM-dd'T'HH:mm[:ss[.SSSSSSSSS]]XXX")))


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))

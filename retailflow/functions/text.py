"""Text helpers that match Python's ``str.strip`` and lossy UTF-8 decoding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed by outer-whitespace stripping: every Unicode White_Space
# character plus the information separators U+001C to U+001F (the set
# Python's str.isspace() accepts). U+FEFF and U+200B are not included.
WHITESPACE_RANGES = [
    (0x09, 0x0D), (0x1C, 0x1F), (0x20, 0x20), (0x85, 0x85), (0xA0, 0xA0),
    (0x1680, 0x1680), (0x2000, 0x200A), (0x2028, 0x2029), (0x202F, 0x202F),
    (0x205F, 0x205F), (0x3000, 0x3000),
]


def whitespace_class(dialect: str = "java") -> str:
    """Regex character class of the whitespace set for Java or RE2 regexes."""
    def esc(cp: int) -> str:
        return f"\\u{cp:04X}" if dialect == "java" else f"\\x{{{cp:04X}}}"
    parts = [esc(lo) if lo == hi else f"{esc(lo)}-{esc(hi)}" for lo, hi in WHITESPACE_RANGES]
    return "[" + "".join(parts) + "]"


WS = whitespace_class("java")
# The same set as a plain string of characters, for ``btrim``.
WHITESPACE_CHARS = "".join(chr(c) for lo, hi in WHITESPACE_RANGES for c in range(lo, hi + 1))


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing whitespace like Python's ``str.strip()``.

    ``btrim`` with a character set runs in generated code without a regex.
    """
    return F.btrim(col, F.lit(WHITESPACE_CHARS))


def normalize_comment(col: Column) -> Column:
    """Comment text for detection, translation and scoring: NULL -> '', stripped."""
    return F.coalesce(strip_ws(col), F.lit(""))


def is_blank(col: Column) -> Column:
    """True when the text is NULL or only whitespace."""
    return normalize_comment(col) == ""


def decode_utf8_lossy(binary_col: Column) -> Column:
    """Decode bytes as UTF-8, dropping invalid bytes (Python's errors='ignore').

    Valid text passes unchanged; for invalid text the replacement characters
    inserted by ``make_valid_utf8`` are removed again. Those that the text had
    itself are escaped meanwhile, and stay.
    """
    raw = binary_col.cast("string")
    escaped = F.replace(F.replace(raw, F.lit("\x01"), F.lit("\x010")), F.lit("\ufffd"), F.lit("\x011"))
    valid = F.replace(F.make_valid_utf8(escaped), F.lit("\ufffd"), F.lit(""))
    return (F.when(raw.isNull(), F.lit(None).cast("string"))
            .when(F.is_valid_utf8(raw), raw)
            .otherwise(F.replace(F.replace(valid, F.lit("\x011"), F.lit("\ufffd")), F.lit("\x010"), F.lit("\x01"))))


def code_points(col: Column) -> Column:
    """Length in Unicode code points (Spark's ``length`` counts code points)."""
    return F.length(col)

"""Language-code rules used after detection."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import strip_ws

# Languages the translation backend supports; anything else is treated as English.
SUPPORTED_LANGS = ("en", "fr", "es", "de", "it", "pt", "ar", "zh", "ja", "hi")
# Regional Chinese codes some detectors return, folded to plain "zh".
CHINESE_VARIANTS = ("zh-cn", "zh-tw", "zh-hans", "zh-hant")


def normalize_lang(col: Column) -> Column:
    """NULL or '' -> 'en'; otherwise lower-cased, stripped, Chinese variants -> 'zh'."""
    code = F.lower(strip_ws(col))
    code = F.when(code.isin(*CHINESE_VARIANTS), F.lit("zh")).otherwise(code)
    return F.when(col.isNull() | (col == ""), F.lit("en")).otherwise(code)


def resolve_lang(col: Column, supported: tuple[str, ...] = SUPPORTED_LANGS) -> Column:
    """Normalised code when supported, else 'en' (unsupported, blank or missing)."""
    code = normalize_lang(col)
    return F.when(code.isin(*supported), code).otherwise(F.lit("en"))

"""Sentiment labels and the record of how a score was obtained."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

POSITIVE_THRESHOLD = 0.05
NEGATIVE_THRESHOLD = -0.05


def label_sentiment(score: Column, pos: float = POSITIVE_THRESHOLD,
                    neg: float = NEGATIVE_THRESHOLD) -> Column:
    """'positive' if score >= pos, 'negative' if score <= neg, else 'neutral'.

    Both bounds are inclusive; NaN is neither, so it is 'neutral'; NULL stays NULL.
    """
    nan = F.isnan(score)
    return (F.when(score.isNull(), F.lit(None).cast("string"))
            .when(~nan & (score >= F.lit(pos)), F.lit("positive"))
            .when(~nan & (score <= F.lit(neg)), F.lit("negative"))
            .otherwise(F.lit("neutral")))


def sentiment_method(lang: Column, translated_ok: Column) -> Column:
    """'vader_en' for English, else 'vader_translated' or 'vader_fallback'."""
    return (F.when(lang == "en", F.lit("vader_en"))
            .when(F.coalesce(translated_ok, F.lit(False)), F.lit("vader_translated"))
            .otherwise(F.lit("vader_fallback")))

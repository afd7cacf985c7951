"""Feedback enrichment: from topic messages to enriched table rows.

For every message: skip the unreadable ones, check the rest against the
table's limits, detect the comment's language, translate it to English,
score and label the English text, and record how the score was obtained.
The same transform serves the batch backfill and every micro-batch of the
enrichment stream, so both write identical rows.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import parse_feedback_date
from ..functions.sentiment import label_sentiment
from ..functions.text import normalize_comment
from .language import detect_language
from .messages import classify_messages
from .sentiment import SentimentParams, score_sentiment
from .translation import translate_to_english

ENRICHED_COLUMNS = ("id", "username", "feedback_date", "campaign_id", "comment",
                    "sentiment_score", "sentiment_label", "lang", "comment_en", "sentiment_method")
QUARANTINE_COLUMNS = ("partition", "offset", "timestamp", "reason", "value")
# Message ids are built from (partition, offset): offsets get the low 40 bits.
OFFSET_BITS = 40


def message_id(base: int = 0):
    """Deterministic unique id of a topic message: base + partition * 2^40 + offset.

    A replayed micro-batch gets the same ids, so rewriting it is idempotent.
    """
    return (F.lit(base) + F.shiftleft(F.col("partition").cast("long"), OFFSET_BITS)
            + F.col("offset")).alias("id")


def quarantine(classified: DataFrame) -> DataFrame:
    """Skipped and rejected messages with their reason."""
    reason = F.coalesce(F.col("skip_reason"), F.col("reject_reason"))
    return (classified.filter(reason.isNotNull())
            .select("partition", "offset", "timestamp", reason.alias("reason"), "value"))


def enrich_texts(texts: DataFrame, backend, lexicon,
                 params: SentimentParams = SentimentParams()) -> tuple[DataFrame, list[DataFrame]]:
    """Language, translation, score and label per distinct normalised text.

    Everything here depends on the text alone, so it is computed once per
    distinct text however many messages repeat it (a hot phrase costs one
    detection, one backend lookup and one scoring). Returns the result and
    the cached frames to release after use.

    The detected languages and the translations are cached (distinct texts
    only) before the next step uses them: each cache is a plan boundary that
    keeps the optimizer from inlining one step's expressions into the next
    step's keys, joins and per-token lambdas, where they would be evaluated
    many times per row. A lost cached partition is recomputed from lineage.
    """
    level = StorageLevel.MEMORY_AND_DISK
    detected = detect_language(texts, "text", "lang").persist(level)
    translated = translate_to_english(detected, backend, "text", "lang").persist(level)
    rows = score_sentiment(translated, lexicon, "comment_en", "sentiment_score", params)
    rows = rows.withColumn("sentiment_label", label_sentiment(F.col("sentiment_score")))
    result = rows.select("text", "lang", "comment_en", "sentiment_method", "sentiment_score",
                         "sentiment_label").persist(StorageLevel.MEMORY_AND_DISK)
    return result, [result, translated, detected]


def enrich_classified(classified: DataFrame, backend, lexicon, id_base: int = 0,
                      params: SentimentParams = SentimentParams()) -> tuple[DataFrame, list[DataFrame]]:
    """(enriched rows, cached frames to unpersist) for kept, fitting messages.

    Per-text results are cached before they are joined back on the text, so
    the join sees a plain relation.
    """
    rows = (classified.filter(F.col("fits"))
            .select(message_id(id_base), "username",
                    parse_feedback_date(F.col("feedback_date_text")).alias("feedback_date"),
                    "campaign_id", "comment",
                    normalize_comment(F.col("comment")).alias("text")))
    per_text, cached = enrich_texts(rows.select("text").distinct(), backend, lexicon, params)
    enriched = rows.join(per_text, "text", "left").select(*ENRICHED_COLUMNS)
    return enriched, cached


def release(cached: list[DataFrame]) -> None:
    """Unpersist frames cached by the enrichment."""
    for df in cached:
        df.unpersist()


def enrich_feedback(messages: DataFrame, backend, lexicon, id_base: int = 0,
                    params: SentimentParams = SentimentParams()) -> tuple[DataFrame, DataFrame, list[DataFrame]]:
    """(enriched rows, quarantined messages, cached frames) for a batch of
    topic messages; ``release`` the cached frames once both are written.

    The classified messages are cached because three branches read them (the
    quarantine, the distinct texts and the rows joined back); the strict JSON
    check then runs once per message.
    """
    classified = classify_messages(messages).persist(StorageLevel.MEMORY_AND_DISK)
    enriched, cached = enrich_classified(classified, backend, lexicon, id_base, params)
    return enriched, quarantine(classified), cached + [classified]

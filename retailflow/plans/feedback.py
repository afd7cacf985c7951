"""Reports and checks over the stored enriched feedback table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.lang import SUPPORTED_LANGS, resolve_lang
from ..functions.sentiment import label_sentiment
from ..functions.text import normalize_comment, whitespace_class
from ..operators.sentiment import score_sentiment
from ..operators.translation import TableBackend, translate_to_english
from ..sources.tables import read_table

PAYLOAD = ("username", "feedback_date", "campaign_id", "comment")


def _feedback(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "feedback_enriched")


def _valid_score():
    s = F.col("sentiment_score")
    return F.when(s.isNotNull() & ~F.isnan(s), s)


def campaign_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (campaign, feedback date): rows, scored rows, mean score and
    label counts. Partial aggregates are combined map-side, so the hot
    campaign does not concentrate raw rows in one task."""
    fb = _feedback(spark, tables_dir)
    label = F.col("sentiment_label")
    return (fb.groupBy("campaign_id", "feedback_date")
            .agg(F.count(F.lit(1)).alias("feedback_rows"),
                 F.count(_valid_score()).alias("scored_rows"),
                 F.avg(_valid_score()).alias("avg_score"),
                 F.count_if(label == "positive").alias("positive"),
                 F.count_if(label == "neutral").alias("neutral"),
                 F.count_if(label == "negative").alias("negative")))


def sentiment_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored score with the label the thresholds give it."""
    fb = _feedback(spark, tables_dir)
    return fb.select("id", "sentiment_score", label_sentiment(F.col("sentiment_score")).alias("sentiment_label"))


def label_consistency_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored labels against the labels the stored scores imply."""
    fb = _feedback(spark, tables_dir).filter(F.col("sentiment_score").isNotNull())
    derived = label_sentiment(F.col("sentiment_score"))
    return (fb.groupBy(F.col("sentiment_label").alias("stored_label"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(F.col("sentiment_label") == derived).alias("agreeing"))
            .withColumn("disagreeing", F.col("rows") - F.col("agreeing")))


def language_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stored language: how rows were scored, and the translation rate."""
    fb = _feedback(spark, tables_dir).filter(F.col("lang").isNotNull())
    method = F.col("sentiment_method")
    out = (fb.groupBy("lang")
           .agg(F.count(F.lit(1)).alias("rows"),
                F.count_if(method == "vader_en").alias("vader_en"),
                F.count_if(method == "vader_translated").alias("vader_translated"),
                F.count_if(method == "vader_fallback").alias("vader_fallback")))
    attempted = F.col("vader_translated") + F.col("vader_fallback")
    return out.withColumn("translation_rate",
                          F.when(attempted > 0, F.col("vader_translated") / attempted))


def approx_campaign_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per campaign: exact rows and an estimate of its distinct users.

    One scan with a HyperLogLog sketch per campaign, which has a fixed size,
    merges across partitions and is exact for small campaigns. Names are
    hashed first, because the sketch ignores empty texts.
    """
    users = F.hll_sketch_agg(F.when(F.col("username").isNotNull(), F.xxhash64("username")), 14)
    return (_feedback(spark, tables_dir).groupBy("campaign_id")
            .agg(F.count(F.lit(1)).alias("feedback_rows"),
                 F.coalesce(F.hll_sketch_estimate(users), F.lit(0)).cast("long").alias("approx_users")))


def feedback_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payloads stored more than once (NULL equals NULL), with id range."""
    fb = _feedback(spark, tables_dir)
    aggs = [F.count(F.lit(1)).alias("copies"), F.min("id").alias("first_id"),
            F.max("id").alias("last_id"), F.count("sentiment_score").alias("scored_copies")]
    return fb.groupBy(*PAYLOAD).agg(*aggs).filter(F.col("copies") >= 2)


def unmapped_campaigns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feedback campaigns with no row in the campaign mapping.

    Feedback is aggregated per campaign first; only then is the (small)
    per-campaign result anti-joined with the mapping's keys.
    """
    fb = _feedback(spark, tables_dir).filter(F.col("campaign_id").isNotNull())
    mapping = read_table(spark, tables_dir, "campaign_product_mapping").select("campaign_id")
    per_campaign = (fb.groupBy("campaign_id")
                    .agg(F.count(F.lit(1)).alias("feedback_rows"),
                         F.min("feedback_date").alias("first_feedback_date"),
                         F.max("feedback_date").alias("last_feedback_date")))
    return per_campaign.join(mapping, "campaign_id", "left_anti")


def normalized_comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored comment normalised for detection, translation and scoring."""
    fb = _feedback(spark, tables_dir)
    return fb.select("id", normalize_comment(F.col("comment")).alias("comment_norm"))


def resolved_langs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored language code resolved to a supported one."""
    fb = _feedback(spark, tables_dir)
    return fb.select("id", F.col("lang").alias("lang_raw"), resolve_lang(F.col("lang")).alias("lang"))


def stored_comment_translations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored comments translated through the translation memory, with the
    fallback and method rules of enrichment."""
    fb = (_feedback(spark, tables_dir).filter(F.col("lang").isNotNull())
          .select("id", normalize_comment(F.col("comment")).alias("text"),
                  resolve_lang(F.col("lang")).alias("lang")))
    backend = TableBackend(read_table(spark, tables_dir, "translation_memory"))
    out = translate_to_english(fb, backend, "text", "lang")
    return out.select("id", "lang", "comment_en", "translated_ok", "sentiment_method")


def stored_comment_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lexicon compound score and label of each stored row's English text.

    The English text is the stored ``comment_en`` when present, else the
    normalised comment (rows written without enrichment).
    """
    fb = _feedback(spark, tables_dir)
    text = F.coalesce(F.col("comment_en"), normalize_comment(F.col("comment")))
    rows = fb.select("id", text.alias("comment_en"))
    scored = score_sentiment(rows, read_table(spark, tables_dir, "sentiment_lexicon"))
    return scored.withColumn("sentiment_label", label_sentiment(F.col("sentiment_score")))


def campaign_sentiment_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per campaign and ISO week (Monday) of feedback date: rows, scored rows,
    mean score, label counts, and the change of the mean from the campaign's
    previous week with feedback.

    Rows are aggregated per (campaign, week) first; the ``lag`` window then
    runs over at most one row per week of each campaign.
    """
    fb = _feedback(spark, tables_dir).filter(F.col("feedback_date").isNotNull())
    label = F.col("sentiment_label")
    weekly = (fb.groupBy("campaign_id", F.date_trunc("week", "feedback_date").cast("date").alias("week"))
              .agg(F.count(F.lit(1)).alias("feedback_rows"),
                   F.count(_valid_score()).alias("scored_rows"),
                   F.avg(_valid_score()).alias("avg_score"),
                   F.count_if(label == "positive").alias("positive"),
                   F.count_if(label == "neutral").alias("neutral"),
                   F.count_if(label == "negative").alias("negative")))
    previous = F.lag("avg_score").over(Window.partitionBy("campaign_id").orderBy("week"))
    return weekly.withColumn("avg_score_change", F.col("avg_score") - previous)



# ------------------------------------------------ reference SQL (DuckDB)

_WS = whitespace_class("re2")
def _norm_sql(col: str) -> str:
    return "coalesce(regexp_replace(" + col + ", '\\A" + _WS + "+|" + _WS + "+\\z', '', 'g'), '')"
_VALID = "CASE WHEN sentiment_score IS NOT NULL AND NOT isnan(sentiment_score) THEN sentiment_score END"
_LABEL = ("CASE WHEN sentiment_score IS NULL THEN NULL "
          "WHEN NOT isnan(sentiment_score) AND sentiment_score >= 0.05 THEN 'positive' "
          "WHEN NOT isnan(sentiment_score) AND sentiment_score <= -0.05 THEN 'negative' "
          "ELSE 'neutral' END")


def _resolve_sql(col: str) -> str:
    code = f"lower({_norm_sql(col)})"
    code = f"CASE WHEN {code} IN ('zh-cn', 'zh-tw', 'zh-hans', 'zh-hant') THEN 'zh' ELSE {code} END"
    langs = ", ".join(f"'{x}'" for x in SUPPORTED_LANGS)
    return (f"CASE WHEN {col} IS NULL OR {col} = '' THEN 'en' "
            f"WHEN ({code}) IN ({langs}) THEN ({code}) ELSE 'en' END")


CAMPAIGN_SENTIMENT_SQL = f"""
SELECT campaign_id, feedback_date, count(*) AS feedback_rows,
       count({_VALID}) AS scored_rows, avg({_VALID}) AS avg_score,
       count(*) FILTER (WHERE sentiment_label = 'positive') AS positive,
       count(*) FILTER (WHERE sentiment_label = 'neutral') AS neutral,
       count(*) FILTER (WHERE sentiment_label = 'negative') AS negative
FROM feedback_enriched GROUP BY campaign_id, feedback_date
"""

SENTIMENT_LABELS_SQL = f"SELECT id, sentiment_score, {_LABEL} AS sentiment_label FROM feedback_enriched"

LABEL_CONSISTENCY_SQL = f"""
SELECT sentiment_label AS stored_label, count(*) AS rows,
       count(*) FILTER (WHERE sentiment_label = {_LABEL}) AS agreeing,
       count(*) - count(*) FILTER (WHERE sentiment_label = {_LABEL}) AS disagreeing
FROM feedback_enriched WHERE sentiment_score IS NOT NULL GROUP BY sentiment_label
"""

LANGUAGE_MIX_SQL = """
SELECT lang, count(*) AS rows,
       count(*) FILTER (WHERE sentiment_method = 'vader_en') AS vader_en,
       count(*) FILTER (WHERE sentiment_method = 'vader_translated') AS vader_translated,
       count(*) FILTER (WHERE sentiment_method = 'vader_fallback') AS vader_fallback,
       CASE WHEN count(*) FILTER (WHERE sentiment_method IN ('vader_translated', 'vader_fallback')) > 0
            THEN count(*) FILTER (WHERE sentiment_method = 'vader_translated')
                 / count(*) FILTER (WHERE sentiment_method IN ('vader_translated', 'vader_fallback')) END AS translation_rate
FROM feedback_enriched WHERE lang IS NOT NULL GROUP BY lang
"""

FEEDBACK_DUPLICATES_SQL = """
SELECT username, feedback_date, campaign_id, comment, count(*) AS copies,
       min(id) AS first_id, max(id) AS last_id, count(sentiment_score) AS scored_copies
FROM feedback_enriched GROUP BY username, feedback_date, campaign_id, comment
HAVING count(*) >= 2
"""

UNMAPPED_CAMPAIGNS_SQL = """
SELECT campaign_id, count(*) AS feedback_rows,
       min(feedback_date) AS first_feedback_date, max(feedback_date) AS last_feedback_date
FROM feedback_enriched f
WHERE campaign_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM campaign_product_mapping m WHERE m.campaign_id = f.campaign_id)
GROUP BY campaign_id
"""

NORMALIZED_COMMENTS_SQL = f"SELECT id, {_norm_sql('comment')} AS comment_norm FROM feedback_enriched"

RESOLVED_LANGS_SQL = f"SELECT id, lang AS lang_raw, {_resolve_sql('lang')} AS lang FROM feedback_enriched"

_ANSWER = "regexp_replace(tm.english, '\\A" + _WS + "+|" + _WS + "+\\z', '', 'g')"
STORED_COMMENT_TRANSLATIONS_SQL = f"""
WITH f AS (
  SELECT id, {_norm_sql('comment')} AS text, {_resolve_sql('lang')} AS lang
  FROM feedback_enriched WHERE lang IS NOT NULL),
j AS (
  SELECT f.id, f.text, f.lang, {_ANSWER} AS answer
  FROM f LEFT JOIN translation_memory tm ON tm.source_lang = f.lang AND tm.source_text = f.text),
k AS (
  SELECT id, text, lang,
         coalesce(answer IS NOT NULL AND answer <> '' AND lower(answer) <> lower(text), false) AS usable,
         answer
  FROM j)
SELECT id, lang,
       CASE WHEN text = '' THEN NULL WHEN lang = 'en' THEN text WHEN usable THEN answer ELSE text END AS comment_en,
       CASE WHEN text = '' THEN false WHEN lang = 'en' THEN true ELSE usable END AS translated_ok,
       CASE WHEN lang = 'en' THEN 'vader_en'
            WHEN text <> '' AND usable THEN 'vader_translated' ELSE 'vader_fallback' END AS sentiment_method
FROM k
"""

CAMPAIGN_SENTIMENT_TREND_SQL = f"""
SELECT campaign_id, week, feedback_rows, scored_rows, avg_score, positive, neutral, negative,
       avg_score - lag(avg_score) OVER (PARTITION BY campaign_id ORDER BY week) AS avg_score_change
FROM (SELECT campaign_id, date_trunc('week', feedback_date)::DATE AS week, count(*) AS feedback_rows,
             count({_VALID}) AS scored_rows, avg({_VALID}) AS avg_score,
             count(*) FILTER (WHERE sentiment_label = 'positive') AS positive,
             count(*) FILTER (WHERE sentiment_label = 'neutral') AS neutral,
             count(*) FILTER (WHERE sentiment_label = 'negative') AS negative
      FROM feedback_enriched WHERE feedback_date IS NOT NULL GROUP BY 1, 2)
"""

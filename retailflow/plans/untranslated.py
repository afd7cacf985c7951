"""Sentiment of feedback that could not be translated, from a model of translated phrases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.lang import SUPPORTED_LANGS
from ..functions.sentiment import label_sentiment
from ..functions.text import strip_ws
from ..operators.sentiment import score_sentiment
from ..operators.text_model import fit_sentiment, predict_held_out, predict_sentiment
from ..session import new_run_dir
from ..sources.tables import read_table


def translated_examples(memory: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Phrases of the translation memory with the label of their English text:
    id, text and expected_label. Entries without a real translation are left out."""
    english = strip_ws(F.col("english"))
    usable = memory.where(F.col("source_lang").isin(*SUPPORTED_LANGS) & (F.col("source_lang") != "en") & (english != "")
                          & (F.lower(english) != F.lower("source_text")))
    scored = score_sentiment(usable.select(F.col("entry_id").alias("id"), F.col("source_text").alias("text"), english.alias("english")),
                             lexicon, "english", "score")
    return scored.select("id", "text", label_sentiment(F.col("score")).alias("expected_label"))


def untranslated_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted labels of feedback that fell back to its source text, and of the
    examples, by models that don't know them.

    The examples are written once and the model of all of them is kept beside them for
    later runs (``LogisticRegressionModel.load``).
    """
    run = new_run_dir(spark, "untranslated_sentiment")
    translated_examples(read_table(spark, tables_dir, "translation_memory"),
                        read_table(spark, tables_dir, "sentiment_lexicon")).write.parquet(f"{run}/examples")
    examples = spark.read.parquet(f"{run}/examples")
    model = fit_sentiment(examples, "text", "expected_label")
    if model is not None:
        model.write().save(f"{run}/model")
    feedback = read_table(spark, tables_dir, "feedback_enriched").where("sentiment_method = 'vader_fallback'").select(
        "id", F.col("comment").alias("text"), F.lit(None).cast("string").alias("expected_label"))
    judged = {"memory": predict_held_out(examples, "text", "expected_label", "predicted_label"),
              "feedback": predict_sentiment(feedback, "text", model, "predicted_label")}
    memory, own = (rows.select(F.lit(source).alias("source"), "id", "expected_label", "predicted_label") for source, rows in judged.items())
    return memory.union(own)

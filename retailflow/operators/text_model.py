"""A sentiment model learned from labelled phrases in any language.

A multinomial logistic regression over runs of up to four neighbouring words. In
scripts without spaces each character counts as a word. Runs, not only single words,
tell "not bad" from "bad", wherever a language puts its negation.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import normalize_comment

LABELS = ("negative", "neutral", "positive")
#: Longest run of words.
RUN = 4
#: Hashed features; the model has one weight for each of them and label.
FEATURES = 1 << 14
#: Parts of the examples, each judged by a model that learned from the others.
FOLDS = 5
# One character of a script without spaces, or the letters, marks and digits of a word.
WORD = r"([\p{IsHan}\p{IsHiragana}\p{IsKatakana}]|[\p{L}\p{M}\p{N}&&[^\p{IsHan}\p{IsHiragana}\p{IsKatakana}]]+)"


def same_text(text: Column) -> Column:
    """What equal phrases share: the text without outer white space and case."""
    return F.lower(normalize_comment(text))


def _featured(rows: DataFrame, text: str) -> DataFrame:
    """Add ``_features``. Runs are made one length at a time, from the words at each place."""
    words = F.regexp_extract_all(same_text(F.col(text)), F.lit(WORD), 1)
    staged = rows.withColumn("_words", words)
    places = F.when(F.size("_words") > 0, F.sequence(F.lit(1), F.size("_words"))).otherwise(F.array().cast("array<int>"))

    def runs(size: int) -> Column:
        starts = F.slice(places, 1, F.greatest(F.size("_words") - size + 1, F.lit(0)))
        return F.transform(starts, lambda at: F.array_join(F.slice("_words", at, size), " "))

    staged = staged.withColumn("_runs", F.concat(*map(runs, range(1, RUN + 1))))
    return HashingTF(numFeatures=FEATURES, binary=True, inputCol="_runs", outputCol="_features").transform(staged).drop("_words", "_runs")


def fit_sentiment(examples: DataFrame, text: str, label: str) -> LogisticRegressionModel | None:
    """Learn from phrases and their labels; None without any example."""
    number = F.array_position(F.array(*map(F.lit, LABELS)), F.col(label)) - 1
    rows = _featured(examples, text).select("_features", number.cast("double").alias("_label")).persist()
    try:
        if rows.isEmpty():
            return None
        return LogisticRegression(featuresCol="_features", labelCol="_label", family="multinomial", standardization=False, regParam=0.0005, maxIter=40).fit(rows)
    finally:
        rows.unpersist()


def predict_sentiment(rows: DataFrame, text: str, model: LogisticRegressionModel | None, out: str) -> DataFrame:
    """Add ``out``: the likeliest label of a text, which depends on the text alone.

    Without a model, and for a text without words, that is 'neutral'.
    """
    if model is None:
        return rows.withColumn(out, F.lit("neutral"))
    judged = model.setPredictionCol("_label").setRawPredictionCol("").setProbabilityCol("").transform(_featured(rows, text))
    label = F.get(F.array(*map(F.lit, LABELS)), F.col("_label").cast("int"))
    has_words = F.regexp_like(F.col(text), F.lit(WORD))
    return judged.withColumn(out, F.when(has_words, label).otherwise("neutral")).drop("_features", "_label")


def predict_held_out(examples: DataFrame, text: str, label: str, out: str) -> DataFrame:
    """Add ``out`` to the examples, each judged by a model that learned from no example
    with the same text, case and outer white space aside."""
    fold = F.pmod(F.xxhash64(same_text(F.col(text))), F.lit(FOLDS))
    parts = [predict_sentiment(examples.where(fold == own), text, fit_sentiment(examples.where(fold != own), text, label), out)
             for own in range(FOLDS)]
    return reduce(DataFrame.union, parts)

"""Translation to English with pluggable backends.

Only text that needs it goes to the backend: blank text and English are
answered locally, and each distinct (text, language) pair is looked up once,
however many rows repeat it. Answers are joined back on (text, language);
with adaptive execution the join becomes a broadcast when the answers are
small and a skew-split sort-merge join when a hot phrase dominates.

A reply is accepted only when, stripped, it is non-empty and differs from
the source text ignoring case; otherwise the source text is kept and the row
is marked as not translated (the fallback).
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.lang import SUPPORTED_LANGS
from ..functions.sentiment import sentiment_method
from ..functions.text import strip_ws


class TableBackend:
    """A translation memory table: (source_lang, source_text) -> english."""

    def __init__(self, memory: DataFrame, lang_col: str = "source_lang",
                 text_col: str = "source_text", english_col: str = "english"):
        self.memory = memory.select(F.col(text_col).alias("_text"), F.col(lang_col).alias("_lang"),
                                    F.col(english_col).alias("_answer"))

    def lookup(self, keys: DataFrame) -> DataFrame:
        """``keys`` (_text, _lang) -> (_text, _lang, _answer); no entry gives NULL."""
        return keys.join(self.memory, (keys["_text"] == self.memory["_text"])
                         & (keys["_lang"] == self.memory["_lang"]), "left") \
            .select(keys["_text"], keys["_lang"], self.memory["_answer"])


class CallableBackend:
    """A translation function ``fn(text, source_lang) -> english`` (for example
    an HTTP client), called once per distinct pair inside ``mapInPandas``.

    A call that raises is retried up to ``attempts`` times, sleeping
    ``backoff * attempt`` seconds after each failure; when every attempt
    fails the answer is NULL and the row falls back to its source text.
    """

    def __init__(self, fn: Callable[[str, str], str | None], attempts: int = 3,
                 backoff: float = 1.5, sleep: Callable[[float], None] = time.sleep):
        self.fn, self.attempts, self.backoff, self.sleep = fn, attempts, backoff, sleep

    def _ask(self, text: str, lang: str) -> str | None:
        for attempt in range(1, self.attempts + 1):
            try:
                return self.fn(text, lang)
            except Exception:
                self.sleep(self.backoff * attempt)
        return None

    def lookup(self, keys: DataFrame) -> DataFrame:
        ask = self._ask

        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for pdf in batches:
                answers = [ask(t, l) if t is not None and l is not None else None
                           for t, l in zip(pdf["_text"], pdf["_lang"])]
                yield pdf.assign(_answer=pd.Series(answers, dtype=object))

        return keys.mapInPandas(run, "_text string, _lang string, _answer string")


def accept_translation(text: Column, answer: Column) -> Column:
    """Struct (comment_en, ok): the stripped answer when usable, else the text."""
    reply = strip_ws(answer)
    ok = reply.isNotNull() & (reply != "") & (F.lower(reply) != F.lower(text))
    ok = F.coalesce(ok, F.lit(False))
    return F.struct(F.when(ok, reply).otherwise(text).alias("comment_en"), ok.alias("ok"))


def translate_to_english(df: DataFrame, backend, text: str = "text", lang: str = "lang",
                         supported: tuple[str, ...] = SUPPORTED_LANGS) -> DataFrame:
    """Add ``comment_en``, ``translated_ok`` and ``sentiment_method``.

    ``text`` is the normalised comment, ``lang`` the resolved language.
    Blank text: NULL translation, not ok. English: the text itself, ok.
    Unsupported language: the text, not ok. Otherwise the backend's answer
    through ``accept_translation``.

    Pairs that need no translation become a NULL key instead of being
    filtered out, so no predicate on the derived language is pushed into
    the plan that computes it.
    """
    t, lg = F.col(text), F.col(lang)
    needs = (t != "") & (lg != "en") & lg.isin(*supported)
    keys = (df.select(F.when(needs, t).alias("_text"), F.when(needs, lg).alias("_lang")).distinct())
    answers = backend.lookup(keys)
    joined = df.join(answers, (t == answers["_text"]) & (lg == answers["_lang"]), "left")
    accepted = accept_translation(t, F.col("_answer"))
    comment_en = (F.when(t == "", F.lit(None).cast("string"))
                  .when(lg == "en", t)
                  .when(needs, accepted["comment_en"])
                  .otherwise(t))
    ok = (F.when(t == "", F.lit(False)).when(lg == "en", F.lit(True))
          .when(needs, accepted["ok"]).otherwise(F.lit(False)))
    return (joined.drop("_text", "_lang")
            .withColumn("comment_en", comment_en)
            .withColumn("translated_ok", ok)
            .drop("_answer")
            .withColumn("sentiment_method", sentiment_method(lg, F.col("translated_ok"))))

"""Replay files, lost events and the repair of the stored feedback table.

All records are made up for the tests.
"""

from __future__ import annotations

import json
import os

import pytest

from retailflow.operators.enrichment import ENRICHED_COLUMNS
from retailflow.plans.repair import repair_feedback

GOOD = {"username": "u", "feedback_date": "2025-04-04", "campaign_id": "CAMP", "comment": "Hello"}


def test_repair_merges_copies_and_scores_the_rest(spark, scratch_dir):
    def row(i, comment, score=None, label=None, method=None, user="u"):
        return i, user, None, "CAMP", comment, score, label, method and "en", method and comment, method

    rows = [row(5, "good"), row(7, "good", 0.1, "odd", "vader_en"), row(6, "good", 0.9, "positive"), row(8, "good", 0.2, "x", "vader_en"),
            row(2, "good", 0.5, "positive", user=None), row(1, "good", user=None), row(3, " ", user="v"), row(4, None, user="v"),
            row(9, "Le site est bon", user="v"), row(10, "nan", float("nan"), "odd"), *(row(i, "hot phrase good") for i in range(20, 400))]
    table = spark.createDataFrame(rows, "id long, username string, feedback_date date, campaign_id string, comment string, "
                                        "sentiment_score double, sentiment_label string, lang string, comment_en string, sentiment_method string")
    memory = spark.createDataFrame([(1, "fr", "Le site est bon", "The site is good")], "entry_id long, source_lang string, source_text string, english string")
    lexicon = spark.createDataFrame([("good", 1.9, "word")], "token string, valence double, kind string")
    repaired = repair_feedback(table, memory, lexicon, f"{scratch_dir}/feedback")
    found = {r.id: tuple(r)[5:] for r in repaired.collect()}
    good = found[20][0]
    assert good > 0.4 and str(found.pop(10)[0]) == "nan"
    assert found == {
        7: (0.1, "odd", "en", "good", "vader_en"), 2: (0.5, "positive", None, None, None), 20: (good, "positive", "en", "hot phrase good", "vader_en"),
        3: (0.0, "neutral", "en", None, "vader_en"), 4: (0.0, "neutral", "en", None, "vader_en"),
        9: (good, "positive", "fr", "The site is good", "vader_translated")}
    again = repair_feedback(repaired, memory, lexicon, f"{scratch_dir}/feedback")
    assert again.columns == list(ENRICHED_COLUMNS)
    assert again.exceptAll(repaired).count() == repaired.exceptAll(again).count() == 0

"""Jobs without reference SQL against direct Python versions of their rules,
over the sf0.01 and odd tables."""

from __future__ import annotations

import calendar
import datetime as dt
import json
import re

import duckdb
import numpy as np
import pytest

from retailflow.plans import feedback, messages, sales

FIELDS = ("username", "feedback_date", "campaign_id", "comment")
MIN_LEN = {"username": 1, "feedback_date": 10, "campaign_id": 4, "comment": 1}


def _no_constants(name):
    raise ValueError(name)


def strict(text):
    try:
        return json.loads(text, parse_constant=_no_constants)
    except (ValueError, RecursionError):
        return ValueError


def python_validate(body):
    if body.startswith("\ufeff"):
        body = body[1:]
    obj = strict(body)
    if obj is ValueError:
        return False, "not_json"
    if not isinstance(obj, dict):
        return False, "not_object"
    for f in FIELDS:
        v = obj.get(f)
        if v is None:
            return False, f"{f}_missing"
        if not isinstance(v, str):
            return False, f"{f}_not_text"
        if len(v) < MIN_LEN[f]:
            return False, f"{f}_too_short"
    return True, None


def python_feedback_date(text):
    if text is None:
        return None
    m = re.fullmatch(r"(\d{4})(?:-(\d{1,2})(?:-(\d{1,2})(?:[T ].*)?)?)?", text.strip(), re.S | re.A)
    if not m:
        return None
    y, mo, d = int(m.group(1)), int(m.group(2) or 1), int(m.group(3) or 1)
    if not (1 <= mo <= 12) or not (1 <= d <= calendar.monthrange(y, mo)[1]) if 1 <= mo <= 12 else True:
        return None
    return dt.date(y, mo, d)


def python_message(value):
    text = (value or b"").decode("utf-8", errors="ignore").strip()
    if not text:
        return False, "empty", None
    obj = strict(text)
    if obj is ValueError:
        return False, "not_json", None
    if not isinstance(obj, dict):
        return False, "not_object", None
    if "comment" in obj and obj["comment"] is not None and not isinstance(obj["comment"], str):
        return False, "comment_not_text", None

    def text_of(f):
        v = obj.get(f)
        return v if isinstance(v, str) else None
    reason = None
    if text_of("username") is not None and len(text_of("username")) > 255:
        reason = "username_too_long"
    elif text_of("campaign_id") is not None and len(text_of("campaign_id")) > 50:
        reason = "campaign_id_too_long"
    elif text_of("feedback_date") is not None and python_feedback_date(text_of("feedback_date")) is None:
        reason = "bad_feedback_date"
    return True, None, reason


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_split_and_conform_match_python_rules(spark, tables):
    rows = duckdb.sql(f'SELECT "partition", "offset", value FROM \'{tables}/feedback_messages.parquet\'').fetchall()
    expected = {(p, o): python_message(v) for p, o, v in rows}
    split = {(r["partition"], r["offset"]): (r["kept"], r["reason"])
             for r in messages.split_bad_messages(spark, tables).collect()}
    assert split == {k: v[:2] for k, v in expected.items()}
    conform = {(r["partition"], r["offset"]): r["reject_reason"]
               for r in messages.conform_feedback(spark, tables).collect()}
    assert conform == {k: v[2] for k, v in expected.items() if v[0]}


def test_feedback_date_parses_match_python_rules(spark, tables):
    got = {r["feedback_date_text"]: r["feedback_date"]
           for r in messages.feedback_date_parses(spark, tables).collect()}
    assert got and all(python_feedback_date(t) == d for t, d in got.items())


def _within_rank(values, estimate, q, tolerance):
    ordered = np.sort(np.asarray(values, dtype=float))
    n = len(ordered)
    exact_rank = max(int(np.ceil(q * n)) - 1, 0)
    positions = np.nonzero(ordered == estimate)[0]
    return positions.size > 0 and np.min(np.abs(positions - exact_rank)) <= tolerance * n


def test_sale_amount_quantiles_within_rank_error(spark, tables):
    sales_rows = sales.sales_table(spark, tables).select("country", "total_amount").collect()
    by_country = {}
    for r in sales_rows:
        if r["total_amount"] is not None:
            by_country.setdefault(r["country"], []).append(float(r["total_amount"]))
    for r in sales.approx_sale_amount_quantiles(spark, tables).collect():
        values = by_country.get(r["country"], [])
        assert r["priced_rows"] == len(values)
        for q, col in ((0.5, "p50_total"), (0.9, "p90_total"), (0.99, "p99_total")):
            if values:
                assert _within_rank(values, r[col], q, 0.01), (r["country"], col)
            else:
                assert r[col] is None


def test_campaign_reach_within_five_percent(spark, tables):
    exact = dict(duckdb.sql(
        f"SELECT campaign_id, count(DISTINCT username) FROM '{tables}/feedback_enriched.parquet' "
        "GROUP BY campaign_id").fetchall())
    for r in feedback.approx_campaign_reach(spark, tables).collect():
        want = exact[r["campaign_id"]]
        assert abs(r["approx_users"] - want) <= 0.05 * want, (r["campaign_id"], r["approx_users"], want)


def test_detected_language_law_on_known_phrases(spark, tables):
    memory = dict(((t, l) for l, t in duckdb.sql(
        f"SELECT source_lang, source_text FROM '{tables}/translation_memory.parquet'").fetchall()))
    truth = {t: ("en" if l in ("ru", "nl") else l) for t, l in memory.items()}
    kept = {(r["partition"], r["offset"]): r["lang"] for r in messages.detected_languages(spark, tables).collect()}
    texts = {}
    for p, o, v in duckdb.sql(f'SELECT "partition", "offset", value FROM \'{tables}/feedback_messages.parquet\'').fetchall():
        ok, _, _ = python_message(v)
        if ok:
            obj = json.loads((v or b"").decode("utf-8", errors="ignore").strip())
            texts[(p, o)] = (obj.get("comment") or "").strip()
    known = [(k, truth[t]) for k, t in texts.items() if t in truth]
    assert known
    correct = sum(1 for k, want in known if kept[k] == want)
    assert correct / len(known) >= 0.9


def test_delivery_lag_quantiles_within_rank_error(spark, tables):
    lags = {}
    rows = duckdb.sql(f"SELECT value, epoch_us(timestamp) FROM '{tables}/feedback_messages.parquet'").fetchall()
    for value, broker_us in rows:
        kept, _, _ = python_message(value)
        if not kept:
            continue
        stamp = json.loads((value or b"").decode("utf-8", errors="ignore").strip()).get("ingested_at")
        if not isinstance(stamp, str) or not re.fullmatch(
                r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:\d{2})", stamp):
            continue
        at = dt.datetime.fromisoformat(stamp.replace("Z", "+00:00"))
        at_us = int(at.timestamp()) * 1_000_000 + at.microsecond
        day = at.astimezone(dt.timezone.utc).date()
        lags.setdefault(day, []).append((broker_us - at_us) / 1e6)
    got = messages.delivery_lag_quantiles(spark, tables).collect()
    assert {r["day"] for r in got} == set(lags)
    for r in got:
        values = lags[r["day"]]
        assert r["messages"] == len(values)
        for q, col in ((0.5, "p50_lag_seconds"), (0.95, "p95_lag_seconds"), (0.99, "p99_lag_seconds")):
            assert _within_rank(values, r[col], q, 0.01), (r["day"], col)


def test_quarantine_summary_matches_python_rules(spark, tables):
    rows = duckdb.sql(f'SELECT "partition", "offset", value FROM \'{tables}/feedback_messages.parquet\'').fetchall()
    expected = {}
    for p, o, v in rows:
        kept, skip, reject = python_message(v)
        reason = skip if not kept else reject
        if reason is None:
            continue
        n, first = expected.get(reason, (0, (p, o)))
        expected[reason] = (n + 1, min(first, (p, o)))
    got = {r["reason"]: (r["messages"], (r["first_offset_partition"], r["first_offset"]))
           for r in messages.message_quarantine_summary(spark, tables).collect()}
    assert got == expected

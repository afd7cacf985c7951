"""Edge cases of the column functions, on small rows built here."""

from __future__ import annotations

import datetime as dt
import random
from decimal import ROUND_HALF_EVEN, Decimal, localcontext

from pyspark.sql import functions as F

from retailflow.functions.dates import parse_feedback_date, parse_iso_utc_timestamp, parse_sale_date, utc_date
from retailflow.functions.lang import normalize_lang, resolve_lang
from retailflow.functions.numbers import is_positive_number, quantity_out_of_int_range, quantity_to_int, to_money
from retailflow.functions.sentiment import label_sentiment, sentiment_method
from retailflow.functions.text import decode_utf8_lossy, normalize_comment, strip_ws


def one_col(spark, values, type_="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {type_}")


def apply(spark, fn, values, type_="string"):
    return [r[0] for r in one_col(spark, values, type_).select(fn(F.col("v"))).collect()]


def test_parse_sale_date_is_strict(spark):
    values = ["2025-04-04", "2025-02-30", "04/04/2025", "2025-4-4", " 2025-04-04 ",
              "2025-04-04T10:00:00", "2025/04/04", "", None, "2025-04-04\n"]
    got = apply(spark, parse_sale_date, values)
    assert got == [dt.date(2025, 4, 4)] + [None] * 9


def test_parse_feedback_date_is_lenient(spark):
    values = ["2025-4-4", "2025-04-04T10:00:00Z", "04/04/2025", "2025", "2025-7", " 2025-04-04 ",
              "2025-04-04 10:00", "2024-02-30", "yesterday", "", None, "2025-04-04x", "2025-13-01",
              "\t2025-1-2T\nx"]
    got = apply(spark, parse_feedback_date, values)
    assert got == [dt.date(2025, 4, 4), dt.date(2025, 4, 4), None, dt.date(2025, 1, 1),
                   dt.date(2025, 7, 1), dt.date(2025, 4, 4), dt.date(2025, 4, 4), None, None, None,
                   None, None, None, dt.date(2025, 1, 2)]


def test_to_money_rounds_half_away_from_zero(spark):
    values = ["2.675", "-2.675", "1,5", "99999999.995", "99999999.994", "12.50 EUR", "", None,
              "1e3", " 3 ", "+2", ".5", "5."]
    got = apply(spark, to_money, values)
    assert got == [Decimal("2.68"), Decimal("-2.68"), None, None, Decimal("99999999.99"), None, None,
                   None, Decimal("1000.00"), Decimal("3.00"), Decimal("2.00"), Decimal("0.50"),
                   Decimal("5.00")]


def test_positive_quantity_and_rounding(spark):
    values = ["1", "2.0", "0", "-1", None, "x", "0.4", "+2", " 3", "1e3", "two", "N/A", "", "0.0",
              "2.5", "-0.0", "1e40"]
    keep = apply(spark, is_positive_number, values)
    assert keep == [True, True, False, False, False, False, True, True, True, True, False, False,
                    False, False, True, False, True]
    ints = apply(spark, quantity_to_int, ["0.4", "2.5", "3.5", "1e40", "2147483647.4"])
    assert ints == [0, 2, 4, None, 2147483647]


def test_long_quantities_round_exactly(spark):
    random.seed(3)
    half, nines = "2.5" + "0" * 30, "9" * 25
    values = ["2.5000000000000000000001", "2.4999999999999999999999", "3.4999999999999999999999", half, "3" + half[1:], half + "e0",
              "0.5000000000000000000001", "0.5000000000000000000000", "0.05000000000000000000001", "0.00" + nines, "1e99999999999999999999",
              "1e-9999999999999999999", "+00000000000000000000012.5", "2147483647.50000000000000", "21474836475000000000000000000e-19",
              "25000000000000000000000000001e-28", nines, "." + nines]
    for _ in range(200):
        digits = "".join(random.choices("00459", k=random.randint(19, 45)))
        values.append(f"{digits[:random.randint(1, 9)]}.{digits}e{random.randint(-9, 3)}")
    values = [value for value in values if "e9999" in value or "e-9999" in value or Decimal(value) > 0]

    def rounded(value):
        if len(value.partition("e")[2]) > 9:
            return 0 if "e-" in value else None
        with localcontext(prec=200):
            exact = int(Decimal(value).to_integral_value(ROUND_HALF_EVEN))
        return exact if exact < 2 ** 31 else None

    assert apply(spark, quantity_to_int, values) == [rounded(value) for value in values]
    assert apply(spark, quantity_out_of_int_range, values) == [rounded(value) is None for value in values]


def test_strip_matches_python(spark):
    # Made-up strings with assorted Unicode spaces, a byte-order mark and a zero-width space.
    values = ["\t a\u00a0 ", " x y\u3000", "\ufeffz", "\u200bq", "\x1c\x1fw\x1e", "", None]
    got = apply(spark, strip_ws, values)
    assert got == [v.strip() if v is not None else None for v in values]
    assert apply(spark, normalize_comment, [None, "  ", " Hi "]) == ["", "", "Hi"]


def test_decode_drops_invalid_bytes(spark):
    df = spark.createDataFrame([(bytearray(b"a\xffb"),), (bytearray("\u00e9".encode()),), (None,)], "v binary")
    assert [r[0] for r in df.select(decode_utf8_lossy(F.col("v"))).collect()] == ["ab", "\u00e9", None]


def test_lossy_decoding_keeps_real_replacement_characters(spark):
    # Made-up bytes: control characters and U+FFFD next to invalid bytes.
    values = ["a\ufffdb".encode() + b"\xff", b"\x01\xff0\x011\xe2\x82" + "\ufffd".encode(), b"\xff\x01"]
    df = spark.createDataFrame([(bytearray(v),) for v in values], "v binary")
    assert [r[0] for r in df.select(decode_utf8_lossy(F.col("v"))).collect()] == [v.decode(errors="ignore") for v in values]


def test_language_codes(spark):
    assert apply(spark, normalize_lang, [None, "", "ZH-CN", "pt-BR", " "]) == ["en", "en", "zh", "pt-br", ""]
    assert apply(spark, resolve_lang, [" FR ", "ZH-CN", "pt-BR", "ru", " ", None, "ja", "zh-hant"]) == \
        ["fr", "zh", "en", "en", "en", "en", "ja", "zh"]


def test_label_thresholds(spark):
    got = apply(spark, label_sentiment, [0.05, 0.0499, -0.0499, -0.05, float("nan"), None, 1.0], "double")
    assert got == ["positive", "neutral", "neutral", "negative", "neutral", None, "positive"]


def test_sentiment_method(spark):
    df = spark.createDataFrame([("en", True), ("fr", True), ("fr", False), ("de", None)], "l string, ok boolean")
    got = [r[0] for r in df.select(sentiment_method(F.col("l"), F.col("ok"))).collect()]
    assert got == ["vader_en", "vader_translated", "vader_fallback", "vader_fallback"]


def test_iso_timestamps_and_utc_dates(spark):
    values = ["2025-01-01T23:59:59.123456+00:00", "2025-01-01T23:30:00-01:00", "2025-01-01T10:00:00Z",
              "2025-01-01 10:00:00", "not a time", None, "2025-01-01T23:30+05:00"]
    df = one_col(spark, values).select(parse_iso_utc_timestamp(F.col("v")).alias("t"))
    days = [r[0] for r in df.select(utc_date(F.col("t"))).collect()]
    assert days == [dt.date(2025, 1, 1), dt.date(2025, 1, 2), dt.date(2025, 1, 1), None, None, None,
                    dt.date(2025, 1, 1)]

"""Column functions: strict parsing, cleaning, keys and exact ratios."""

import datetime as dt
import decimal

from pyspark.sql import functions as F

from careledger.functions import (
    clean_code,
    clean_text,
    extended_json_timestamp,
    json_boolean,
    parse_iso_date,
    parse_iso_timestamp,
    ratio,
    strict_boolean,
    surrogate_key,
    typed_decimal,
)


def _one_column(spark, values, fn, ddl="s string"):
    df = spark.createDataFrame([(v,) for v in values], ddl)
    return [r[0] for r in df.select(fn(F.col(df.columns[0]))).collect()]


def test_iso_timestamps_accept_iso_forms_and_reject_the_rest(spark):
    cases = {
        "2026-01-05": dt.datetime(2026, 1, 5),
        "2026-01-05T10": dt.datetime(2026, 1, 5, 10),
        "2026-01-05T10:15": dt.datetime(2026, 1, 5, 10, 15),
        "2026-01-05 10:15:30.123456789Z": dt.datetime(2026, 1, 5, 10, 15, 30, 123456),
        "2026-01-05T10:15:30+05": dt.datetime(2026, 1, 5, 5, 15, 30),
        "2026-01-05T10:15:30+0530": dt.datetime(2026, 1, 5, 4, 45, 30),
        "2026-01-05T10:15:30-05:00": dt.datetime(2026, 1, 5, 15, 15, 30),
        "2026-01-05T10:15:30,5Z": dt.datetime(2026, 1, 5, 10, 15, 30, 500000),
        "20260105": dt.datetime(2026, 1, 5),
        "20260105T101530Z": dt.datetime(2026, 1, 5, 10, 15, 30),
        "2026-02-30": None,
        "2026-01-05T25:00:00": None,
        "2026": None,
        "2026-01-05 junk": None,
        " 2026-01-05": None,
        "": None,
        None: None,
    }
    got = _one_column(spark, list(cases), parse_iso_timestamp)
    assert got == list(cases.values())


def test_iso_dates_accept_extended_and_compact_forms(spark):
    cases = {
        "2026-01-05": dt.date(2026, 1, 5),
        "20260105": dt.date(2026, 1, 5),
        "2026-02-29": None,
        "2026-01-05T00:00:00": None,
        "2026-1-5": None,
        "": None,
    }
    assert _one_column(spark, list(cases), parse_iso_date) == list(cases.values())


def test_clean_text_trims_only_plain_spaces(spark):
    values = ["  abc  ", "   ", "\tabc", None, "Ab"]
    assert _one_column(spark, values, clean_text) == ["abc", None, "\tabc", None, "Ab"]
    assert _one_column(spark, values, clean_code) == ["ABC", None, "\tABC", None, "AB"]


def test_strict_boolean_accepts_only_true_and_false(spark):
    values = ["true", " FALSE ", "True", "yes", "1", "", None, "on"]
    assert _one_column(spark, values, strict_boolean) == [True, False, True, None, None, None, None, None]


def test_document_booleans_accept_boolean_words(spark):
    values = ["true", "on", "off", "0", "Y", "maybe", None]
    assert _one_column(spark, values, json_boolean) == [True, True, False, False, True, None, None]


def test_typed_decimal_checks_shape_before_casting(spark):
    values = ["50.00", "50", " 7.5 ", "NaN", "12abc", "", "1e2", "12345678901.00"]
    expected = [decimal.Decimal("50.00"), decimal.Decimal("50.00"), decimal.Decimal("7.50"), None, None, None,
                decimal.Decimal("100.00"), None]
    assert _one_column(spark, values, typed_decimal) == expected


def test_extended_json_dates_read_iso_text_and_epoch_millis(spark):
    values = [
        '{"$date": "2026-01-05T10:00:00Z"}',
        '{"$date": {"$numberLong": "-315619200000"}}',
        '"2026-01-05"',
        None,
        '{"$date": "not a date"}',
    ]
    expected = [dt.datetime(2026, 1, 5, 10), dt.datetime(1960, 1, 1), None, None, None]
    assert _one_column(spark, values, extended_json_timestamp) == expected


def test_surrogate_key_skips_null_parts(spark):
    df = spark.createDataFrame([("p1", "RPM", "2026-01-01"), ("p1", None, "2026-01-01")], "a string, b string, c string")
    keys = [r[0] for r in df.select(surrogate_key(F.col("a"), F.col("b"), F.col("c"))).collect()]
    import hashlib

    assert keys == [hashlib.md5(b"p1|RPM|2026-01-01").hexdigest(), hashlib.md5(b"p1|2026-01-01").hexdigest()]


def test_ratio_rounds_exact_decimals_half_away_from_zero(spark):
    df = spark.createDataFrame([(23, 160), (201, 20000), (1, 8), (5, 0), (None, 3)], "n bigint, d bigint")
    got = [r[0] for r in df.select(ratio(F.col("n"), F.col("d"), 2, 100)).collect()]
    assert got == [decimal.Decimal("14.38"), decimal.Decimal("1.01"), decimal.Decimal("12.50"), None, None]


def test_text_after_the_value_is_not_ignored(spark):
    rows = [("2026-01-05\n", None), ("2026-01-05", dt.date(2026, 1, 5))]
    frame = spark.createDataFrame(rows, "text string, expected date")
    assert frame.where(~parse_iso_date(F.col("text")).eqNullSafe(F.col("expected"))).count() == 0
    assert spark.createDataFrame([("true ",)], "text string").select(strict_boolean(F.col("text"))).first()[0] is True

"""Scalar parsing rules on hand-picked texts, odd ones included."""

import datetime as dt

import pytest

from wastetrail.functions import text as T


def _apply(spark, values, *exprs):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    return [tuple(r) for r in df.select("x", *exprs).collect()]


def test_round_half_even_in_doubles(spark):
    df = spark.createDataFrame([(v, 2) for v in [0.125, 1.005, 1.015, 0.545, 2.675]], "v double, d int")
    rows = df.select(T.round_half_even("v", "d").alias("r")).collect()
    assert [r.r for r in rows] == [0.12, 1.0, 1.01, 0.55, 2.68]


@pytest.mark.parametrize("text,value,failed", [
    ("12,5", 12.5, False), ("12,50", 12.5, False), ("12.50", 12.5, False), (" 3,0 ", 3.0, False),
    ("-0,25", -0.25, False), ("1e3", 1000.0, False), ("1 234,5", None, True), ("---", None, True),
    ("NA", None, False), ("", None, False), (None, None, False), ("1.5d", None, True), ("#N/A", None, False),
])
def test_decimal_comma(spark, text, value, failed):
    [(_, v, f)] = _apply(spark, [text], T.parse_decimal_comma("x"), T.decimal_comma_failed("x"))
    assert v == value and f == failed


@pytest.mark.parametrize("text,value", [
    (" 42 ", 42), ("2208.0", 2208), ("-3,7", -3), ("+7", 7), ("NA", None), ("x", None), (None, None),
])
def test_integer(spark, text, value):
    [(_, v)] = _apply(spark, [text], T.parse_integer("x"))
    assert v == value


@pytest.mark.parametrize("text,day,failed", [
    ("1.2.2023", dt.date(2023, 2, 1), False), ("01.02.2023", dt.date(2023, 2, 1), False),
    ("1.2.2023 0:00:00", dt.date(2023, 2, 1), False), ("1.2.2023 13:45", dt.date(2023, 2, 1), False),
    ("31.02.2023", None, True), ("1/2/2023", dt.date(2023, 2, 1), False), ("1-2-2023", dt.date(2023, 2, 1), False),
    ("2023-02-01", dt.date(2023, 2, 1), False), ("2023-2-1", dt.date(2023, 2, 1), False),
    ("---", None, True), ("", None, False), (None, None, False), ("29.2.2024", dt.date(2024, 2, 29), False),
    ("29.2.2023", None, True), ("1.2.2023  0:00", None, True),
])
def test_day_first_date(spark, text, day, failed):
    [(_, v, f)] = _apply(spark, [text], T.parse_day_first_date("x"), T.date_failed("x"))
    assert v == day and f == failed


@pytest.mark.parametrize("text,value,failed", [
    ("8:5", "08:05", False), ("08:05", "08:05", False), ("16:30:59", "16:30", False), ("25:61", "25:61", False),
    ("830", None, True), (None, None, False), ("nan", None, False), ("NaN", None, False), ("NAN", None, False),
    ("x:y", None, True), (" 8 : 5 ", "08:05", False), ("8:", None, True),
])
def test_clock_time(spark, text, value, failed):
    [(_, v, f)] = _apply(spark, [text], T.parse_clock_time("x"), T.time_failed("x"))
    assert v == value and f == failed


def test_null_tokens_are_exact(spark):
    values = T.NULL_TOKENS + [" ", "n.a.", "NONE", "na "]
    got = dict(_apply(spark, values, T.is_null_token("x")))
    assert all(got[t] for t in T.NULL_TOKENS)
    assert not any(got[t] for t in [" ", "n.a.", "NONE", "na "])


@pytest.mark.parametrize("text,value", [(" 4001 ", 4001), ("-1", -1), ("", None), (" ", None), ("40O1", None)])
def test_group_number(spark, text, value):
    [(_, v)] = _apply(spark, [text], T.parse_group_number("x"))
    assert v == value

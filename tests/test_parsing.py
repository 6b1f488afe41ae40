"""Strict parsing of extract text, checked against plain Python on generated values."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from erpweave.functions.parsing import normalize_text, parse_compact_date, parse_decimal, parse_iso_date, utc_date, utc_midnight

DECIMAL = re.compile(r"\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*")

text = st.one_of(
    st.text(alphabet="0123456789.-+ ,e", max_size=8),
    st.from_regex(r"\A ?[+-]?[0-9]{1,4}(\.[0-9]{0,3})? ?\Z"),
    st.sampled_from(["n/a", "-", "", " 12", "1,5", "1e3", "Infinity", "NaN", ".5", "5.", "0.00"]),
)
dates = st.one_of(
    st.from_regex(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\Z"),
    st.from_regex(r"\A[0-9]{8}\Z"),
    st.sampled_from(["00000000", "2023-02-30", "2024-02-29", "2023-2-3", " 2023-01-01", "2023-01-01T10:00"]),
)


def py_decimal(v):
    return float(v.strip()) if v is not None and DECIMAL.fullmatch(v) else None


def py_date(v, fmt, pattern):
    if v is None or not re.fullmatch(pattern, v):
        return None
    try:
        return dt.datetime.strptime(v, fmt).date()
    except ValueError:
        return None


@settings(max_examples=30, deadline=None)
@given(st.lists(st.one_of(st.none(), text), min_size=1, max_size=40))
def test_parse_decimal_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r.x for r in df.select(parse_decimal("v").alias("x")).collect()]
    assert got == [py_decimal(v) for v in values]


@settings(max_examples=30, deadline=None)
@given(st.lists(st.one_of(st.none(), dates), min_size=1, max_size=40))
def test_parse_dates_match_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    rows = df.select(parse_iso_date("v").alias("iso"), parse_compact_date("v").alias("compact")).collect()
    assert [r.iso for r in rows] == [py_date(v, "%Y-%m-%d", r"[0-9]{4}-[0-9]{2}-[0-9]{2}") for v in values]
    assert [r.compact for r in rows] == [py_date(v, "%Y%m%d", r"[0-9]{8}") for v in values]


def test_utc_helpers_ignore_the_session_time_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        df = spark.createDataFrame([(dt.date(2024, 3, 1),)], "d date")
        row = df.select(utc_midnight("d").alias("ts")).select("ts", utc_date("ts").alias("back")).first()
        assert row.back == dt.date(2024, 3, 1)
        assert df.select(F.unix_seconds(utc_midnight("d"))).first()[0] == 1709251200
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_text_normalization(spark):
    # made-up project texts that differ only in case, padding, spacing and Unicode composition
    values = ["  Projekt  Nord ", "projekt nord", "PROJEKT\tNORD", "Café", "Café", "   ", None]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r.n for r in df.select(normalize_text("v").alias("n")).collect()]
    assert got == ["projekt nord", "projekt nord", "projekt nord", "caf\u00e9", "caf\u00e9", None, None]

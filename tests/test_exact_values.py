"""Values that are easily lost on the way: long numbers, line breaks, the null marker, tied times."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql.types import StructType

from erpweave.operators.conform import conform_schema
from erpweave.plans.changes import sessionize
from erpweave.session import new_work_folder
from erpweave.sources.extracts import load_extract_folder


def test_whole_and_decimal_numbers_keep_every_digit(spark):
    df = spark.createDataFrame([("9007199254740993", "12345678901234567.89"), ("1.5", "n/a"), ("-", None)], "a string, b string")
    got = conform_schema(df, StructType().add("a", "long").add("b", "decimal(19,2)")).collect()
    assert [tuple(r) for r in got] == [(9007199254740993, Decimal("12345678901234567.89")), (1, None), (None, None)]


def test_extract_folders_by_relative_path_and_with_mixed_headers(spark):
    folder = new_work_folder(spark, "extracts-test").removeprefix("file://")
    parts = os.path.join(folder, "X_MARA.csv")
    os.makedirs(parts)
    for name, text in (("a.csv", "MANDT,MATNR\n100,M1\n"), ("b.csv", "MANDT,MATNR\n200,M2\n")):
        with open(os.path.join(parts, name), "w") as f:
            f.write(text)
    for path in (folder, os.path.relpath(folder), "./" + os.path.relpath(folder), "//".join(os.path.split(folder))):
        assert {tuple(r) for r in load_extract_folder(spark, path, ["MARA"])["MARA"].collect()} == {("100", "M1"), ("200", "M2")}
    with open(os.path.join(parts, "c.csv"), "w") as f:
        f.write("MATNR,MANDT\nM3,300\n")
    with pytest.raises(Exception, match="(?i)header"):
        load_extract_folder(spark, folder)["MARA"].collect()


def test_events_of_equal_time_share_a_burst_in_either_order(spark):
    at = dt.datetime(2024, 1, 1)
    rows = [("k", at, 1), ("k", at + dt.timedelta(days=3), 2), ("k", at + dt.timedelta(days=3), 3), ("k", at + dt.timedelta(days=3, hours=1), 4)]
    for given in (rows, rows[::-1]):
        df = spark.createDataFrame(given, "k string, t timestamp, n int").coalesce(1)
        starts = {r.n: r.burst_start for r in sessionize(df, "k", "t", 86_400).collect()}
        assert starts == {1: rows[0][1], 2: rows[1][1], 3: rows[1][1], 4: rows[1][1]}

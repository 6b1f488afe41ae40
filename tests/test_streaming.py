"""Streaming jobs survive a stop: a restart with the same checkpoint neither loses nor
doubles rows, and late or re-delivered change documents are handled as the batch rules say."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from erpweave.streaming import changes as sc

SCHEMA = (
    "OBJECTCLAS string, OBJNR string, CHANGENR string, TABNAME string, TABKEY string, FNAME string, "
    "CHNGIND string, VALUE_NEW string, VALUE_OLD string, USERNAME string, CHANGED_AT timestamp"
)


def t(day, hour=0):
    return dt.datetime(2024, 3, day, hour, 0, 0)


# Two deliveries of made-up change documents: the second repeats one row exactly, brings a
# row older than what the first delivery had for the same field, and a deletion (null value).
FIRST = [
    ("ORDER", "OR1", "0001", "AFKO", "K1", "GLTRP", "U", "2024-03-10", "2024-03-08", "U1", t(5, 10)),
    ("ORDER", "OR1", "0002", "AFKO", "K1", "GLTRP", "U", "2024-03-12", "2024-03-10", "U1", t(6, 9)),
    ("ORDER", "OR2", "0003", "AFPO", "K2", "PSMNG", "U", "5.0", "4.0", "U2", t(6, 9)),
]
SECOND = [
    ("ORDER", "OR1", "0002", "AFKO", "K1", "GLTRP", "U", "2024-03-12", "2024-03-10", "U1", t(6, 9)),
    ("ORDER", "OR1", "0000", "AFKO", "K1", "GLTRP", "I", "2024-03-01", None, "U1", t(1, 8)),
    ("order", "OR2", "0004", "AFPO", "K2", "PSMNG", "D", None, "5.0", None, t(7, 23)),
]


@pytest.fixture()
def folders(spark):
    root = tempfile.mkdtemp(prefix="stream-", dir=os.environ.get("TMPDIR", "/tmp"))
    return {k: os.path.join(root, k) for k in ("source", "out", "ckpt")}


def deliver(spark, folder, rows):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def all_rows(spark):
    return spark.createDataFrame(FIRST + SECOND, SCHEMA)


def test_field_counts_and_latest_values_after_restart(spark, folders):
    schema = all_rows(spark).schema
    deliver(spark, folders["source"], FIRST)
    sc.order_changes_stream(spark, folders["source"], schema, folders["out"], folders["ckpt"])
    sc.latest_field_values(spark, folders["source"], schema, folders["out"] + "-latest", folders["ckpt"] + "-latest")
    deliver(spark, folders["source"], SECOND)
    sc.order_changes_stream(spark, folders["source"], schema, folders["out"], folders["ckpt"])
    sc.latest_field_values(spark, folders["source"], schema, folders["out"] + "-latest", folders["ckpt"] + "-latest")

    counts = {(r.TABNAME, r.FNAME): r.changes for r in sc.current_counts(spark, folders["out"], ["TABNAME", "FNAME"]).collect()}
    assert counts == {("AFKO", "GLTRP"): 3, ("AFPO", "PSMNG"): 2}

    latest = {r.OBJNR: (r.CHANGENR, r.VALUE_NEW) for r in sc.latest_values(spark, folders["out"] + "-latest").collect()}
    # the late, older insert of OR1 does not replace the newer change; the deletion wins for OR2
    assert latest == {"OR1": ("0002", "2024-03-12"), "OR2": ("0004", None)}


def test_daily_counts_count_late_rows_in_their_day(spark, folders):
    schema = all_rows(spark).schema
    deliver(spark, folders["source"], FIRST)
    sc.changes_daily_stream(spark, folders["source"], schema, folders["out"], folders["ckpt"])
    deliver(spark, folders["source"], SECOND)
    sc.changes_daily_stream(spark, folders["source"], schema, folders["out"], folders["ckpt"])
    per_object = sc.current_counts(spark, folders["out"], ["day", "TABNAME", "OBJNR"])
    got = {(r.day, r.TABNAME): (r.rows, r.objects) for r in sc.daily_counts(per_object).collect()}
    assert got == {
        (dt.date(2024, 3, 1), "AFKO"): (1, 1),
        (dt.date(2024, 3, 5), "AFKO"): (1, 1),
        (dt.date(2024, 3, 6), "AFKO"): (2, 1),
        (dt.date(2024, 3, 6), "AFPO"): (1, 1),
        (dt.date(2024, 3, 7), "AFPO"): (1, 1),
    }


def test_watermark_discards_rows_that_arrive_too_late(spark, folders):
    schema = all_rows(spark).schema
    late = [("ORDER", "OR9", "0009", "AFKO", "K9", "GSTRP", "U", "x", "y", "U9", t(1, 1))]
    ahead = [("ORDER", "OR9", "0010", "AFKO", "K9", "GSTRP", "U", "x", "y", "U9", t(20, 1))]
    for rows in (FIRST, ahead, late, [("ORDER", "OR9", "0011", "AFKO", "K9", "GSTRP", "U", "x", "y", "U9", t(25, 1))]):
        deliver(spark, folders["source"], rows)
    sc.changes_late_dropped(spark, folders["source"], schema, folders["out"], folders["ckpt"], lateness="1 day")
    counted = sc.current_counts(spark, folders["out"], sc.HOUR_KEY)
    report = sc.hourly_arrivals(spark.read.schema(schema).parquet(folders["source"]), counted, lateness="1 day")
    got = {(r.hour_start, r.TABNAME): (r.changes, r.discarded, r.open) for r in report.collect()}
    assert got == {
        (t(1, 1), "AFKO"): (0, 1, False),
        (t(5, 10), "AFKO"): (1, 0, False),
        (t(6, 9), "AFKO"): (1, 0, False),
        (t(6, 9), "AFPO"): (1, 0, False),
        (t(20, 1), "AFKO"): (1, 0, False),
        (t(25, 1), "AFKO"): (1, 0, True),
    }


def test_hourly_counts_keep_their_state_in_few_partitions(spark, folders):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    assert int(before) > spark.sparkContext.defaultParallelism
    deliver(spark, folders["source"], FIRST)
    sc.changes_late_dropped(spark, folders["source"], all_rows(spark).schema, folders["out"], folders["ckpt"])
    parts = [p for p in os.listdir(os.path.join(folders["ckpt"], "state", "0")) if p.isdigit()]
    assert len(parts) == spark.sparkContext.defaultParallelism
    assert spark.conf.get("spark.sql.shuffle.partitions") == before

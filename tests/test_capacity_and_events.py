"""Backlogs against a week-by-week loop, order paths with tied and missing dates, drift of odd values, skewed joins."""

from __future__ import annotations

import random
from decimal import Decimal
from pathlib import Path

from pyspark.sql import functions as F

from erpweave.plans import capacity, events, masterdata
from erpweave.streaming.lookups import lookup, store_lookup

ITEM = "MANDT string, AUFNR string, POSNR string, DWERK string, MEINS string, DGLTP string, PSMNG string"
CAPACITY = "WERKS string, ARBPL string, DATUV string, MEINS string, KAPAZ string"
MONDAYS = ["2024-01-01", "2024-01-08", "2024-01-15", "2024-01-22", "2024-01-29", "2024-02-05"]


def test_backlog_equals_a_loop_over_the_weeks(spark):
    rng = random.Random(5)
    items, weeks = [], []
    for plant in "PQRS":
        for monday in MONDAYS:
            items += [("1", f"{plant}{monday}", str(i), plant, "PC", monday, f"{rng.randint(0, 30)}.{rng.randint(0, 9)}") for i in range(3)]
            if rng.random() < 0.8:
                weeks += [(plant, "W1", monday, "PC", rng.choice(["40.3", "45.1", "n/a", "0.000"])), (plant, "W2", monday, "PC", "7.7")]
    items.append(("1", "alone", "1", "Z", "PC", MONDAYS[0], "5"))  # a plant without capacity has no backlog
    got = capacity.plant_backlog(spark.createDataFrame(items * 2, ITEM), spark.createDataFrame(weeks * 2, CAPACITY)).collect()

    expected = {}
    for plant in "PQRS":
        backlog = Decimal(0)
        for monday in MONDAYS:
            load = sum(Decimal(i[6]) for i in items if i[3] == plant and i[5] == monday)
            made = sum(Decimal(w[4]) for w in weeks if w[0] == plant and w[2] == monday and w[4] != "n/a")
            backlog = max(Decimal(0), backlog + load - made)
            expected[plant, monday] = float(backlog)
    assert {(r.plant, str(r.week_start)): r.backlog for r in got} == expected
    assert 0.0 in expected.values() and max(expected.values()) > 0


def test_load_without_capacity_and_capacity_without_load_both_appear(spark):
    items = spark.createDataFrame([("1", "A", "1", "P", "PC", "2024-01-03", " 0.1 "), ("1", "A", "2", "P", "PC", "2024-01-07", "0.2"),
                                   ("1", "B", "1", None, "PC", "20240101", "1,5")], ITEM)
    weeks = spark.createDataFrame([("P", "W", "2024-01-01", "PC", "0.3"), ("P", "W", "2024-01-08", "PC", "0.000"), ("P", "W", "x", "PC", "9")], CAPACITY)
    got = {(r.plant, str(r.week_start)): tuple(r)[3:] for r in capacity.plant_capacity_utilization(items, weeks).collect()}
    assert got[None, "None"] == (0.0, None, None, None)
    assert got["P", "2024-01-08"] == (0.0, 0.0, None, False)
    load, made, utilization, overloaded = got["P", "2024-01-01"]
    assert (made, overloaded) == (0.3, False) and abs(load - 0.3) < 1e-12 and abs(utilization - 1) < 1e-12


def test_paths_follow_dates_then_the_named_order_with_an_exact_median(spark):
    header = "MANDT string, AUFNR string, FTRMI string, GSTRI string, GLTRI string"
    afko = spark.createDataFrame([
        ("1", "A", "2024-01-02", "2024-01-02", "2024-01-05"), ("1", "A", "2024-01-02", "2024-01-02", "2024-01-05"),
        ("2", "A", "2024-01-03", "2024-01-02", None), ("1", "B", "2024-01-02", "2024-01-03", "2024-01-12"),
        ("1", "C", "00000000", "2023-02-30", None), ("1", "D", None, None, None),
    ], header)
    aufk = spark.createDataFrame([("1", "A", "2024-01-01"), ("1", "B", "2024-01-01"), ("1", "D", "2024-02-01")], "MANDT string, AUFNR string, ERDAT string")
    got = {r.path: (r.orders, r.share, r.median_days) for r in events.order_paths(afko, aufk).collect()}
    assert got == {
        "created > released > started > finished": (2, 0.5, 7.5), "started > released": (1, 0.25, 1.0), "created": (1, 0.25, 0.0),
    }


def test_drift_tells_empty_from_null_and_finds_nothing_in_equal_deliveries(spark):
    schema = "MANDT string, MATNR string, A string, B string"
    old = spark.createDataFrame([("1", "m", None, "1.5"), ("1", "m", None, "1.5"), ("1", "gone", None, None), ("1", "same", "x", None)], schema)
    new = spark.createDataFrame([("1", "same", "x", None), ("1", "m", "", "1.50"), ("2", "m", None, None)], schema)
    got = {tuple(r) for r in masterdata.material_master_drift(old, new).collect()}
    assert got == {
        ("1", "m", "changed", "A", None, ""), ("1", "m", "changed", "B", "1.5", "1.50"),
        ("1", "gone", "removed", None, None, None), ("2", "m", "added", None, None, None),
    }
    assert masterdata.material_master_drift(old, old.distinct()).isEmpty()


def test_a_small_batch_reads_few_parts_of_a_stored_lookup(spark, tmp_path):
    table = spark.range(5000).select(F.when(F.col("id") > 0, F.col("id").cast("string")).alias("k"), F.col("id").alias("v"))
    folder = store_lookup(table, str(tmp_path / "lookup"), "k")
    files = {r[1]: r[0].removeprefix("file://") for r in spark.read.parquet(folder).select(F.input_file_name(), "__part").distinct().collect()}
    batch = spark.createDataFrame([("17",), ("17",), ("4711",), (None,), ("unknown",)], "k string")
    needed = {r[0] for r in batch.dropna().select(F.expr("pmod(xxhash64(k), 64)")).collect()}
    assert len(files) == 64 and len(needed) <= 3
    for part, path in files.items():
        if part not in needed and part > 0:  # Spark takes the columns from the first file
            Path(path).write_bytes(b"made unreadable for this test")
    assert sorted(r.v for r in lookup(spark, folder, batch, "k").collect()) == [17, 4711]

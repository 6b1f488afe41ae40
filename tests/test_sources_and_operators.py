"""Readers, folder binding, schema operators, multiset comparison and keyed merges."""

from __future__ import annotations

import json
import os
import tempfile

import pytest

from erpweave.operators import conform, merge
from erpweave.schema import PRODUCT_SCHEMA
from erpweave.sources import extracts, files


def scratch() -> str:
    return tempfile.mkdtemp(prefix="erpweave-", dir=os.environ.get("TMPDIR", "/tmp"))


@pytest.mark.parametrize("fmt", ["xml", "", "text"])
def test_unknown_format_is_rejected(spark, fmt):
    with pytest.raises(ValueError):
        files.read_file(spark, "/x", fmt)


def test_bad_arguments_and_missing_path(spark):
    with pytest.raises(ValueError):
        files.read_file(spark, "  ", "csv")
    with pytest.raises(ValueError):
        files.read_file(spark, "/x", "csv", options=[("header", "true")])
    with pytest.raises(FileNotFoundError):
        files.read_file(spark, os.path.join(scratch(), "absent.csv"), "CSV")


def test_csv_binds_by_header_and_keeps_text(spark):
    folder = scratch()
    path = os.path.join(folder, "PRD_MARA.csv")
    with open(path, "w", encoding="utf-8-sig") as fh:
        fh.write('MEINS,MATNR,NAME\nKG,000123,"Doe, ""J"""\nEA, 0042 ,\n')
    df = files.read_text_extract(spark, path, "csv", columns=["MATNR", "MEINS", "NAME", "ABSENT"])
    assert df.columns == ["MATNR", "MEINS", "NAME", "ABSENT"]
    assert [tuple(r) for r in df.collect()] == [("000123", "KG", 'Doe, "J"', None), (" 0042 ", "EA", None, None)]


def test_indented_json_array_is_read_by_many_tasks(spark):
    # made-up records
    records = [{"AUFNR": f"{i:04d}", "ktext": 'a "[\n  {,' if i % 2 else None, "N": i / 4} for i in range(3000)]
    want = sorted((r["AUFNR"], r["ktext"], str(r["N"]), None) for r in records)
    columns = ["AUFNR", "KTEXT", "N", "ABSENT"]
    uneven = "[\n{" + json.dumps(records[0])[1:] + ",\n" + ",".join(json.dumps(r) for r in records[1:]) + "]"
    for text in (json.dumps(records, indent=2), json.dumps(records, indent="\t").replace("\n", "\r\n"), json.dumps(records), uneven):
        path = os.path.join(scratch(), "array.json")
        with open(path, "w", encoding="utf-8", newline="") as fh:
            fh.write(text)
        df = files.read_text_extract(spark, path, "json", columns, {"multiLine": "true"})
        assert df.columns == columns and sorted(map(tuple, df.collect())) == want
    path = os.path.join(scratch(), "array.json")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(json.dumps(records, indent=2))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        df = files.read_text_extract(spark, path, "json", columns, {"multiLine": "true"})
        assert df.rdd.getNumPartitions() > 5 and sorted(map(tuple, df.collect())) == want
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_json_array_whose_indent_misleads_is_read_whole(spark):
    # made-up record: the inner objects begin like the outer ones
    path = os.path.join(scratch(), "array.json")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write('[\n  {"A": "1", "B": [\n  {"A": "x"},\n  {"A": "y"}\n  ]},\n  {"A": "2"}\n]\n')
    assert files.array_records(spark, [path]) is None
    df = files.read_text_extract(spark, path, "json", ["A"], {"multiLine": "true"})
    assert sorted(r.A for r in df.collect()) == ["1", "2"]


def test_extract_folder_binding(spark):
    folder = scratch()
    for name in ("PRD_MARA.csv", "notes.txt"):
        with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
            fh.write("MATNR\n1\n")
    tables = extracts.load_extract_folder(spark, folder, needed=["MARA"])
    assert list(tables) == ["MARA"]
    with pytest.raises(extracts.ExtractFolderError, match="MARC"):
        extracts.load_extract_folder(spark, folder, needed=["MARA", "MARC"])
    with open(os.path.join(folder, "OLD_MARA.csv"), "w", encoding="utf-8") as fh:
        fh.write("MATNR\n2\n")
    with pytest.raises(extracts.ExtractFolderError, match="OLD_MARA.csv.*PRD_MARA.csv"):
        extracts.load_extract_folder(spark, folder)


def test_conform_rename_and_pad(spark):
    df = spark.createDataFrame([("a", " 1.5 ", "x", "-")], "mandt string, VERPR string, EXTRA string, STPRS string")
    schema = "MANDT string, VERPR double, STPRS double, MISSING string"
    from pyspark.sql.types import _parse_datatype_string

    out = conform.conform_schema(df, _parse_datatype_string(schema))
    assert out.columns == ["MANDT", "VERPR", "STPRS"] and tuple(out.first()) == ("a", 1.5, None)
    assert conform.rename_select(df, {"EXTRA": "e", "mandt": "m", "nope": "n"}).columns == ["e", "m"]
    padded = conform.pad_missing_columns(conform.rename_keep(df, {"EXTRA": "plant"}), PRODUCT_SCHEMA)
    assert padded.columns[:4] == ["mandt", "VERPR", "plant", "STPRS"]
    assert dict(padded.dtypes)["no_of_duplicates"] == "int" and len(padded.columns) == 4 + 45 - 1


def test_merge_is_idempotent_and_keyed_with_null_keys(spark):
    target = os.path.join(scratch(), "target")
    run1 = spark.createDataFrame([("S", "M1", "P1", 1.0), ("S", "M2", None, 2.0)], "s string, m string, p string, v double")
    run2 = spark.createDataFrame([("S", "M2", None, 3.0), ("S", "M3", "P3", 4.0)], "s string, m string, p string, v double")
    keys = ["s", "m", "p"]
    merge.merge_into(spark, run1, target, keys)
    merge.merge_into(spark, run1, target, keys)
    assert sorted(tuple(r) for r in merge.read_latest(spark, target, keys).collect()) == sorted(tuple(r) for r in run1.collect())
    merge.merge_into(spark, run2, target, keys)
    got = {(r.m, r.v) for r in merge.read_latest(spark, target, keys).collect()}
    assert got == {("M1", 1.0), ("M2", 3.0), ("M3", 4.0)}
    written = merge.read_log(spark, target).groupBy("__version").count()
    assert {tuple(r) for r in written.collect()} == {(1, 2), (3, 2)}  # the repeated merge wrote no row


def test_keyed_log_resolves_newest_and_ignores_replays_and_uncommitted(spark):
    target = os.path.join(scratch(), "log")
    schema = "k string, v long"
    merge.append_batch(spark, spark.createDataFrame([("a", 1), ("b", 1)], schema), target, 0)
    merge.append_batch(spark, spark.createDataFrame([("a", 2)], schema), target, 1)
    merge.append_batch(spark, spark.createDataFrame([("a", 2)], schema), target, 1)
    spark.createDataFrame([("a", 99)], schema).write.parquet(os.path.join(target, "deltas", "v000000000002-partial"))
    got = {r.k: r.v for r in merge.read_latest(spark, target, ["k"]).collect()}
    assert got == {"a": 2, "b": 1}


def test_compacted_log_reads_the_same(spark):
    target = os.path.join(scratch(), "log")
    schema = "k string, v long"
    merge.append_batch(spark, spark.createDataFrame([("a", 1), ("b", 1)], schema), target, 0)
    merge.append_batch(spark, spark.createDataFrame([("a", 2)], schema), target, 1)
    assert merge.compact_log(spark, target, ["k"]) == 1
    merge.append_batch(spark, spark.createDataFrame([("b", 5), ("c", 1)], schema), target, 2)
    got = {r.k: r.v for r in merge.read_latest(spark, target, ["k"]).collect()}
    assert got == {"a": 2, "b": 5, "c": 1}
    assert merge.read_log(spark, target).count() == 4


def test_rename_keep_chains_and_tag_labels_every_row(spark):
    df = spark.createDataFrame([("x", "y")], "a string, b string")
    renamed = conform.rename_keep(df, {"a": "b_old", "b": "c"})
    assert renamed.columns == ["b_old", "c"]
    tagged = conform.tag_source_system(renamed, "ERP2")
    assert [tuple(r) for r in tagged.collect()] == [("x", "y", "ERP2")]

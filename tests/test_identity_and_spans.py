"""Plant matching, planned finish dates, validation and plan shapes on rows made up for these tests."""

from __future__ import annotations

import datetime as dt
import re

from erpweave import jobs
from erpweave.plans.changes import finish_date_as_of_completion
from erpweave.plans.identity import plant_name_matching
from erpweave.plans.orders import process_order
from erpweave.plans.quality import write_validated
from erpweave.sources.tables import read_table

CHANGE = "OBJECTCLAS string, OBJNR string, CHANGENR string, TABNAME string, TABKEY string, FNAME string, CHNGIND string, VALUE_NEW string, CHANGED_AT timestamp"


def plan_text(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_plants_of_other_clients_match_despite_spelling(spark):
    plants = spark.createDataFrame(
        [
            ("100", "A001", "Werk Zürlingen Nord", "DE", "Zürlingen"),
            ("200", "B001", "PLANT ZURLINGEN  NORD ", "DE", "ZURLINGEN"),
            ("200", "B002", "Werk Zürlingen Hafen", "DE", "Zürlingen"),  # another site in this city
            ("100", "A002", "Werk Zürlingen Nord", "DE", "Zürlingen"),  # matches B001, not its own client
            ("200", "B003", "Werk Zürlingen Nord", "DE", "Gravlin"),  # another city
            ("200", "B004", "Werk Zürlingen Nord", "AT", "Zürlingen"),  # another country
            ("200", "B005", None, "DE", "Zürlingen"),
            ("200", "B006", "Werk Zürlingen Nord", "DE", None),
        ],
        "MANDT string, WERKS string, NAME1 string, LAND1 string, ORT01 string",
    )
    found = plant_name_matching(plants.union(plants)).collect()
    assert sorted((r.client, r.plant, r.other_client, r.other_plant) for r in found) == [
        ("100", "A001", "200", "B001"),
        ("100", "A002", "200", "B001"),
    ]


def test_the_change_in_force_on_the_finish_date_counts(spark):
    at = lambda day, hour=0: dt.datetime(2024, 5, day, hour, tzinfo=dt.timezone.utc)
    change = lambda number, value, when: ("ORDER", "OR1", number, "AFKO", "1", "GLTRP", "U", value, when)
    changes = spark.createDataFrame(
        [change("1", "first", at(3)), change("2", "second", at(5, 8)), change("3", "third", at(5, 20)), change("4", "never", None)],
        CHANGE,
    )
    finished = [("k", "1", str(day), "OR1", at(day)) for day in (2, 3, 4, 5, 9)] + [("k", "1", "x", "OR2", at(9))]
    product = spark.createDataFrame(
        finished, "primary_key_inter string, order_number string, order_item_number string, object_number string, order_finish_timestamp timestamp"
    )
    found = {r.order_item_number: r.planned_finish_at_completion for r in finish_date_as_of_completion(product, changes).collect()}
    assert found == {"2": None, "3": "first", "4": "first", "5": "third", "9": "third", "x": None}


def test_inputs_are_read_once(spark, small_dir):
    assert len(re.findall("Relation ", plan_text(jobs.finish_date_as_of_completion_job(spark, small_dir)))) == 5
    assert plan_text(jobs.project_order_summary_job(spark, small_dir)).count("ArrowEvalPython") == 1


def test_plant_materials_are_exchanged_at_most_twice(spark, small_dir):
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    try:
        spark.conf.set(threshold, "20k")  # the plants and companies still fit
        plan = jobs.local_material_job(spark, small_dir)._jdf.queryExecution().executedPlan()
        on_the_way = []
        node = plan.children().head() if plan.nodeName() != "AdaptiveSparkPlan" else plan.executedPlan()
        while node.children().nonEmpty():  # the plant materials are the left side of every join
            on_the_way.append(node.nodeName())
            node = node.children().head()
        assert "marc.parquet" in node.toString()
        assert on_the_way.count("Exchange") <= 2, on_the_way
    finally:
        spark.conf.set(threshold, before)


def test_validation_writes_quarantine_and_cleaned_tables(spark, tmp_path):
    """Numbers and dates are made up; some are deliberately broken."""
    tables = {
        "mara": spark.createDataFrame([("1", "1.5"), ("2", "n/a"), ("3", None)], "MATNR string, NTGEW string"),
        "mbew": spark.createDataFrame([("1", "x", "1,5", "1")], "MATNR string, VERPR string, STPRS string, PEINH string"),
        "afko": spark.createDataFrame([("7", "2024-02-30", "2024-02-29", None)], "AUFNR string, GSTRP string, GLTRP string, GSTRI string"),
        "afpo": spark.createDataFrame([("7", "00000000")], "AUFNR string, LTRMI string"),
        "aufk": spark.createDataFrame([("7", "2024-01-01", "20240101")], "AUFNR string, ERDAT string, ZZGLTRP_ORIG string"),
    }
    counts = {(r.table_name, r.column_name): (r.checked, r.failed) for r in write_validated(tables, str(tmp_path / "out")).collect()}
    assert counts["mara", "NTGEW"] == (2, 1) and counts["afko", "GSTRI"] == (0, 0) and len(counts) == 10
    failing = {(r.table_name, r.column_name, r.raw_value) for r in spark.read.parquet(str(tmp_path / "out/quarantine")).collect()}
    assert failing == {
        ("mara", "NTGEW", "n/a"), ("mbew", "VERPR", "x"), ("mbew", "STPRS", "1,5"),
        ("afko", "GSTRP", "2024-02-30"), ("afpo", "LTRMI", "00000000"), ("aufk", "ZZGLTRP_ORIG", "20240101"),
    }
    cleaned = spark.read.parquet(str(tmp_path / "out/validated/mara")).orderBy("MATNR").collect()
    assert [tuple(r) for r in cleaned] == [("1", "1.5"), ("2", None), ("3", None)]


def test_orders_take_the_global_number_from_the_field_of_their_system(spark, small_dir):
    tables = [read_table(spark, small_dir, name) for name in ("afko", "afpo", "aufk", "mara")]
    alternative = process_order(*tables, global_number_column="ZZA_TEXT4").where("global_material_number is not null")
    known = tables[3].select("ZZA_TEXT4").distinct()
    assert alternative.count() > 0
    assert alternative.join(known, alternative["global_material_number"] == known["ZZA_TEXT4"], "left_anti").count() == 0

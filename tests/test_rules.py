"""Hand-written edge cases of the business rules, on small rows built here."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from erpweave.plans import material, orders, staging
from erpweave.schema import PRODUCT_COLUMNS

AFKO = "AUFNR string, MANDT string, GSTRP string, GLTRP string, GSTRI string, SOURCE_SYSTEM_ERP string"
AFPO = "AUFNR string, POSNR string, MANDT string, DWERK string, MATNR string, KDAUF string, LTRMI string"
AUFK = "AUFNR string, MANDT string, OBJNR string, ERDAT string, ERNAM string, AUART string, ZZGLTRP_ORIG string, ZZPRO_TEXT string"
MARA = "MANDT string, MATNR string, BISMT string, LVORM string, MEINS string, MTART string, NTGEW string, ZZMDGM string, ZZA_TEXT4 string"
MARC = "MANDT string, MATNR string, WERKS string, SOURCE_SYSTEM_ERP string, LVORM string, PLIFZ string, DZEIT string, DISLS string"
MBEW = "MANDT string, MATNR string, BWKEY string, BWTAR string, LVORM string, VPRSV string, VERPR string, STPRS string, PEINH string, BKLAS string, LAEPR string"
T001W = "MANDT string, WERKS string, NAME1 string, BWKEY string"
T001K = "MANDT string, BWKEY string, BUKRS string"
T001 = "MANDT string, BUKRS string, WAERS string"


def order_product(spark, afko, afpo, aufk, mara, as_of="2024-12-15"):
    return orders.process_order(
        spark.createDataFrame(afko, AFKO), spark.createDataFrame(afpo, AFPO),
        spark.createDataFrame(aufk, AUFK), spark.createDataFrame(mara, MARA), "ERP1", as_of,
    )


def test_on_time_flag_deviation_and_bucket(spark):
    finish = dt.date(2024, 3, 10)
    deviations = [-1, 0, 1, 5, 6, 10, 11, None]
    afko = [(f"O{i}", "100", "2024-03-01", "2024-03-20", "2024-03-02", "S1") for i in range(len(deviations))]
    afpo = [
        (f"O{i}", "0001", "100", "P1", "M1", None, None if d is None else (finish - dt.timedelta(days=d)).isoformat())
        for i, d in enumerate(deviations)
    ]
    aufk = [(f"O{i}", "100", f"OR{i}", "2024-02-01", "U", "PP01", finish.isoformat(), None) for i in range(len(deviations))]
    rows = order_product(spark, afko, afpo, aufk, []).orderBy("order_number").collect()
    got = {r.order_number: (r.on_time_flag, r.actual_on_time_deviation, r.late_delivery_bucket) for r in rows}
    expected_flags = ["0", "1", "1", "1", "1", "1", "1", None]
    expected_buckets = ["On-Time", "On-Time", "Slightly Late", "Slightly Late", "Moderately Late",
                        "Moderately Late", "Severely Late", "Severely Late"]
    for i, d in enumerate(deviations):
        flag, dev, bucket = got[f"O{i}"]
        assert flag == expected_flags[i]
        assert bucket == expected_buckets[i]
        assert dev == (None if d is None else float(d))


def test_header_without_items_and_start_month_rules(spark):
    afko = [
        ("O1", "100", None, "2024-01-20", None, "S1"),
        ("O2", "100", "2023-02-30", "2024-01-20", None, "S1"),
        ("O3", "100", "00000000", None, None, "S1"),
        ("O4", "100", "2024-05-17", None, "2024-05-18", "S1"),
    ]
    rows = {r.order_number: r for r in order_product(spark, afko, [], [], []).collect()}
    assert len(rows) == 4
    assert rows["O1"].primary_key_intra == "O1" and rows["O1"].primary_key_inter == "S1_O1"
    assert rows["O1"].mto_vs_mts_flag == "MTS"
    assert rows["O1"].start_date == dt.date(2024, 12, 1)
    assert rows["O2"].start_date is None and rows["O3"].start_date is None
    assert rows["O4"].start_date == dt.date(2024, 5, 1)
    assert rows["O4"].order_start_timestamp == dt.datetime(2024, 5, 18)
    assert rows["O1"].start_date_source == "2024-01-20"


def test_master_without_original_finish_still_runs(spark):
    afko = spark.createDataFrame([("O1", "100", "2024-01-02", "2024-01-20", None, "S1")], AFKO)
    afpo = spark.createDataFrame([("O1", "0001", "100", "P1", "M1", "K9", "2024-01-25")], AFPO)
    aufk = spark.createDataFrame([("O1", "100", "OR1", "2024-01-01", "U", "PP01", None, None)], AUFK).drop("ZZGLTRP_ORIG")
    mara = spark.createDataFrame([("100", "M1", None, None, "EA", "FERT", "n/a", "G1", None)], MARA)
    r = orders.process_order(afko, afpo, aufk, mara, "ERP1", "2024-12-15").first()
    assert r.on_time_flag is None and r.start_date_source == "2024-01-20"
    assert r.mto_vs_mts_flag == "MTO" and r.net_weight is None and r.material_type == "FERT"


def test_material_validity_filters(spark):
    mara = spark.createDataFrame(
        [
            ("100", "M1", None, None, "EA", "FERT", "1.5", "G1", None),
            ("100", "M2", "archive", "", "EA", "FERT", "1.5", "G1", None),
            ("100", "M3", "ARCHIVE", None, "EA", "FERT", "1.5", "G1", None),
            ("100", "M4", None, " ", "EA", "FERT", "1.5", "G1", None),
            ("100", "M5", "RENUMBERED ", "X", "EA", "FERT", "1.5", "G1", None),
        ],
        MARA,
    )
    kept = {r.MATNR for r in staging.stage_material_master(mara).collect()}
    assert kept == {"M1", "M2"}
    marc = spark.createDataFrame(
        [("100", "M1", "P1", "S", None, "1", "0", "A"), ("100", "M1", "P2", "S", "", "1", "0", "A"),
         ("100", "M1", "P3", "S", " ", "1", "0", "A"), ("100", "M1", "P4", "S", "X", "1", "0", "A")],
        MARC,
    )
    assert {r.WERKS for r in staging.stage_plant_material(marc).collect()} == {"P1"}


def valuation(spark, rows):
    return staging.stage_material_valuation(spark.createDataFrame(rows, MBEW))


def test_valuation_survivor_rules(spark):
    rows = [
        # two clients value one material and area: the later price change wins
        ("100", "M1", "V1", None, None, "S", "1", "10", "1", "3000", "2023-01-01"),
        ("200", "M1", "V1", None, None, "S", "2", "20", "1", "3000", "2023-06-30"),
        # compared as text, '9' is greater than '10'
        ("100", "M2", "V1", None, None, "S", "1", "10", "1", "3000", "10"),
        ("100", "M2", "V1", None, None, "S", "1", "11", "1", "3000", "9"),
        # all null: the least row by price wins, nulls last
        ("100", "M3", "V1", None, None, "S", "5", "-", "1", "3000", None),
        ("100", "M3", "V1", None, None, "S", "5", "7.5", "1", "3000", None),
        # deleted ('' counts) and split valuations are dropped
        ("100", "M4", "V1", None, "", "S", "1", "1", "1", "3000", "2024-01-01"),
        ("100", "M4", "V1", "DOMESTIC", None, "S", "1", "1", "1", "3000", "2024-01-01"),
    ]
    got = {(r.MATNR): r for r in valuation(spark, rows).collect()}
    assert set(got) == {"M1", "M2", "M3"}
    assert got["M1"].MANDT == "200"
    assert got["M2"].STPRS == 11.0
    assert got["M3"].STPRS == 7.5


def material_product(spark, marc, mara, mbew=(), t001w=(), t001k=(), t001=()):
    return material.local_material(
        spark.createDataFrame(list(marc), MARC), spark.createDataFrame(list(mara), MARA),
        spark.createDataFrame(list(mbew), MBEW), spark.createDataFrame(list(t001w), T001W),
        spark.createDataFrame(list(t001k), T001K), spark.createDataFrame(list(t001), T001),
    )


def test_material_under_two_clients_is_one_row_counting_two(spark):
    marc = [("100", "M1", "P1", "S1", None, "5", "0", "A")]
    mara = [("100", "M1", None, None, "EA", "FERT", "1", "G1", None), ("200", "M1", None, None, "KG", "FERT", "1", "G1", None)]
    t001w = [("100", "P1", "Plant One ", "V1"), ("200", "P1", "Plant Two", "V2")]
    rows = material_product(spark, marc, mara, t001w=t001w).collect()
    assert len(rows) == 1
    r = rows[0]
    assert r.no_of_duplicates == 2 and r.client == "100" and r.name_of_plant == "Plant One "
    assert r.mtl_plant_emd == "P1-Plant One " and r.primary_key_inter == "S1-M1-P1" and r.global_mtl_id == "M1"


def test_plant_row_with_unknown_material_keeps_nulls(spark):
    rows = material_product(spark, [("100", "MX", "P1", "S1", None, "5", "0", "A")], []).collect()
    assert len(rows) == 1
    r = rows[0]
    assert r.client is None and r.name_of_plant is None and r.standard_price is None
    assert r.company_code is None and r.currency_key is None and r.no_of_duplicates == 1


def test_full_lookup_chain_and_schema(spark):
    marc = [("100", "M1", "P1", "S1", None, " 5", "0", "A")]
    mara = [("100", "M1", None, None, "EA", "FERT", "1", "G1", None)]
    mbew = [("100", "M1", "V1", None, None, "S", "1.25", " 10.5 ", "100", "3000", "2024-01-01")]
    t001w = [("100", "P1", "Plant", "V1")]
    t001k = [("100", "V1", "C1"), ("100", "V1", "C1")]
    t001 = [("100", "C1", "EUR")]
    df = material_product(spark, marc, mara, mbew, t001w, t001k, t001)
    assert df.columns == PRODUCT_COLUMNS
    r = df.first()
    assert (r.company_code, r.currency_key, r.standard_price, r.unit_price) == ("C1", "EUR", 10.5, 100.0)
    assert r.planned_delivery_time == " 5" and r.no_of_duplicates == 1


def test_change_documents_multiply_order_rows(spark):
    afko = spark.createDataFrame([("O1", "100", "2024-01-02", "2024-01-20", None, "S1")], AFKO)
    afpo = spark.createDataFrame([("O1", "0001", "100", "P1", "M1", None, None)], AFPO)
    aufk = spark.createDataFrame([("O1", "100", "OR1", "2024-01-01", "U", "PP01", None, None)], AUFK)
    mara = spark.createDataFrame([], MARA)
    cdpos = spark.createDataFrame(
        [("ORDER", "OR1", "1", "AFKO", "K", "GLTRP", "U", "a", "b", "U1", dt.datetime(2024, 1, 5)),
         ("ORDER", "OR1", "2", "AFKO", "K", "GLTRP", "U", "c", "a", "U1", dt.datetime(2024, 1, 6))],
        "OBJECTCLAS string, OBJNR string, CHANGENR string, TABNAME string, TABKEY string, FNAME string, "
        "CHNGIND string, VALUE_NEW string, VALUE_OLD string, USERNAME string, CHANGED_AT timestamp",
    )
    rows = orders.process_order_changes(afko, afpo, aufk, mara, cdpos, "ERP1", "2024-12-15").collect()
    assert sorted(r.change_number for r in rows) == ["1", "2"]


@pytest.mark.parametrize("by_days_late", [False, True])
def test_bucket_option(spark, by_days_late):
    from erpweave.functions.rules import late_delivery_bucket

    df = spark.createDataFrame([(7.0,), (-7.0,), (None,)], "d double")
    got = [r.b for r in df.select(late_delivery_bucket(F.col("d"), by_days_late).alias("b")).collect()]
    assert got == (["On-Time", "Moderately Late", None] if by_days_late else ["Moderately Late", "On-Time", "Severely Late"])


def test_key_collisions_from_skipped_nulls_and_unescaped_separators(spark):
    from erpweave.plans.delivery import key_collision_check

    afko = [("O1_2", "100", None, None, None, "S1"), ("O1", "100", None, None, None, "S1"), ("O3", "100", None, None, None, "S1")]
    afpo = [
        ("O1_2", "0001", "100", None, "M1", None, None),  # key O1_2_0001
        ("O1", "2_0001", "100", None, "M1", None, None),  # key O1_2_0001 as well
        ("O3", "0001", "100", "P1", "M1", None, None),
        ("O3", "0001", "100", "P1", "M1", None, None),  # an exact repeat is not a collision
    ]
    product = order_product(spark, afko, afpo, [], [])
    got = {r.primary_key_intra: (r.combinations, r.rows) for r in key_collision_check(product).collect()}
    assert got == {"O1_2_0001": (2, 2)}


def test_order_joins_ignore_clients_and_repeats_multiply(spark):
    afko = [("O1", "100", "2024-01-02", "2024-01-20", None, "S1"), ("O1", "200", "2024-01-02", "2024-01-20", None, "S1")]
    afpo = [("O1", "0001", "100", "P1", "M1", None, "2024-01-19"), ("O1", "0002", "200", "P1", "M1", None, None)]
    aufk = [("O1", "100", "OR1", "2024-01-01", "U", "PP01", "2024-01-20", None)]
    mara = [("100", "M1", None, None, "EA", "FERT", "2", "G1", None), ("200", "M1", None, "X", "EA", "FERT", "2", "G1", None)]
    rows = order_product(spark, afko, afpo, aufk, mara).collect()
    # two header rows (one per client) times two items; the deleted material row never joins
    assert len(rows) == 4
    assert sorted((r.client, r.order_item_number) for r in rows) == [("100", "0001"), ("100", "0002"), ("200", "0001"), ("200", "0002")]
    assert all(r.material_type == "FERT" for r in rows)
    assert {r.on_time_flag for r in rows if r.order_item_number == "0001"} == {"1"}

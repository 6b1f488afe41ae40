"""Jobs whose results have no single SQL statement: checked against brute-force versions,
tolerances and invariants on the sample tables."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from erpweave import jobs
from erpweave.plans.orders import process_order
from erpweave.sources.tables import read_table, read_tables


def test_identity_clusters_match_union_find(spark, small_dir):
    rows = read_table(spark, small_dir, "mara").select("MATNR", "ZZMDGM", "ZZA_TEXT4").collect()
    parent: dict[str, str] = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    first_of: dict[str, str] = {}
    for r in rows:
        parent.setdefault(r.MATNR, r.MATNR)
    for r in rows:
        for tag, v in (("g", r.ZZMDGM), ("a", r.ZZA_TEXT4)):
            if v is not None:
                key = f"{tag}:{v}"
                if key in first_of:
                    union(first_of[key], r.MATNR)
                else:
                    first_of[key] = r.MATNR
    members = defaultdict(list)
    for m in parent:
        members[find(m)].append(m)
    want = {m: (min(ms), len(ms)) for ms in members.values() for m in ms}
    got = {r.material: (r.cluster_id, r.cluster_size) for r in jobs.material_identity_clusters_job(spark, small_dir).collect()}
    assert got == want


def test_approximate_distinct_counts_within_tolerance(spark, medium_dir):
    approx = jobs.column_profile_approx_job(spark, medium_dir)
    exact = jobs.column_profile_job(spark, medium_dir)
    joined = approx.join(exact, ["table_name", "column_name"]).collect()
    assert joined
    for r in joined:
        tol = 2 if r.distinct_values < 40 else 0.05 * r.distinct_values
        assert abs(r.approx_distinct - r.distinct_values) <= tol, r
    marc = read_table(spark, medium_dir, "marc")
    exact_pp = {r.WERKS: r.n for r in marc.groupBy("WERKS").agg(F.count_distinct("MATNR").alias("n")).collect()}
    for r in jobs.materials_per_plant_approx_job(spark, medium_dir).collect():
        n = exact_pp[r.plant]
        assert abs(r.approx_materials - n) <= (2 if n < 40 else 0.05 * n)


def test_deviation_quantiles_are_values_within_rank_tolerance(spark, small_dir):
    product = jobs.process_order_job(spark, small_dir)
    values = defaultdict(list)
    for r in product.where(F.col("plant").isNotNull() & F.col("actual_on_time_deviation").isNotNull()).collect():
        values[r.plant].append(r.actual_on_time_deviation)
    for r in jobs.deviation_quantiles_approx_job(spark, small_dir).collect():
        vs = sorted(values[r.plant])
        n = len(vs)
        assert r.values == n
        for q, got in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            tol = max(1, 0.01 * n)
            ranks = [i + 1 for i, v in enumerate(vs) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= tol


def test_stratified_sample_is_reproducible_and_bounded(spark, small_dir):
    product = jobs.process_order_job(spark, small_dir).where(F.col("order_item_number").isNotNull())
    a = jobs.stratified_order_sample_job(spark, small_dir)
    b = jobs.stratified_order_sample_job(spark, small_dir)
    assert sorted(map(tuple, a.collect()), key=repr) == sorted(map(tuple, b.collect()), key=repr)
    per_plant = {r.plant: r.n for r in product.groupBy("plant").agg(F.count(F.lit(1)).alias("n")).collect()}
    got = {r.plant: r.n for r in a.groupBy("plant").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert got == {p: min(50, n) for p, n in per_plant.items()}
    assert a.exceptAll(product).count() == 0


def test_local_material_invariants(spark, small_dir):
    lm = jobs.local_material_job(spark, small_dir)
    key = ["source_system_erp", "material_number", "plant"]
    assert lm.groupBy(*key).count().where("count > 1").count() == 0
    assert lm.agg(F.sum("no_of_duplicates")).first()[0] == jobs.join_local_material_job(spark, small_dir).count()
    po = jobs.process_order_job(spark, small_dir)
    assert [(f.name, f.dataType) for f in lm.schema] == [(f.name, f.dataType) for f in po.schema]
    assert lm.repartition(3).exceptAll(lm).count() == 0


def test_merged_targets_equal_their_runs(spark, small_dir):
    lm = jobs.local_material_job(spark, small_dir)
    merged = jobs.local_material_merge_job(spark, small_dir)
    assert merged.exceptAll(lm).count() == 0 and lm.exceptAll(merged).count() == 0
    po = jobs.process_order_merge_job(spark, small_dir)
    key = ["source_system_erp", "order_number", "order_item_number", "plant"]
    assert po.groupBy(*key).count().where("count > 1").count() == 0
    assert po.count() == jobs.process_order_job(spark, small_dir).select(*key).distinct().count()


def test_product_compare_counts_the_copies_of_repeated_items(spark, odd_dir):
    t = read_tables(spark, odd_dir, ("afko", "afpo", "aufk", "mara"))
    product = lambda items: Counter(
        tuple(r) for r in process_order(t["afko"], items, t["aufk"], t["mara"], jobs.SYSTEM_LABEL, jobs.REPORTING_DATE).collect()
    )
    surplus = product(t["afpo"]) - product(t["afpo"].distinct())
    diff = jobs.product_compare_job(spark, odd_dir).collect()
    assert surplus and {tuple(r)[:-2]: r.surplus for r in diff} == surplus
    assert {r.side for r in diff} == {"left"} and len(diff) == len(surplus)


def test_column_profile_equals_counting_every_value(spark, odd_dir):
    got = {(r.table_name, r.column_name): tuple(r)[2:] for r in jobs.column_profile_job(spark, odd_dir).collect()}
    want = {}
    for table in {name for name, _ in got}:
        df = read_table(spark, odd_dir, table)
        rows = df.collect()
        for field in df.schema.fields:
            values = [r[field.name] for r in rows if r[field.name] is not None]
            longest = max(map(len, values), default=None) if field.dataType.typeName() == "string" else None
            want[table, field.name] = (len(rows), len(values), len(set(values)), longest)
    assert len({name for name, _ in got}) == 10 and got == want


def test_models_reach_their_quality_bars(spark, medium_dir):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    scored = jobs.late_delivery_classifier_job(spark, medium_dir).withColumn("label", F.col("on_time").cast("double"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_on_time", labelCol="label").evaluate(scored)
    assert auc >= 0.60
    reg = jobs.finish_deviation_regression_job(spark, medium_dir)
    examples = jobs._item_examples(spark, medium_dir)
    mean = examples.where("is_train and deviation is not null").agg(F.avg("deviation")).first()[0]
    m = reg.agg(
        F.avg(F.abs(F.col("deviation") - F.col("predicted_deviation"))).alias("mae"),
        F.avg(F.abs(F.col("deviation") - F.lit(mean))).alias("base"),
    ).first()
    assert m.mae <= 0.85 * m.base


def test_quarantine_holds_exactly_the_failed_values(spark, odd_dir):
    from erpweave.plans import quality

    tables = read_tables(spark, odd_dir, ("mara", "mbew", "afko", "afpo", "aufk"))
    failed = jobs.extract_validation_job(spark, odd_dir).agg(F.sum("failed")).first()[0]
    assert quality.quarantine(tables).count() == failed
    cleaned = {name: quality.validated(df, name) for name, df in tables.items()}
    assert quality.extract_validation(cleaned).agg(F.sum("failed")).first()[0] == 0
    assert cleaned["afpo"].count() == tables["afpo"].count()

"""Plan checks: the products run in the JVM without Python evaluation or Cartesian products,
and the scans read only the columns the products use."""

from __future__ import annotations

import pytest

from erpweave import jobs
from erpweave.operators import merge


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["local_material", "process_order", "union_systems", "join_local_material"])
def test_products_stay_in_the_jvm(spark, small_dir, name):
    text = plan_text(getattr(jobs, f"{name}_job")(spark, small_dir))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text, bad


def test_scans_are_pruned_and_filters_pushed(spark, small_dir):
    text = plan_text(jobs.process_order_job(spark, small_dir))
    assert "ERSDA" not in text and "BRGEW" not in text
    lm = plan_text(jobs.local_material_job(spark, small_dir))
    assert "PushedFilters: [IsNull(LVORM)" in lm
    assert "LBKUM" not in lm and "MMSTA" not in lm


def test_survivor_steps_reduce_before_the_exchange(spark, small_dir):
    lm = plan_text(jobs.local_material_job(spark, small_dir))
    assert "partial_min" in lm and "partial_count" in lm
    valuation = plan_text(jobs.stage_material_valuation_job(spark, small_dir))
    assert "WindowGroupLimit" in valuation
    sample = plan_text(jobs.stratified_order_sample_job(spark, small_dir))
    assert "WindowGroupLimit" in sample


def test_existence_checks_are_semi_or_anti_joins(spark, small_dir):
    for name in ("orphan_order_items", "orders_without_items", "plant_materials_without_valuation"):
        text = plan_text(getattr(jobs, f"{name}_job")(spark, small_dir))
        assert "LeftAnti" in text, name


def test_merges_join_on_the_keys_and_compare_every_column(spark):
    schema = "k string, text string, amount double"
    current = spark.createDataFrame([("a", "x", 1.0), (None, "x", None), ("b", None, 2.0), ("c", "x", 3.0)], schema)
    incoming = spark.createDataFrame([("a", "x", 1.0), (None, "x", None), ("b", "", 2.0), ("c", "x", None), ("d", None, None)], schema)
    changed = merge.changed_rows(incoming, current, ["k"])
    assert {tuple(r) for r in changed.collect()} == {("b", "", 2.0), ("c", "x", None), ("d", None, None)}
    join = next(line for line in changed._jdf.queryExecution().sparkPlan().toString().splitlines() if "LeftAnti" in line)
    join_keys = join.split("LeftAnti")[0]
    assert "k#" in join_keys and "text#" not in join_keys and "amount#" not in join_keys

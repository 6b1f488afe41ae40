"""Jobs that write and read files give back exactly the rows they started from."""

from __future__ import annotations

from erpweave import jobs
from erpweave.sources.tables import read_table


def test_columnar_copy_keeps_every_row_per_system(spark, odd_dir):
    got = {(r.table_name, r.source_system_erp): r.rows for r in jobs.extract_to_columnar_job(spark, odd_dir).collect()}
    want = {}
    for name in ("marc", "afko"):
        for r in read_table(spark, odd_dir, name).groupBy("SOURCE_SYSTEM_ERP").count().collect():
            want[(name, r.SOURCE_SYSTEM_ERP)] = r["count"]
    assert got == want

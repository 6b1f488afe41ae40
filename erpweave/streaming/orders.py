"""Streaming harmonization of arriving order items into the process-order product.

Order items arrive as a file stream; order headers, order master and materials are static
lookups. Each arriving item meets its header (items without a header produce nothing, header
rows without items are the batch product's business), then the order master and the valid
material. The static tables are stored by key once, before the stream starts; each micro-batch reads
only the parts that hold its own orders and materials, and commits its rows to an append-only log, of
which a replayed micro-batch is read once.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from erpweave.operators import merge
from erpweave.operators.conform import harmonize
from erpweave.plans import orders, staging
from erpweave.schema import ORDER_RENAMES, PRODUCT_SCHEMA
from erpweave.streaming.changes import _finish, _run, read_stream
from erpweave.streaming.lookups import lookup, store_lookup


def enrich_items(
    items: DataFrame, afko: DataFrame, aufk: DataFrame, mara: DataFrame,
    system_name: str, as_of: dt.date | str | None,
) -> DataFrame:
    """Product rows for order items (a stream or a table) joined to their static lookups."""
    headers = staging.stage_order_headers(afko, as_of)
    staged_items = staging.stage_order_items(items).join(staging.stage_order_material(mara), on="MATNR", how="left")
    joined = staged_items.join(headers, on="AUFNR", how="inner").join(
        staging.stage_order_master(aufk), on="AUFNR", how="left"
    )
    return harmonize(orders.enrich_process_order(joined), PRODUCT_SCHEMA, ORDER_RENAMES, {"system_name": system_name})


# Lookup tables of an order item and the column they are found by.
LOOKUP_KEYS = {"afko": "AUFNR", "aufk": "AUFNR", "mara": "MATNR"}


def store_order_lookups(tables: Mapping[str, DataFrame], folder: str) -> str:
    """Store order headers, order master and materials by key under ``folder`` for the stream."""
    for name, key in LOOKUP_KEYS.items():
        store_lookup(tables[name], os.path.join(folder, name), key)
    return folder


def order_items_stream_enrich(
    spark: SparkSession, source: str, schema: StructType, lookups: str,
    output: str, checkpoint: str, system_name: str = orders.DEFAULT_SYSTEM, as_of: dt.date | str | None = None,
    available_now: bool = True, max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Commit the product rows of every arriving item to the append-only log at ``output``
    (read it with ``enriched_items``). ``lookups`` is a folder written by ``store_order_lookups``."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            found = {n: lookup(spark, os.path.join(lookups, n), batch, key) for n, key in LOOKUP_KEYS.items()}
            merge.append_batch(spark, enrich_items(batch, **found, system_name=system_name, as_of=as_of), output, batch_id)
        finally:
            batch.unpersist()

    items = read_stream(spark, source, schema, max_files_per_trigger)
    writer = items.writeStream.foreachBatch(handle)
    return _finish(_run(writer, checkpoint, available_now), available_now)


def enriched_items(spark: SparkSession, output: str) -> DataFrame:
    """The product rows committed so far by ``order_items_stream_enrich``."""
    log = merge.read_log(spark, output)
    if log is None:
        return spark.createDataFrame([], PRODUCT_SCHEMA)
    return log.select(*PRODUCT_SCHEMA.fieldNames())

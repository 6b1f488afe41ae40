"""Schema operators: conform a table to a declared schema, rename, pad and harmonize.

Each operator emits a single ``select`` so Catalyst sees one projection, and casts from text go
through the strict parsers, so a malformed value becomes null rather than failing the job.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructType,
    TimestampType,
)

from erpweave.functions.parsing import is_decimal, parse_decimal, parse_iso_date

_NUMERIC = (DoubleType, FloatType, DecimalType, IntegerType, LongType, ShortType)


def _lookup(df: DataFrame) -> dict[str, str]:
    """Column names by lower-case name, resolving as Spark does (case-insensitive)."""
    return {f.name.lower(): f.name for f in df.schema.fields}


def cast_value(c: Column, source: DataType, target: DataType) -> Column:
    """Cast ``c`` from ``source`` to ``target``; text is parsed strictly, failures become null."""
    if source == target:
        return c
    if isinstance(source, StringType):
        if isinstance(target, _NUMERIC):
            parsed = parse_decimal(c).try_cast(target)
            if isinstance(target, (DoubleType, FloatType)):
                return parsed
            # straight from text, as a double holds only 15 digits; '1.5' for a whole number is cut as before
            return F.when(is_decimal(c), F.coalesce(F.trim(c).try_cast(target), parsed))
        if isinstance(target, DateType):
            return parse_iso_date(c)
        if isinstance(target, TimestampType):
            return F.try_to_timestamp(c)
    return c.try_cast(target)


def conform_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Keep the schema's columns present in ``df`` (names matched ignoring case), in schema
    order, cast to the schema's types. Extra columns are dropped; absent ones are skipped."""
    names = _lookup(df)
    types = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for field in schema.fields:
        src = names.get(field.name.lower())
        if src is not None:
            cols.append(cast_value(F.col(f"`{src}`"), types[src], field.dataType).alias(field.name))
    return df.select(*cols)


def rename_select(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns by ``mapping`` and keep only the mapped columns, in mapping order.
    Mapped names that ``df`` lacks are skipped."""
    names = _lookup(df)
    return df.select(
        *[F.col(f"`{names[old.lower()]}`").alias(new) for old, new in mapping.items() if old.lower() in names]
    )


def rename_keep(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns by ``mapping`` and keep every column in place; absent names are ignored.
    Renames apply in mapping order, so ``a -> b`` then ``b -> c`` chains."""
    return df.withColumnsRenamed(dict(mapping))


def pad_missing_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Append each schema column that ``df`` lacks (compared ignoring case) as a typed null,
    in schema order; existing columns are left untouched."""
    names = _lookup(df)
    missing = [f for f in schema.fields if f.name.lower() not in names]
    return df.select("*", *[F.lit(None).cast(f.dataType).alias(f.name) for f in missing])


def tag_source_system(df: DataFrame, system_name: str, column: str = "system_name") -> DataFrame:
    """Label every row with the source system it came from."""
    return df.withColumn(column, F.lit(system_name))


def harmonize(
    df: DataFrame,
    schema: StructType,
    renames: Mapping[str, str] | None = None,
    constants: Mapping[str, object] | None = None,
    derived: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Map a joined product onto ``schema`` in one projection.

    Columns are first renamed by ``renames``; ``constants`` fill columns with literal values
    (such as the system label) and ``derived`` with expressions over the input columns. Every
    other schema column is taken from the renamed input and cast to its type, or filled with a
    typed null when absent, in schema order.
    """
    renames = dict(renames or {})
    constants = dict(constants or {})
    derived = dict(derived or {})
    by_target: dict[str, str] = {}
    for f in df.schema.fields:
        target = renames.get(f.name, f.name)
        by_target.setdefault(target.lower(), f.name)
    types = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for field in schema.fields:
        if field.name in constants:
            cols.append(F.lit(constants[field.name]).cast(field.dataType).alias(field.name))
            continue
        if field.name in derived:
            cols.append(derived[field.name].cast(field.dataType).alias(field.name))
            continue
        src = by_target.get(field.name.lower())
        if src is None:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        else:
            cols.append(cast_value(F.col(f"`{src}`"), types[src], field.dataType).alias(field.name))
    return df.select(*cols)

"""Strict, null-safe parsing of the text that ERP extracts deliver.

Every function maps a text ``Column`` to a typed ``Column`` built only from Spark's built-in
expressions, so it stays inside whole-stage code generation. A value that does not follow the
expected layout becomes null instead of raising, whatever the session's ANSI setting.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# A decimal number: optional sign, digits with at most one '.', surrounding spaces allowed.
DECIMAL_PATTERN = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$"
# A date written yyyy-MM-dd (calendar validity is checked by the parser).
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
# A date written yyyyMMdd.
COMPACT_DATE_PATTERN = r"^[0-9]{8}$"
# The ERP's "no date" value.
INITIAL_DATE = "00000000"

SECONDS_PER_DAY = 86400


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_decimal(c: Column | str) -> Column:
    """Text to double when it is a plain decimal number, else null ('n/a', '-', '1,5', '')."""
    c = _col(c)
    return F.when(c.rlike(DECIMAL_PATTERN), F.trim(c).try_cast("double"))


def parse_exact_decimal(c: Column | str) -> Column:
    """Like ``parse_decimal``, but exact to six decimal places, for sums that must cancel out."""
    c = _col(c)
    return F.when(c.rlike(DECIMAL_PATTERN), F.trim(c).try_cast("decimal(28,6)"))


def is_decimal(c: Column | str) -> Column:
    return _col(c).rlike(DECIMAL_PATTERN)


def parse_iso_date(c: Column | str) -> Column:
    """Text to date when it is a valid calendar date written yyyy-MM-dd, else null."""
    c = _col(c)
    return F.when(c.rlike(ISO_DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))


def is_iso_date(c: Column | str) -> Column:
    return parse_iso_date(c).isNotNull()


def parse_compact_date(c: Column | str) -> Column:
    """Text to date when it is eight digits forming a valid yyyyMMdd date, else null."""
    c = _col(c)
    return F.when(c.rlike(COMPACT_DATE_PATTERN), F.try_to_date(c, "yyyyMMdd"))


def week_monday(d: Column) -> Column:
    """The Monday of the week that holds date ``d``."""
    return F.date_trunc("week", d).cast("date")


def utc_midnight(d: Column | str) -> Column:
    """Timestamp of midnight UTC on date ``d``, independent of the session time zone."""
    return F.timestamp_seconds(F.unix_date(_col(d)).cast("long") * SECONDS_PER_DAY)


def utc_date(ts: Column | str) -> Column:
    """Calendar date in UTC of timestamp ``ts``, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / SECONDS_PER_DAY).cast("int"))


def utc_month(ts: Column | str) -> Column:
    """First day of the UTC month of timestamp ``ts``."""
    return F.trunc(utc_date(ts), "month")


@F.pandas_udf(StringType())
def _nfc(s: pd.Series) -> pd.Series:
    return s.map(lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) else v)


def normalize_text(c: Column | str) -> Column:
    """Unicode NFC, outer white space removed, inner runs made one space, lower case; '' is null.

    Spark has no Unicode normalization built in, so only the NFC step runs as an Arrow-batched
    pandas function; the rest stays in the JVM.
    """
    s = F.regexp_replace(_nfc(_col(c)), r"(?U)\s+", " ")
    s = F.lower(F.regexp_replace(s, r"^ | $", ""))
    return F.when(s != "", s)

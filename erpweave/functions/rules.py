"""Business rules of the two data products, as functions from ``Column`` to ``Column``.

Record filters decide which raw rows are valid; derivations compute the keys, labels and
on-time-delivery measures of the shared schema. All are built-in Spark expressions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from erpweave.functions.parsing import parse_iso_date, utc_midnight

# Old material numbers that mark a material as retired (exact text; case and spaces count).
RETIRED_OLD_NUMBERS = ("ARCHIVE", "DUPLICATE", "RENUMBERED")

# Late-delivery bucket labels, in bucket order.
ON_TIME = "On-Time"
SLIGHTLY_LATE = "Slightly Late"
MODERATELY_LATE = "Moderately Late"
SEVERELY_LATE = "Severely Late"
LATE_BUCKETS = (ON_TIME, SLIGHTLY_LATE, MODERATELY_LATE, SEVERELY_LATE)

MAKE_TO_ORDER = "MTO"
MAKE_TO_STOCK = "MTS"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# ---------------------------------------------------------------- record filters


def valid_old_number(bismt: Column | str = "BISMT") -> Column:
    """True unless the old material number is exactly one of the retired markers (null passes)."""
    return F.coalesce(~_col(bismt).isin(*RETIRED_OLD_NUMBERS), F.lit(True))


def deletion_flag_blank(lvorm: Column | str = "LVORM") -> Column:
    """True when the deletion flag is null or the empty string (a single blank fails)."""
    c = _col(lvorm)
    return c.isNull() | (c == "")


def deletion_flag_null(lvorm: Column | str = "LVORM") -> Column:
    """True only when the deletion flag is null; an empty string counts as set."""
    return _col(lvorm).isNull()


def unsplit_valuation(bwtar: Column | str = "BWTAR") -> Column:
    """True for valuations that are not split by valuation type."""
    return _col(bwtar).isNull()


# ---------------------------------------------------------------- keys and labels


def joined_key(sep: str, *parts: Column | str) -> Column:
    """Concatenate the non-null parts with ``sep``; null parts are skipped, not escaped."""
    return F.concat_ws(sep, *[_col(p) for p in parts])


def global_material_id(matnr: Column | str, global_number: Column | str) -> Column:
    """The local material number, else the global number."""
    return F.coalesce(_col(matnr), _col(global_number))


def effective_finish_text(original: Column | str, basic: Column | str) -> Column:
    """The original basic finish date text, else the current basic finish date text."""
    return F.coalesce(_col(original), _col(basic))


def start_month(gstrp: Column | str, as_of: dt.date | str | None = None) -> Column:
    """First day of the month of the basic start date.

    A null start date counts in the month of ``as_of`` (the reporting date, today when not
    given); a start date that is present but not a valid yyyy-MM-dd date gives null.
    """
    raw = _col(gstrp)
    ref = F.current_date() if as_of is None else F.lit(str(as_of)).cast("date")
    return F.trunc(F.when(raw.isNull(), ref).otherwise(parse_iso_date(raw)), "month")


def on_time_flag(planned: Column, actual: Column) -> Column:
    """'1' when the planned date is on or after the actual date, '0' when before, else null."""
    return F.when(planned >= actual, F.lit("1")).when(planned < actual, F.lit("0"))


def on_time_deviation(planned: Column, actual: Column) -> Column:
    """Planned minus actual date in days (positive means early), as double."""
    return F.datediff(planned, actual).cast("double")


def late_delivery_bucket(deviation: Column, by_days_late: bool = False) -> Column:
    """Bucket a deviation in days.

    By default the deviation itself is bucketed: up to 0 On-Time, 1-5 Slightly Late,
    6-10 Moderately Late, anything else (unknown included) Severely Late. With
    ``by_days_late`` the bucket uses days late (the negated deviation) and an unknown
    deviation gives null.
    """
    d = -deviation if by_days_late else deviation
    b = (
        F.when(d <= 0, ON_TIME)
        .when(d.between(1, 5), SLIGHTLY_LATE)
        .when(d.between(6, 10), MODERATELY_LATE)
    )
    return F.when(d.isNotNull(), b.otherwise(SEVERELY_LATE)) if by_days_late else b.otherwise(SEVERELY_LATE)


def make_to_order_flag(sales_order: Column | str) -> Column:
    """MTO when the item belongs to a sales order, else MTS."""
    return F.when(_col(sales_order).isNotNull(), MAKE_TO_ORDER).otherwise(MAKE_TO_STOCK)


def midnight_timestamp(date_text: Column | str) -> Column:
    """UTC midnight of a yyyy-MM-dd date text; null for anything else."""
    return utc_midnight(parse_iso_date(date_text))

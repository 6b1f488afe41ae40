"""Column-level functions: strict parsing of extract text and the business rules."""

from erpweave.functions.parsing import (
    normalize_text,
    parse_compact_date,
    parse_decimal,
    parse_exact_decimal,
    parse_iso_date,
    utc_date,
    utc_midnight,
    utc_month,
    week_monday,
)
from erpweave.functions.rules import (
    deletion_flag_blank,
    deletion_flag_null,
    late_delivery_bucket,
    make_to_order_flag,
    on_time_deviation,
    on_time_flag,
    start_month,
    unsplit_valuation,
    valid_old_number,
)

__all__ = [
    "deletion_flag_blank",
    "deletion_flag_null",
    "late_delivery_bucket",
    "make_to_order_flag",
    "normalize_text",
    "on_time_deviation",
    "on_time_flag",
    "parse_compact_date",
    "parse_decimal",
    "parse_exact_decimal",
    "parse_iso_date",
    "start_month",
    "unsplit_valuation",
    "utc_date",
    "utc_midnight",
    "utc_month",
    "valid_old_number",
    "week_monday",
]

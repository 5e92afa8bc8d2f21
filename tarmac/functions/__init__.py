"""Column expressions shared by the warehouse jobs. All are Spark built-ins."""

from tarmac.functions.text import fold, null_marker_to_null, clean_text, blank_to_null, is_blank
from tarmac.functions.parse import (
    parse_int,
    parse_decimal,
    parse_timestamp,
    parse_date,
    parse_flag,
    parse_month_first_timestamp,
)
from tarmac.functions.timecalc import completed_minutes, completed_hours, completed_years, as_of_literal
from tarmac.functions.bands import first_match, NULL_SAFE_LEAST

__all__ = [
    "fold",
    "null_marker_to_null",
    "clean_text",
    "blank_to_null",
    "is_blank",
    "parse_int",
    "parse_decimal",
    "parse_timestamp",
    "parse_date",
    "parse_flag",
    "parse_month_first_timestamp",
    "completed_minutes",
    "completed_hours",
    "completed_years",
    "as_of_literal",
    "first_match",
    "NULL_SAFE_LEAST",
]

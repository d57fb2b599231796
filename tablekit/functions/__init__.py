"""Column-level converters shared by the table contracts."""

from tablekit.functions.columns import (
    DECIMAL_TEXT,
    as_float,
    as_int,
    as_int_or_zero,
    as_string,
    column,
    decimal_value,
    first_of_month,
    hour_of_day,
    name_key,
    parse_date,
    round_to_int,
    truncate_to_int,
)

__all__ = [
    "DECIMAL_TEXT",
    "as_float",
    "as_int",
    "as_int_or_zero",
    "as_string",
    "column",
    "decimal_value",
    "first_of_month",
    "hour_of_day",
    "name_key",
    "parse_date",
    "round_to_int",
    "truncate_to_int",
]

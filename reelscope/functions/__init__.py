"""Column expressions shared by the operators."""

from .text import (
    WS,
    collapse_ws,
    contains_ci,
    heading_case,
    like_contains,
    normalize_text,
    regex_ci,
    rtrim_ws,
    short_label,
    split_list,
    trim_ws,
    truncate_text,
)
from .values import (
    date_parts,
    decimal_text_to_int,
    first_top_number,
    params_readable,
    params_to_json,
    parse_date,
    parse_params,
    pct_half_even,
    pct_one_decimal,
    pct_truncated,
    thousands,
    time_label,
    utc_date,
    utc_wall_clock,
)

__all__ = [
    "WS", "collapse_ws", "contains_ci", "heading_case", "like_contains", "normalize_text",
    "regex_ci", "rtrim_ws", "short_label", "split_list", "trim_ws", "truncate_text",
    "date_parts", "decimal_text_to_int", "first_top_number", "params_readable",
    "params_to_json", "parse_date", "parse_params", "pct_half_even", "pct_one_decimal",
    "pct_truncated", "thousands", "time_label", "utc_date", "utc_wall_clock",
]

"""Column expressions shared by the operators. All are built from Spark's own functions, so they stay in
whole-stage code generation and never leave the JVM."""

from touchline.functions.columns import (
    first_nonnull_key,
    half_up_pct,
    is_blank_errors,
    lenient_bool,
    lenient_long,
    parse_instant,
    utc_text,
    whole_days_between,
)

__all__ = [
    "first_nonnull_key",
    "half_up_pct",
    "is_blank_errors",
    "lenient_bool",
    "lenient_long",
    "parse_instant",
    "utc_text",
    "whole_days_between",
]

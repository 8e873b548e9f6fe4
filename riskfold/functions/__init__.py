"""Reusable column expressions (flags, safe divisions, null and NaN rules)."""

from riskfold.functions.expressions import (
    div_or_null,
    div_or_zero,
    eps_ratio,
    flag,
    floor_at_zero,
    nan_to_null,
    parse_number,
    zero_if_null,
)

__all__ = [
    "div_or_null",
    "div_or_zero",
    "eps_ratio",
    "flag",
    "floor_at_zero",
    "nan_to_null",
    "parse_number",
    "zero_if_null",
]

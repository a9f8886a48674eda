"""Column expressions shared by the operators: exact rounding, safe statistics,
list parsing and right-closed bucketing. All are built-in Spark expressions, so
they stay inside whole-stage code generation."""

from starmart.functions.numeric import (
    half_even_ratio,
    mean_of_tenths,
    rint_round,
    safe_correlation,
    safe_intercept,
    safe_slope,
    tenths,
)
from starmart.functions.lists import json_string_list, split_list
from starmart.functions.buckets import bucketize

__all__ = [
    "bucketize",
    "half_even_ratio",
    "json_string_list",
    "mean_of_tenths",
    "rint_round",
    "safe_correlation",
    "safe_intercept",
    "safe_slope",
    "split_list",
    "tenths",
]

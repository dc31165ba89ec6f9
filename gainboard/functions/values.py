"""Column helpers for literals, missing values and floating-point error."""

from __future__ import annotations

import json

from pyspark.sql import Column
from pyspark.sql import functions as F

# Differences in hours below this threshold are floating-point error rather than player activity.
FLOAT_TOLERANCE = 1e-9


def as_column(value: Column | str) -> Column:
    """Accept a column or a column name, as Spark's built-in functions do."""
    return F.col(value) if isinstance(value, str) else value


def typed_literal(value: list | dict, sql_type: str) -> Column:
    """Build an array or map as a single literal. Unlike `F.lit`, it is cheap to plan and typed when empty."""
    return F.from_json(F.lit(json.dumps(value)), sql_type)


def null_if_nan(value: Column | str) -> Column:
    """Replace NaN with null."""
    return F.nanvl(value, F.lit(None))


def zero_if_missing(value: Column | str) -> Column:
    """Replace null and NaN with 0, preserving the data type."""
    value = as_column(value)
    return F.when(F.isnull(value) | F.isnan(value), 0).otherwise(value)


def without_noise(value: Column | str) -> Column:
    """Replace values within `FLOAT_TOLERANCE` of zero with 0."""
    return F.when(F.abs(value) < FLOAT_TOLERANCE, 0.0).otherwise(as_column(value))


def count_at_most(sorted_array: Column, length: int, value: Column) -> Column:
    """Count the elements <= `value` in an ascending array of size `length`, using binary search."""

    def advance(count: Column, step: Column) -> Column:
        can_advance = F.try_element_at(sorted_array, count + step) <= value
        return F.when(can_advance, count + step).otherwise(count)

    steps = [1 << bit for bit in reversed(range(max(length, 1).bit_length()))]
    return F.aggregate(typed_literal(steps, "array<int>"), F.lit(0), advance)

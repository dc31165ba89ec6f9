"""Filter rows by metric name and deduplicate rows by key."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gainboard.operators.ordered import OrderedGroups


def matches_any_name(metric_col: str, names: Iterable[str]) -> Column:
    """Return a predicate for whether the metric name equals one of `names`, ignoring case."""
    return F.lower(metric_col).isin([name.lower() for name in names])


def include_metrics(df: DataFrame, metric_col: str, names: Iterable[str]) -> DataFrame:
    """Filter to the named metrics, ignoring case. Case variants remain distinct in the output."""
    return df.where(matches_any_name(metric_col, names))


def exclude_metrics(
    df: DataFrame, metric_col: str, substrings: Iterable[str]
) -> DataFrame:
    """Drop rows whose metric name is null or contains any of `substrings` (case-sensitive)."""
    condition = F.isnotnull(metric_col)
    for substring in substrings:
        condition &= ~F.contains(metric_col, F.lit(substring))
    return df.where(condition)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key, sorted by `order_by` ascending."""
    return _deduplicate_by_key(df, keys, order_by, F.min_by)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the last row per key, sorted by `order_by` ascending."""
    return _deduplicate_by_key(df, keys, order_by, F.max_by)


def deduplicate_ordered(
    df: DataFrame, keys: Sequence[str], item_col: str, version_col: Column | str = "id"
) -> OrderedGroups:
    """Keep the highest version of each non-null `item_col` value per group, and add `next_<item_col>`.

    Unlike `last_per_key`, this leaves the rows partitioned by `keys` and sorted by `item_col`, so
    downstream per-group operations avoid a second shuffle.
    """
    groups = OrderedGroups.of(df, keys, [item_col, version_col])
    with_next_item = groups.neighbours(following={f"next_{item_col}": item_col})
    return with_next_item.where(f"`next_{item_col}` IS DISTINCT FROM `{item_col}`")


def _deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    agg_fn: Callable[[Column, Column], Column],
) -> DataFrame:
    # Aggregate instead of using a window, so each task shuffles one row per key regardless of skew.
    value_cols = [name for name in df.columns if name not in keys]
    deduplicated = df.groupBy(*keys).agg(
        agg_fn(F.struct(*value_cols), F.struct(*order_by)).alias("_row")
    )
    return deduplicated.selectExpr(
        *(f"`{c}`" if c in keys else f"_row.`{c}`" for c in df.columns)
    )

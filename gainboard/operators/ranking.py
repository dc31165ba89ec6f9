"""Assign row numbers, ids and ranks without sorting a table or a large group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gainboard.functions.values import as_column
from gainboard.operators.ordered import OrderedGroups
from gainboard.sources.outputs import publish, with_prefix_sums


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a consecutive, 1-based global row number.

    The rows are range-sorted into shared files once, then numbered by their position in those files.
    """
    return publish(df.orderBy(*order_by), position=output_col)


def assign_ids(
    df: DataFrame, order_by: Sequence[Column | str], after: int
) -> DataFrame:
    """Assign consecutive `id` values in sort order, starting at `after` + 1."""
    return number_rows(df, order_by, "id").withColumn("id", F.col("id") + after)


def with_offsets(
    df: DataFrame, order_by: Sequence[Column | str], size_cols: Sequence[str]
) -> DataFrame:
    """Add `<name>_before`, the exclusive prefix sum in sort order, for each of `size_cols`.

    This allows list elements to be numbered while sorting only one narrow row per list.
    """
    sum_cols = {f"{name}_before": F.col(name) for name in size_cols}
    return with_prefix_sums(publish(df.orderBy(*order_by)), sum_cols)


def with_global_rank(df: DataFrame, rank_by: Column | str, member: str) -> DataFrame:
    """Add `place`, the global SQL `rank()` by ascending `rank_by`. `member` must be unique per row."""
    numbered = number_rows(
        df.withColumn("_by", as_column(rank_by)), ["_by", member], "_number"
    )
    tie_groups = OrderedGroups.of(numbered, ["_by"], ["_number"])
    return tie_groups.totals(place=(F.min, "_number")).rows.drop("_by", "_number")


def with_group_rank(
    df: DataFrame, keys: Sequence[str], rank_by: Column | str, member: str
) -> DataFrame:
    """Add `place`, the SQL `rank()` within each group by ascending `rank_by`. Ties share a rank.

    `member` must be unique within a group, so that even a large tie can be split across tasks.
    """
    groups = OrderedGroups.of(
        df.withColumn("_by", as_column(rank_by)), keys, ["_by", member]
    )
    if not groups.sliced:
        rank = F.rank().over(Window.partitionBy(*keys).orderBy("_by")).cast("long")
        return groups.rows.withColumn("place", rank).drop("_by")
    tie_start = F.expr(
        "CASE WHEN _number = 1 OR _before IS DISTINCT FROM _by THEN _number END"
    )
    ranked = (
        groups.numbered("_number")
        .neighbours(previous={"_before": "_by"})
        .running(place=(F.max, tie_start))
    )
    return ranked.rows.drop("_by", "_number", "_before")


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], count: int
) -> DataFrame:
    """Return the first `count` rows of each group, with their 1-based row number as `place`.

    Spark applies the limit in each task before the shuffle, so large groups are never shuffled in full.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    top_rows = df.withColumn("place", row_number).where(F.col("place") <= count)
    return top_rows.withColumn("place", F.expr("bigint(place)"))

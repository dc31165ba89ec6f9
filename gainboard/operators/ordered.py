"""Skew-aware window functions that stay parallel when one group holds much of the table.

A standard window sorts a whole group in one task. Here a hot group is range-partitioned into slices
of similar size. The window runs per slice, and one summary row per slice carries the required state
across slice boundaries. All summaries come from one materialized copy of the hot rows, so chained
calls never rescan the table. Without hot groups, the plan is a standard window.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from gainboard.functions.times import EXACT_JSON_TIMES
from gainboard.functions.values import as_column
from gainboard.operators.skew import (
    SAMPLE_SEED,
    SAMPLES_PER_SLICE,
    HotKeys,
    find_hot_keys_in_sample,
    key_hash_sql,
    get_sample_fraction,
    sample_rows,
)
from gainboard.sources.scratch import (
    materialize_as_local_relation,
    is_small,
    materialize,
)

Aggregation = tuple[Callable[[Column | str], Column], Column | str]
"""One of `F.sum`, `F.min` and `F.max`, with the column to apply it to."""

# Functions that merge two partial aggregates. Like the aggregates themselves, they ignore nulls.
_MERGE_FUNCTIONS = {
    F.sum: lambda left, right: F.coalesce(left + right, left, right),
    F.min: F.least,
    F.max: F.greatest,
}

# Approximate maximum number of rows sorted per task.
TASK_ROWS = 1_000_000

_HOT_COL = "_hot"
# Slice index: increases with the sort order within a hot group, and is 0 for all other groups.
_SLICE_COL = "_slice"


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by `keys` and sorted by `order`. Chained calls share one shuffle and sort.

    The sort order is ascending with nulls first, and must be unique within each group.

        OrderedGroups.of(readings, ["player_id"], ["created_date", "id"])
            .neighbours(previous={"previous_exp": "exp"})
            .running(best=(F.max, "exp"))
            .rows
    """

    _rows: DataFrame
    keys: Sequence[str]
    order: Sequence[Column | str]
    sliced: bool
    _hot_rows: DataFrame | None = None
    """The hot groups, materialized on the first carry and transformed alongside `_rows` from then on."""

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
    ) -> Self:
        """Detect hot groups in `df` and compute their slice boundaries.

        Large inputs are sampled eagerly, so materialize `df` first if it is expensive to compute.
        """
        if is_small(df):
            return cls(df, keys, order_by, sliced=False)
        fields = [F.expr(key_hash_sql(keys)), *map(as_column, order_by)]
        sort_key = F.struct(*(field.alias(f"f{i}") for i, field in enumerate(fields)))
        sample = materialize(
            sample_rows(df.select(fields[0].alias("key"), sort_key.alias("place")))
        )
        hot_keys = find_hot_keys_in_sample(sample, keys)
        if hot_keys is None:
            return cls(
                _repartition_by_row_count(df, keys, sample),
                keys,
                order_by,
                sliced=False,
            )
        sliced_df = _assign_slices(
            df, hot_keys, sort_key, _compute_slice_boundaries(sample, hot_keys)
        )
        return cls(
            _repartition_by_row_count(sliced_df, [*keys, _SLICE_COL], sample),
            keys,
            order_by,
            sliced=True,
        )

    @property
    def rows(self) -> DataFrame:
        return self._rows.drop(_HOT_COL, _SLICE_COL) if self.sliced else self._rows

    def slices_apart(self) -> Self:
        """Treat each slice as an independent group, for partial results that are merged afterwards.

        If the data is sliced, the slice index (ascending in sort order) is appended to `keys`.
        """
        return (
            type(self)(self._rows, [*self.keys, _SLICE_COL], self.order, sliced=False)
            if self.sliced
            else self
        )

    def where(self, condition: Column | str) -> Self:
        return self._transformed(lambda df: df.where(condition))

    def with_columns(self, columns: Mapping[str, Column]) -> Self:
        return self._transformed(lambda df: df.withColumns(dict(columns)))

    def neighbours(
        self,
        previous: Mapping[str, Column | str] | None = None,
        following: Mapping[str, Column | str] | None = None,
    ) -> Self:
        """Add lag (`previous`) and lead (`following`) columns, which are null at group boundaries."""
        directions = {
            "before": (previous, F.lag, F.max_by),
            "after": (following, F.lead, F.min_by),
        }
        directions = {
            direction: spec for direction, spec in directions.items() if spec[0]
        }
        window = self._within_slice()
        local_cols = {
            name: offset_fn(value).over(window)
            for values, offset_fn, _ in directions.values()
            for name, value in values.items()
        }
        if not self.sliced:
            return self.with_columns(local_cols)
        boundary_aggs = {}
        carry_cols = {}
        result_cols = {}
        for direction, (values, offset_fn, boundary_fn) in directions.items():
            local_cols[f"_has_{direction}"] = offset_fn(_HOT_COL).over(window)
            value_struct = F.struct(
                *(as_column(value).alias(name) for name, value in values.items())
            )
            boundary_aggs[direction] = boundary_fn(value_struct, F.struct(*self.order))
            carry_cols[direction] = offset_fn(direction).over(self._across_slices())
            for name in values:
                result_cols[name] = F.expr(
                    f"if(_has_{direction} IS NULL, _carried_{direction}.`{name}`, `{name}`)"
                )
        return self._with_carry(local_cols, boundary_aggs, carry_cols, result_cols)

    def running(self, **aggs: Aggregation) -> Self:
        """Add running aggregates over each group, up to and including the current row."""
        start = Window.unboundedPreceding
        window = self._within_slice().rowsBetween(start, Window.currentRow)
        local_cols = {
            name: agg_fn(value).over(window) for name, (agg_fn, value) in aggs.items()
        }
        if not self.sliced:
            return self.with_columns(local_cols)
        preceding_slices = self._across_slices().rowsBetween(start, -1)
        return self._with_carry(
            local_cols,
            {name: agg_fn(value) for name, (agg_fn, value) in aggs.items()},
            {
                name: agg_fn(name).over(preceding_slices)
                for name, (agg_fn, _) in aggs.items()
            },
            {
                name: _MERGE_FUNCTIONS[agg_fn](F.col(name), _carry_col(name))
                for name, (agg_fn, _) in aggs.items()
            },
        )

    def totals(self, **aggs: Aggregation) -> Self:
        """Add aggregates over all rows of each group."""
        unbounded_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
        window = self._within_slice().rowsBetween(*unbounded_frame)
        local_cols = {
            name: agg_fn(value).over(window) for name, (agg_fn, value) in aggs.items()
        }
        if not self.sliced:
            return self.with_columns(local_cols)
        all_slices = self._across_slices().rowsBetween(*unbounded_frame)
        return self._with_carry(
            local_cols,
            {name: agg_fn(value) for name, (agg_fn, value) in aggs.items()},
            {name: agg_fn(name).over(all_slices) for name, (agg_fn, _) in aggs.items()},
            {name: F.coalesce(_carry_col(name), name) for name in aggs},
        )

    def numbered(self, output_col: str) -> Self:
        """Add a 1-based row number within each group."""
        return self.running(**{output_col: (F.sum, F.lit(1))})

    def _transformed(self, transform: Callable[[DataFrame], DataFrame]) -> Self:
        hot_rows = None if self._hot_rows is None else transform(self._hot_rows)
        return replace(self, _rows=transform(self._rows), _hot_rows=hot_rows)

    def _within_slice(self) -> WindowSpec:
        partition_keys = [*self.keys, _SLICE_COL] if self.sliced else self.keys
        return Window.partitionBy(*partition_keys).orderBy(*self.order)

    def _across_slices(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(_SLICE_COL)

    def _with_carry(
        self,
        local_cols: Mapping[str, Column],
        summary_aggs: Mapping[str, Column],
        carry_cols: Mapping[str, Column],
        result_cols: Mapping[str, Column],
    ) -> Self:
        """Add the per-slice window columns `local_cols`, and adjust them with state from other slices.

        `summary_aggs` reduce each slice to one row, `carry_cols` are windows over those rows, and
        `result_cols` combine a row's local values with the values carried into its slice.
        """
        slice_keys = [_SLICE_COL, *self.keys]
        hot_rows = (
            materialize(self._rows.where(_HOT_COL))
            if self._hot_rows is None
            else self._hot_rows
        )
        summaries = hot_rows.groupBy(*slice_keys).agg(
            *(value.alias(name) for name, value in summary_aggs.items())
        )
        projection = {**{key: F.col(key) for key in slice_keys}, **carry_cols}
        # One row per hot group plus one per slice boundary; both counts are bounded by MAX_SLICES.
        carry_df = materialize_as_local_relation(
            summaries.select(
                *(v.alias(f"_carried_{name}") for name, v in projection.items())
            )
        )
        join_condition = [F.col(key).eqNullSafe(_carry_col(key)) for key in slice_keys]
        temp_cols = [*carry_df.columns, *(local_cols.keys() - result_cols.keys())]

        def apply_carry(df: DataFrame) -> DataFrame:
            joined = df.withColumns(dict(local_cols)).join(
                F.broadcast(carry_df), join_condition, "left"
            )
            return joined.withColumns(dict(result_cols)).drop(*temp_cols)

        return replace(self, _hot_rows=hot_rows)._transformed(apply_carry)


def _carry_col(name: str) -> Column:
    return F.col(f"_carried_{name}")


def _repartition_by_row_count(
    df: DataFrame, partition_keys: Sequence[str], sample: DataFrame
) -> DataFrame:
    """Size the window's shuffle by row count. Spark uses compressed bytes, up to a fixed partition count."""
    spark = df.sparkSession
    num_partitions = math.ceil(sample.count() / get_sample_fraction(spark) / TASK_ROWS)
    default_partitions = min(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
    return (
        df.repartition(num_partitions, *partition_keys)
        if partition_keys and num_partitions > default_partitions
        else df
    )


def _compute_slice_boundaries(sample: DataFrame, hot_keys: HotKeys) -> list[str]:
    """Return evenly spaced sort keys from the sampled hot rows, in order and serialized as JSON."""
    sample_fraction = get_sample_fraction(sample.sparkSession)
    # Downsample to at most about SAMPLES_PER_SLICE * MAX_SLICES rows.
    target_fraction = min(sample_fraction, SAMPLES_PER_SLICE / hot_keys.slice_rows)
    subsample = sample.where(hot_keys.contains_hash("key")).sample(
        target_fraction / sample_fraction, SAMPLE_SEED
    )
    stride = max(1, round(target_fraction * hot_keys.slice_rows))
    boundaries = F.filter(
        F.sort_array(F.collect_list("place")), lambda _, i: i % stride == 0
    )
    return subsample.select(
        F.transform(boundaries, lambda boundary: F.to_json(boundary, EXACT_JSON_TIMES))
    ).first()[0]


def _assign_slices(
    df: DataFrame, hot_keys: HotKeys, sort_key: Column, boundaries: Sequence[str]
) -> DataFrame:
    """Assign each row to a slice. Boundaries are literals in the plan, so retries produce the same slices."""
    # Binary search, unrolled into one projection per level so that it compiles into the scan loop.
    # Cast the sort key to the exact boundary type once to avoid a conversion at every level.
    boundary_type = df.select(sort_key).dtypes[0][1]
    df = df.withColumn(_HOT_COL, hot_keys.contains_row())
    df = df.withColumns(
        {
            "_place": F.when(F.col(_HOT_COL), sort_key.cast(boundary_type)),
            _SLICE_COL: F.lit(0),
        }
    )
    for level in reversed(range(len(boundaries).bit_length())):
        pivots_json = ",".join(boundaries[2**level - 1 :: 2 ** (level + 1)])
        pivots = F.from_json(
            F.lit(f"[{pivots_json}]"), f"array<{boundary_type}>", EXACT_JSON_TIMES
        )
        branch_bit = F.when(F.col("_place") >= F.get(pivots, _SLICE_COL), 1).otherwise(
            0
        )
        df = df.withColumn(_SLICE_COL, 2 * F.col(_SLICE_COL) + branch_bit)
    return df.drop("_place")

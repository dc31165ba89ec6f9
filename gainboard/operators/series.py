"""Compute deltas and cumulative gains over time series of counter readings.

A series is the set of rows that share `keys`, sorted by `order`. A row's delta is its value minus the
previous row's value, or 0 if it is the first row or either value is null. For example, the gain of
`10, null, 30, 35` is 5, not 25. Negative values, decreases and duplicate readings are all included.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gainboard.functions.values import null_if_nan, without_noise
from gainboard.operators.ordered import OrderedGroups
from gainboard.operators.selection import deduplicate_ordered, last_per_key
from gainboard.schema import READING_ORDER, MetricFamily

# Key columns that identify a series after `union_families`.
UNIONED_SERIES_KEYS = ["player_id", "family", "metric"]


def union_families(history: Mapping[MetricFamily, DataFrame]) -> DataFrame:
    """Union history tables into a common schema so a job can process them in a single shuffle.

    Columns: family, id, player_id, metric, amount, hours, snapshot_date, created_date.
    Readings with a null metric belong to no series and are dropped.
    """
    unioned_df = None
    for family, readings in history.items():
        family_df = readings.where(f"{family.metric} IS NOT NULL").selectExpr(
            f"'{family.name}' AS family",
            "id",
            "player_id",
            f"{family.metric} AS metric",
            f"{family.counter} AS amount",
            f"CAST({family.hours or 'NULL'} AS DOUBLE) AS hours",
            "snapshot_date",
            "created_date",
        )
        unioned_df = (
            family_df if unioned_df is None else unioned_df.unionByName(family_df)
        )
    return unioned_df


def delta_col(measure: str) -> Column:
    """Return an expression for `<measure>` minus `previous_<measure>`, or 0 if either is null."""
    return F.expr(f"coalesce(`{measure}` - `previous_{measure}`, 0)")


def get_float_columns(df: DataFrame, columns: Sequence[str]) -> list[str]:
    """Return the floating-point columns among `columns`, which can hold NaN and rounding errors."""
    return [
        name
        for name, dtype in df.dtypes
        if name in columns and dtype in ("float", "double")
    ]


def zero_float_noise(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Set deltas and cumulative gains to zero where they are only floating-point error."""
    derived_cols = [
        f"{prefix}_{measure}"
        for measure in measures
        for prefix in ("delta", "cumulative")
    ]
    float_cols = get_float_columns(df, derived_cols)
    return (
        df.withColumns({name: without_noise(name) for name in float_cols})
        if float_cols
        else df
    )


def _group_series(
    readings: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    order: Sequence[str],
) -> OrderedGroups:
    if float_cols := get_float_columns(readings, measures):
        readings = readings.withColumns(
            {name: null_if_nan(name) for name in float_cols}
        )
    return OrderedGroups.of(readings, keys, order)


def _with_deltas(series: OrderedGroups, measures: Sequence[str]) -> OrderedGroups:
    lag_cols = {f"previous_{measure}": measure for measure in measures}
    delta_cols = {f"delta_{measure}": delta_col(measure) for measure in measures}
    with_neighbours = series.neighbours(lag_cols, following={"is_latest": F.lit(False)})
    return with_neighbours.with_columns(
        {"is_latest": F.expr("is_latest IS NULL"), **delta_cols}
    )


def with_deltas(
    readings: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    order: Sequence[str] = READING_ORDER,
) -> DataFrame:
    """Add `previous_<measure>`, `delta_<measure>` and `is_latest` to every reading."""
    return _with_deltas(_group_series(readings, keys, measures, order), measures).rows


def with_cumulative(
    readings: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    order: Sequence[str] = READING_ORDER,
) -> DataFrame:
    """Add the `with_deltas` columns and `cumulative_<measure>`, the running sum of the deltas."""
    running_sums = {
        f"cumulative_{measure}": (F.sum, f"delta_{measure}") for measure in measures
    }
    series = _with_deltas(
        _group_series(readings, keys, measures, order), measures
    ).running(**running_sums)
    return zero_float_noise(series.rows, measures)


def latest_per_series(
    readings: DataFrame, keys: Sequence[str], order: Sequence[str] = READING_ORDER
) -> DataFrame:
    """Return the latest row of each series, including any null values."""
    return last_per_key(readings, keys, order)


def series_progress(
    readings: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    order: Sequence[str] = READING_ORDER,
    earlier: DataFrame | None = None,
) -> DataFrame:
    """Aggregate each series into one row with its latest value, latest delta and total gain.

    Each measure yields `<measure>` (the latest value), `delta_<measure>` (the latest delta) and
    `cumulative_<measure>` (the sum of all deltas). These are followed by `readings` (the row count)
    and by `first_date` and `last_date` (the min and max of the first ordering column).

    Pass a previous result of this function as `earlier` to update it incrementally. Within each
    series, all `readings` must come after the rows that result covers.
    """
    # Filtering on the flag keeps aggregation buffers fixed-width, so Spark can use hash aggregation.
    agg_exprs = []
    for measure in measures:
        agg_exprs += [
            f"max(`{measure}`) FILTER (WHERE is_latest) AS `{measure}`",
            f"max(`delta_{measure}`) FILTER (WHERE is_latest) AS `delta_{measure}`",
            f"sum(`delta_{measure}`) AS `cumulative_{measure}`",
        ]
    agg_exprs += [
        "count(*) AS readings",
        f"min(`{order[0]}`) AS first_date",
        f"max(`{order[0]}`) AS last_date",
    ]
    series = _group_series(readings, keys, measures, order)
    slices = _with_deltas(series.slices_apart(), measures)
    if not series.sliced and earlier is None:
        return zero_float_noise(
            slices.rows.groupBy(*keys).agg(*map(F.expr, agg_exprs)), measures
        )
    agg_exprs += [
        f"max(`{m}`) FILTER (WHERE follows IS NULL) AS `opening_{m}`" for m in measures
    ]
    flagged_df = slices.neighbours(previous={"follows": F.lit(True)}).rows
    partial_df = flagged_df.groupBy(*slices.keys).agg(*map(F.expr, agg_exprs))
    partial_df = partial_df.withColumn(
        "_turn", F.col(slices.keys[-1]) if series.sliced else F.lit(0)
    )
    if earlier is not None:
        partial_df = partial_df.unionByName(
            earlier.withColumn("_turn", F.lit(-1)), allowMissingColumns=True
        )
    return zero_float_noise(
        _merge_slices(partial_df, keys, "_turn", measures), measures
    )


def _merge_slices(
    df: DataFrame, keys: Sequence[str], slice_col: str, measures: Sequence[str]
) -> DataFrame:
    """Merge per-slice partial aggregates into one row per series, adding deltas at slice boundaries."""
    window = Window.partitionBy(*keys).orderBy(slice_col)
    agg_exprs = []
    for measure in measures:
        boundary_delta = F.col(f"opening_{measure}") - F.lag(measure).over(window)
        df = df.withColumn(f"across_{measure}", F.coalesce(boundary_delta, F.lit(0)))
        agg_exprs += [
            f"max_by(`{measure}`, {slice_col}) AS `{measure}`",
            f"max_by(if(readings = 1, `across_{measure}`, `delta_{measure}`), {slice_col}) AS `delta_{measure}`",
            f"sum(`cumulative_{measure}` + `across_{measure}`) AS `cumulative_{measure}`",
        ]
    agg_exprs += [
        "sum(readings) AS readings",
        "min(first_date) AS first_date",
        "max(last_date) AS last_date",
    ]
    return df.groupBy(*keys).agg(*map(F.expr, agg_exprs))


def compute_series_gains(
    readings: DataFrame, keys: Sequence[str], counter: str
) -> DataFrame:
    """Return one row per series with its `gain`, the sum of the counter's deltas."""
    return series_progress(readings, keys, [counter]).selectExpr(
        *keys, f"`cumulative_{counter}` AS gain"
    )


def deduplicate_snapshots(
    readings: DataFrame, keys: Sequence[str], counter: str
) -> DataFrame:
    """Deduplicate ranked readings to one row per series and `snapshot_date`.

    Among duplicates, the row with the largest id is kept. Adds `previous_<counter>`,
    `previous_snapshot` and `is_latest`, based on the order in which the service took the snapshots.
    """
    ranked_df = readings.where(f"snapshot_date IS NOT NULL AND `{counter}` >= 0")
    snapshots = deduplicate_ordered(ranked_df, keys, "snapshot_date").neighbours(
        previous={f"previous_{counter}": counter, "previous_snapshot": "snapshot_date"}
    )
    return snapshots.rows.withColumn("is_latest", F.isnull("next_snapshot_date"))

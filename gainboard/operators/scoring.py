"""Convert gains to efficient hours: the time they would take at a metric's hourly rate."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gainboard.functions.values import typed_literal
from gainboard.operators.selection import exclude_metrics
from gainboard.operators.skew import join_lookup
from gainboard.schema import FAMILIES, MetricFamily


def filter_scored_metrics(df: DataFrame, family: MetricFamily) -> DataFrame:
    """Filter out unscored metrics. This drops whole series, so apply it first."""
    return exclude_metrics(df, family.metric, family.unscored)


def get_max_rates(rates: DataFrame) -> DataFrame:
    """Return the highest rate per family and metric; the manually maintained list can have duplicates."""
    return rates.groupBy("family", "metric").agg(F.expr("max(rate) AS rate"))


def join_rates(
    df: DataFrame, rates: DataFrame, *, spread_by: Sequence[str] = ("player_id",)
) -> DataFrame:
    """Add `rate` by exact match on `family` and `metric`, or null if there is no match."""
    return join_lookup(
        df, get_max_rates(rates), ["family", "metric"], "left", spread_by=spread_by
    )


def rate_weighted_sum(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per key with `hours`, the sum of `gain` / `rate`.

    Any null or zero rate makes the sum null, even with zero gain, as a partial score would look valid.
    """
    all_rates_valid_sql = "bool_and(coalesce(rate, 0) != 0)"
    hours_sql = (
        f"CASE WHEN {all_rates_valid_sql} THEN sum(try_divide(gain, rate)) END AS hours"
    )
    return df.groupBy(*keys).agg(F.expr(hours_sql))


def bind_positional_rates(
    metric_positions: DataFrame, rate_cells: DataFrame
) -> DataFrame:
    """Join the n-th metric of each family to the n-th spreadsheet cell of its rate list.

    `metric_positions` has columns family, metric and position. Adds `cell`, such as `O3`, and its `rate`.
    """
    family = F.col("family")
    sheet_columns = typed_literal(
        {f.name: f.first_rate_cell[0] for f in FAMILIES}, "map<string, string>"
    )
    first_rows = typed_literal(
        {f.name: f.first_rate_cell[1] for f in FAMILIES}, "map<string, bigint>"
    )
    metric_cells = metric_positions.withColumns(
        {
            "sheet_column": sheet_columns[family],
            "sheet_row": first_rows[family] + F.col("position") - 1,
        }
    )
    return metric_cells.join(
        rate_cells, ["sheet_column", "sheet_row"], "left"
    ).selectExpr(
        *metric_positions.columns, "concat(sheet_column, sheet_row) AS cell", "rate"
    )

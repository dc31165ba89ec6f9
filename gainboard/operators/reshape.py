"""Pivot between long format (one row per metric) and wide format (one column block per metric)."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gainboard.functions.values import typed_literal

_FIRST_SEEN = "min(struct(team IS NULL, team, rsn)) AS first_seen"


def compute_metric_order(
    df: DataFrame, metric_col: str, within: Sequence[str]
) -> DataFrame:
    """Assign each metric a 1-based `position`, partitioned by the `within` columns.

    Metrics are ordered by first appearance when rows are sorted by team (nulls last), player
    name and metric. The window only processes one row per metric.
    """
    metrics = df.groupBy(*within, metric_col).agg(F.expr(_FIRST_SEEN))
    position = F.row_number().over(
        Window.partitionBy(*within).orderBy("first_seen", metric_col)
    )
    return metrics.select(*within, metric_col, position.cast("long").alias("position"))


def list_metrics(df: DataFrame, metric_col: str) -> list[str]:
    """Collect the metric names for a wide schema, ordered as in `compute_metric_order`.

    Fails if there are more than `spark.sql.pivotMaxValues`, as Spark's own pivot does.
    """
    max_values = int(df.sparkSession.conf.get("spark.sql.pivotMaxValues"))
    metrics = (
        df.groupBy(metric_col)
        .agg(F.expr(_FIRST_SEEN))
        .orderBy("first_seen", metric_col)
    )
    names = [row[metric_col] for row in metrics.take(max_values + 1)]
    if len(names) > max_values:
        raise ValueError(
            f"{metric_col} has over {max_values} values; raise spark.sql.pivotMaxValues"
        )
    return names


def pivot_metrics(
    df: DataFrame,
    index_cols: Sequence[str],
    metric_col: str,
    value_cols: Sequence[str],
    metrics: Sequence[str],
) -> DataFrame:
    """Pivot to one row per `index_cols` key, with a `block_<n>` struct of `value_cols` for `metrics[n]`.

    Other metrics are ignored. Values are never aggregated: a metric with no row yields null,
    and one with duplicate rows fails the job.
    """
    # Collecting at most one entry per metric is three times as fast as `pivot`, which tests every row
    # against every metric.
    metric_position = F.array_position(
        typed_literal(list(metrics), "array<string>"), F.col(metric_col)
    )
    entry = F.struct(F.expr("_slot - 1 AS slot"), F.struct(*value_cols))
    grouped = (
        df.withColumn("_slot", metric_position)
        .where("_slot > 0")
        .groupBy(*index_cols)
        .agg(F.collect_list(entry).alias("_cells"))
    )
    index_json_sql = f"to_json(struct({', '.join(f'`{name}`' for name in index_cols)}))"
    is_unique_sql = "size(array_distinct(_cells.slot)) = size(_cells)"
    return (
        grouped.where(
            f"assert_true({is_unique_sql}, concat('two rows for one cell at ', {index_json_sql})) IS NULL"
        )
        .withColumn("_cells", F.map_from_entries("_cells"))
        .selectExpr(
            "* EXCEPT (_cells)",
            *(f"_cells[{n}] AS block_{n}" for n in range(len(metrics))),
        )
    )


def flatten_pivot(
    pivoted: DataFrame,
    index_cols: Sequence[str],
    value_cols: Sequence[str],
    metrics: Sequence[str],
) -> DataFrame:
    """Flatten the structs from `pivot_metrics` into `<value>_<metric>` columns, in metric order."""
    field_paths = [
        f"block_{n}.`{value}`" for n in range(len(metrics)) for value in value_cols
    ]
    headers = [
        f"{value}_{metric}".rstrip() for metric in metrics for value in value_cols
    ]
    flattened = pivoted.selectExpr(*(f"`{name}`" for name in index_cols), *field_paths)
    return flattened.toDF(*disambiguate_headers([*index_cols, *headers]))


def disambiguate_headers(headers: Iterable[str]) -> list[str]:
    """Add a numeric suffix to case-insensitive duplicate headers: `exp_Mining`, `exp_mining (2)`.

    Spark, like most readers of the files, would otherwise treat them as the same column.
    """
    seen: set[str] = set()
    result = []
    for header in headers:
        candidate, suffix = header, 1
        while candidate.casefold() in seen:
            suffix += 1
            candidate = f"{header} ({suffix})"
        seen.add(candidate.casefold())
        result.append(candidate)
    return result


def unpivot_metrics(
    wide_df: DataFrame,
    index_cols: Sequence[str],
    metric_col: str,
    value_types: dict[str, str],
    metrics: Sequence[str],
) -> DataFrame:
    """Unpivot `flatten_pivot` output to one row per index key and block, with a 1-based `block_position`.

    All-null blocks are dropped. `value_types` maps the field names in a block to their SQL types.
    """
    escaped_cols = iter(
        name.replace("`", "``") for name in wide_df.columns if name not in index_cols
    )
    blocks = [
        f"struct({', '.join(f'`{next(escaped_cols)}` AS `{v}`' for v in value_types)})"
        for _ in metrics
    ]
    block_type = ", ".join(
        f"`{value}`: {sql_type}" for value, sql_type in value_types.items()
    )
    block_array_sql = f"CAST(array({', '.join(blocks)}) AS ARRAY<STRUCT<{block_type}>>)"
    return (
        wide_df.select(
            *index_cols, F.expr(f"posexplode({block_array_sql}) AS (_number, _block)")
        )
        .where(" OR ".join(f"_block.`{value}` IS NOT NULL" for value in value_types))
        .select(
            *index_cols,
            F.get(typed_literal(list(metrics), "array<string>"), "_number").alias(
                metric_col
            ),
            F.expr("_number + 1L AS block_position"),
            "_block.*",
        )
    )

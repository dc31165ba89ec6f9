"""Progress per series, checkpointed beside its history table so that a run only sorts newly added rows."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gainboard.operators.players import join_players
from gainboard.operators.series import series_progress
from gainboard.schema import PLAYERS, MetricFamily
from gainboard.sources import files
from gainboard.sources.scratch import materialize, materialize_if_large
from gainboard.sources.store import TableStore

_VERSION_PATTERN = re.compile(r"/version-(\d+)-(\d+)(?=,|}$)")
# `entry` is the row number among roster rows with the same id, and is null for players not yet on the roster.
_ROSTER_COLUMNS = ["rsn", "team", "entry"]


def kept_progress(store: TableStore, family: MetricFamily) -> DataFrame:
    """Return the `compute_player_progress` result for a family's full history, incrementally where possible.

    The result is checkpointed atomically in the table's `_progress` folder, keyed by table and roster version.
    Older checkpoints are retained until their owner expires them. Without a checkpoint, the full history is read.
    """
    spark, store = store.spark, store.for_one_run()
    history = store.table(family.table)
    checkpoint_dir = f"{history.path}/_progress"
    current_versions = (history.version(), store.table(PLAYERS).version())
    saved_versions = (
        tuple(map(int, versions))
        for versions in _VERSION_PATTERN.findall(files.listing(spark, checkpoint_dir))
    )
    last_versions = max(
        (versions for versions in saved_versions if versions <= current_versions),
        default=None,
    )

    def get_checkpoint_path(versions: tuple[int, int]) -> str:
        return f"{checkpoint_dir}/version-{versions[0]}-{versions[1]}"

    if last_versions != current_versions:
        has_series_keys = F.isnotnull("player_id") & F.isnotnull(family.metric)
        readings = store.read(family.table).where(has_series_keys)
        new_batches = last_versions and history.added_since(last_versions[0])
        if new_batches is None:
            progress = series_progress(readings, family.series, family.measures)
        else:
            previous_progress = (
                spark.read.parquet(get_checkpoint_path(last_versions))
                .where("coalesce(entry, 1) = 1")
                .drop(*_ROSTER_COLUMNS)
            )
            new_readings = (
                history.read_batch(*new_batches)
                .select(readings.columns)
                .where(has_series_keys)
            )
            progress = _update_progress_incrementally(
                previous_progress, new_readings, readings, family
            )
        roster = store.read(PLAYERS).withColumn(
            "entry", F.row_number().over(Window.partitionBy("id").orderBy("rsn"))
        )
        staging_dir = files.create_staging_folder(
            spark, get_checkpoint_path(current_versions)
        )
        writer = join_players(progress, roster, _ROSTER_COLUMNS, how="left").write.mode(
            "append"
        )
        # Counters and gains have high cardinality, so dictionary encoding only adds overhead.
        writer.option("parquet.enable.dictionary", "false").parquet(staging_dir)
        files.rename(spark, staging_dir, get_checkpoint_path(current_versions))
    return (
        spark.read.parquet(get_checkpoint_path(current_versions))
        .where("entry IS NOT NULL")
        .drop("entry")
    )


def _update_progress_incrementally(
    previous_progress: DataFrame,
    new_readings: DataFrame,
    readings: DataFrame,
    family: MetricFamily,
) -> DataFrame:
    """Compute progress over all `readings` by merging `new_readings` into `previous_progress`.

    A series is fully recomputed if it has late-arriving data: a new reading that isn't later than all existing ones.
    """
    keys = list(family.series)
    # Readings with a null timestamp sort first.
    min_created_date = F.expr(
        "if(any(created_date IS NULL), NULL, min(created_date))"
    ).alias("oldest")
    overlap_condition = "(last_date < oldest) IS NOT TRUE"
    global_min_date = F.lit(
        new_readings.agg(min_created_date.cast("string")).first()[0]
    ).cast("timestamp_ntz")
    overlapping = (
        previous_progress.withColumn("oldest", global_min_date)
        .where(overlap_condition)
        .drop("oldest")
    )
    if not overlapping.isEmpty():
        late_series = materialize(
            overlapping.join(new_readings.groupBy(keys).agg(min_created_date), keys)
            .where(overlap_condition)
            .select(keys)
        )
        new_readings = materialize_if_large(
            new_readings.join(late_series, keys, "left_anti").union(
                readings.join(late_series, keys, "left_semi")
            )
        )
        previous_progress = previous_progress.join(late_series, keys, "left_anti")
    return series_progress(
        new_readings, keys, family.measures, earlier=previous_progress
    )

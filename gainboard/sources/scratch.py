"""Materialize intermediate results in shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession

from gainboard.sources.files import create_temporary_folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_run_folders: dict[tuple[str, str], str] = {}
_run_folders_lock = threading.Lock()


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path that is accessible to all executors and deleted on application exit.

    The path is under `spark.checkpoint.dir`, which may be unset only in local mode.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir and not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    parent = checkpoint_dir or f"file://{tempfile.gettempdir()}"
    key = (sc.applicationId, parent)
    with _run_folders_lock:
        if key not in _run_folders:
            _run_folders[key] = create_temporary_folder(spark, parent)
    return f"{_run_folders[key]}/{prefix}-{uuid.uuid4().hex}"


def is_small(rows: DataFrame) -> bool:
    """Return whether the total input size of `rows` is within the broadcast threshold. Triggers no Spark job."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    # Count each table once, even if the plan scans it multiple times.
    table_sizes = {
        (leaf.semanticHash(), int(leaf.stats().sizeInBytes()))
        for leaf in map(leaves.apply, range(leaves.size()))
    }
    return (
        sum(size for _, size in table_sizes)
        <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def materialize(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Compute `rows` once and truncate lineage. Unlike a checkpoint, Parquet offers size statistics and pruning."""
    spark = rows.sparkSession
    path = scratch_path(spark, "step")
    rows.write.parquet(path, compression=compression)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_if_large(rows: DataFrame) -> DataFrame:
    """Materialize an expensive result unless it is small, so operators that sample it don't recompute it."""
    return rows if is_small(rows) else materialize(rows)


def materialize_as_local_relation(rows: DataFrame) -> DataFrame:
    """Collect a result of bounded size to the driver and embed it in the plan as a local relation."""
    spark = rows.sparkSession
    local_jdf = spark._jsparkSession.createDataFrame(
        rows._jdf.collectAsList(), rows._jdf.schema()
    )
    return DataFrame(local_jdf, spark)

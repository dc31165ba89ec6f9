"""Spark helpers shared by several operators."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from contextlib import contextmanager, suppress

import numpy as np
import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from gainboard.llm.arrays import compress_array, decompress_array
from gainboard.llm.text import iter_text_slices
from gainboard.sources import files
from gainboard.sources.scratch import materialize

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

# Counters are summed in fixed-size sections, first within each group of tasks and then globally.
COUNTERS_PER_SECTION = 1 << 17
_TASKS_PER_SUBTOTAL = 256


def store(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Materialize a DataFrame to shared storage and clean up its shuffle files.

    Downstream steps read the stored files, so the result survives executor loss.
    """
    with _enable_shuffle_cleanup(rows.sparkSession):
        return materialize(rows, compression)


def collect(rows: DataFrame) -> list[Row]:
    """Collect a result of bounded size to the driver and clean up its shuffle files."""
    with _enable_shuffle_cleanup(rows.sparkSession):
        return rows.select("*").collect()


def read_or_materialize(
    spark: SparkSession, path: str, compute_fn: Callable[[], DataFrame]
) -> DataFrame:
    """Read the table at `path`, first computing and atomically writing it if it doesn't exist."""
    if not files.exists(spark, path):
        df = compute_fn()
        staging_path = files.create_staging_folder(spark, path)
        with _enable_shuffle_cleanup(spark):
            df.write.mode("append").parquet(staging_path)
        files.rename(spark, staging_path, path)
    return spark.read.parquet(path)


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def release_transfers(spark: SparkSession) -> None:
    """Free finished jobs' broadcast tables and result buffers, which Spark only releases after a JVM GC."""
    spark._jvm.System.gc()
    _trim_native_heap(spark)


def _trim_native_heap(spark: SparkSession) -> None:
    """Return freed off-heap memory to the OS, like `jcmd System.trim_native_heap`. The process retains it otherwise."""
    jvm = spark._jvm
    arguments = spark.sparkContext._gateway.new_array(jvm.Object, 4)
    arguments[0] = jvm.javax.management.ObjectName(
        "com.sun.management:type=DiagnosticCommand"
    )
    arguments[1] = "systemTrimNativeHeap"
    # Use reflection: the implementing class isn't exported, so its methods can't be called directly.
    methods = jvm.Class.forName("javax.management.MBeanServer").getMethods()
    invoke_method = next(method for method in methods if method.getName() == "invoke")
    # Not every JVM supports this command.
    with suppress(Py4JJavaError):
        invoke_method.invoke(
            jvm.java.lang.management.ManagementFactory.getPlatformMBeanServer(),
            arguments,
        )


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to 4 MB unless the session already sets a size.

    Several copies of each batch are held off-heap, and Spark's default suits much shorter rows.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, "4m")


def row_struct() -> Column:
    """Pack all columns into a `row` struct to avoid collisions with temporary columns. Unpack with `row.*`."""
    return F.struct("*").alias("row")


def broadcast_with_class(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object of bounded size along with its class, which executors may not have installed."""

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def aggregate_text_counters(
    docs_df: DataFrame,
    num_counters: int,
    update_fn: Callable[[np.ndarray, pa.Array], None],
    finalize_fn: Callable[[np.ndarray], np.ndarray] = np.asarray,
) -> np.ndarray:
    """Aggregate all texts in `docs_df` into `num_counters` counters using `update_fn(counters, texts)`.

    Executors sum the per-task counters and apply `finalize_fn` to each section of `COUNTERS_PER_SECTION`
    totals. Only the final result is collected, and its size is independent of the corpus.
    """
    schema = "section int, counters binary"

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = np.zeros(num_counters, np.int64)
        for batch in batches:
            for text_slice in iter_text_slices(batch["text"]):
                update_fn(counters, batch["text"][text_slice])
        for start in range(0, num_counters, COUNTERS_PER_SECTION):
            if counters[start : start + COUNTERS_PER_SECTION].any():
                yield _build_section_batch(
                    start // COUNTERS_PER_SECTION,
                    counters[start : start + COUNTERS_PER_SECTION],
                )

    def sum_section(batches: Iterator[pa.RecordBatch]) -> tuple[int, np.ndarray]:
        section, counters = 0, 0
        for batch in batches:
            section = batch["section"][0].as_py()
            counters = sum(
                (
                    decompress_array(compressed.as_py(), np.int64)
                    for compressed in batch["counters"]
                ),
                counters,
            )
        return section, counters

    def aggregate_partial(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield _build_section_batch(*sum_section(batches))

    def aggregate_final(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        section, counters = sum_section(batches)
        yield _build_section_batch(section, finalize_fn(counters))

    sections_df = (
        docs_df.select("text")
        .mapInArrow(count_partition, schema)
        .withColumn("tasks", F.floor(F.spark_partition_id() / _TASKS_PER_SUBTOTAL))
        .groupBy("section", "tasks")
        .applyInArrow(aggregate_partial, schema)
        .groupBy("section")
        .applyInArrow(aggregate_final, schema)
    )
    result = np.zeros(num_counters, finalize_fn(np.zeros(0, np.int64)).dtype)
    for section, compressed in sections_df.collect():
        result[
            section * COUNTERS_PER_SECTION : (section + 1) * COUNTERS_PER_SECTION
        ] = decompress_array(bytes(compressed), result.dtype)
    return result


def _build_section_batch(section: int, counters: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "section": pa.array([section], pa.int32()),
            "counters": [compress_array(counters)],
        }
    )

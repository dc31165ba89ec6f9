"""Write results as Parquet or CSV, and read them back in write order."""

from __future__ import annotations

import re
import uuid
from collections.abc import Mapping
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gainboard.sources import files
from gainboard.sources.scratch import scratch_path

FORMATS = ("parquet", "csv")

# Lossless, spreadsheet-compatible CSV: quotes are doubled and leading and trailing whitespace is preserved.
# A null is written as an empty field, and an empty string as a pair of quotes.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def write_report(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write `df` to `path`, preserving sort order and overwriting any previous output.

    An overwrite is staged in a sibling folder and renamed into place once complete. The previous output
    moves to `_<name>.replaced-*` and is retained until its owner expires it. Raises `FileExistsError` if
    `path` contains anything other than Spark output files.
    """
    if fmt not in FORMATS:
        raise ValueError(f"the format must be one of {FORMATS}, not {fmt!r}")
    spark = df.sparkSession
    options = {**CSV_OPTIONS, "lineSep": "\n"} if fmt == "csv" else {}
    writer = df.write.format(fmt).options(**options)
    if not files.exists(spark, path):
        writer.save(path)
        return
    if _has_non_spark_files(spark, path):
        raise FileExistsError(f"{path} is not an earlier output, and won't be replaced")
    staging_path = files.create_staging_folder(spark, path)
    writer.mode("append").save(staging_path)
    files.rename(spark, path, files.make_hidden_sibling_path(spark, path, "replaced"))
    files.rename(spark, staging_path, path)


def _has_non_spark_files(spark: SparkSession, path: str) -> bool:
    if files.is_file(spark, path):
        return True
    names = (
        child_path.rsplit("/", 1)[-1] for child_path in files.glob(spark, f"{path}/*")
    )
    return not all(
        name.startswith(("part-", "_SUCCESS", "_temporary")) for name in names
    )


def read_report(
    spark: SparkSession, path: str, schema: StructType | str, fmt: str = "parquet"
) -> DataFrame:
    """Read files in the `write_report` format. A CSV header must match the schema's columns in order."""
    reader = spark.read.format(fmt).schema(schema)
    if fmt == "csv":
        # An empty field is null for any `nullValue`; the default would also turn a quoted "" into null.
        reader = reader.options(
            **CSV_OPTIONS,
            multiLine=True,
            enforceSchema=False,
            mode="FAILFAST",
            nullValue=uuid.uuid4().hex,
        )
    return reader.load(path)


def publish(
    df: DataFrame,
    path: str | None = None,
    fmt: str = "parquet",
    position: str | None = None,
) -> DataFrame:
    """Write `df` and return a DataFrame over the written files. `path` defaults to a scratch path.

    If `position` is set, add a column of that name with the 1-based row number in file order.
    """
    spark = df.sparkSession
    path = path or scratch_path(spark, "output")
    write_report(df, path, fmt)
    written_df = read_report(spark, path, df.schema, fmt)
    return _with_file_position(written_df, fmt, position) if position else written_df


def _with_file_position(
    written_df: DataFrame, fmt: str, position_col: str
) -> DataFrame:
    if fmt == "csv":
        # Multiline CSV is not splittable, so each file is read sequentially.
        numbered_df = with_prefix_sums(
            written_df, {position_col: F.lit(1)}, F.monotonically_increasing_id()
        )
        return numbered_df.withColumn(position_col, F.col(position_col) + 1)
    df = written_df.selectExpr(
        "*", "_metadata.file_name AS _file", "_metadata.row_index AS _line"
    )
    df = _with_file_offsets(df, {position_col: F.lit(1)})
    return df.withColumn(position_col, F.expr(f"`{position_col}` + _line + 1")).drop(
        "_file", "_line"
    )


def with_prefix_sums(
    written_df: DataFrame,
    value_exprs: Mapping[str, Column],
    row_index: Column | None = None,
) -> DataFrame:
    """Add the exclusive prefix sum of each integer expression, in the order the rows were written.

    `row_index` orders the rows within a file and defaults to Parquet's `_metadata.row_index`.
    """
    row_index = F.col("_metadata.row_index") if row_index is None else row_index
    df = written_df.withColumns(
        {"_file": F.col("_metadata.file_name"), "_line": row_index}
    )
    preceding_rows = (
        Window.partitionBy("_file")
        .orderBy("_line")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_sums = {
        name: F.col(name) + F.coalesce(F.sum(expr).over(preceding_rows), F.lit(0))
        for name, expr in value_exprs.items()
    }
    return (
        _with_file_offsets(df, value_exprs)
        .withColumns(prefix_sums)
        .drop("_file", "_line")
    )


def _with_file_offsets(df: DataFrame, value_exprs: Mapping[str, Column]) -> DataFrame:
    """Add the sum of each expression over all files preceding the row's `_file`."""
    if len(df.inputFiles()) <= 1:
        return df.withColumns(dict.fromkeys(value_exprs, F.expr("0L")))
    # Safe to collect: one row per file, no more than the file listing already held for query planning.
    file_totals = df.groupBy("_file").agg(*map(F.sum, value_exprs.values())).collect()
    file_totals.sort(key=lambda row: _parse_part_file_number(row[0]))
    offsets = {"_file": pa.array([row[0] for row in file_totals], pa.string())}
    for index, name in enumerate(value_exprs, start=1):
        running_totals = accumulate((row[index] for row in file_totals), initial=0)
        offsets[name] = pa.array(list(running_totals)[:-1], pa.int64())
    return df.join(
        F.broadcast(df.sparkSession.createDataFrame(pa.table(offsets))), "_file"
    )


def _parse_part_file_number(file_name: str) -> tuple[int, ...]:
    """Parse the task number and the per-task file counter from a part file name."""
    return tuple(map(int, re.match(r"part-(\d+)-.*[-.]c(\d+)\.", file_name).groups()))

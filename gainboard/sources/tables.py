"""Locate a table in a data folder and read it with its declared schema.

A data folder stores each table in one of these formats:

    <name>.parquet      any table, as a single file or a folder of files
    <name>/             a store table, or a landing folder of JSON Lines documents
    <name>.csv          the manually maintained rates, exported from a spreadsheet
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from gainboard.schema import FAMILIES, MetricFamily, Table
from gainboard.sources import files
from gainboard.sources.documents import DOCUMENT_KINDS, read_landed
from gainboard.sources.store import TableStore, nan_as_null


def read_file(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Read a table from Parquet, or from CSV with a header if the path ends in `.csv`."""
    reader = spark.read.schema(table.ddl)
    if path.endswith(".csv"):
        strict_reader = reader.options(
            header=True, enforceSchema=False, mode="FAILFAST", escape='"'
        )
        return nan_as_null(strict_reader.csv(path), table)
    return nan_as_null(reader.parquet(path), table)


def scan_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a table from a data folder, detecting its storage format."""
    store = TableStore(spark, data_dir)
    if store.holds(table):
        return store.read(table)
    table_path = f"{store.location}/{table.name}"
    for path in (f"{table_path}.parquet", f"{table_path}.csv"):
        if files.exists(spark, path):
            return read_file(spark, path, table)
    for kind in DOCUMENT_KINDS:
        if kind.envelope is table and files.exists(spark, table_path):
            return read_landed(spark, table_path, kind)
    raise FileNotFoundError(f"{data_dir} has no table {table.name}")


def scan_history(
    spark: SparkSession, data_dir: str, families: Iterable[MetricFamily] = FAMILIES
) -> dict[MetricFamily, DataFrame]:
    """Read the history table for each metric family."""
    return {family: scan_table(spark, data_dir, family.table) for family in families}

"""Initialize a store and load rows that already have ids."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gainboard.schema import STORED_TABLES, MetricFamily, Table
from gainboard.session import run_concurrently
from gainboard.sources.scratch import scratch_path
from gainboard.sources.store import TableStore
from gainboard.sources.tables import scan_table

# Ingest batch numbers start at 1.
MIGRATION_BATCH = 0


def create_scratch_store(spark: SparkSession, data_dir: str) -> TableStore:
    """Create a scratch store that uses the tables in `data_dir` as a read-only base."""
    return TableStore(spark, scratch_path(spark, "store")).create(base=data_dir)


def load_rows(store: TableStore, table: Table, batch: int, rows: DataFrame) -> None:
    """Append rows with preassigned ids, rejecting the whole batch if any id would be duplicated.

    This must be the table's latest batch, or ingest would miss these ids when assigning new ones.
    """
    if batch < max(store.table(table).batches(), default=batch):
        raise ValueError(f"{table.name} already has batches after {batch}")
    existing_rows = store.read_with_layout(table).where(
        f"batch IS DISTINCT FROM {batch}"
    )
    # Ids are mostly consecutive, so aggregating to one bitmask per 64 ids shuffles far fewer rows.
    collision = (
        existing_rows.select("id")
        .unionByName(rows.select("id"))
        .where("id IS NOT NULL")
        .groupBy(F.expr("id & -64 AS block"))
        .agg(
            F.expr(
                "count(*) > bit_count(bit_or(shiftleft(1L, int(id & 63)))) AS repeats"
            )
        )
        .where("repeats")
        .first()
    )
    if collision:
        first_id = collision.block
        last_id = collision.block + 63
        raise ValueError(
            f"{table.name} would hold an id between {first_id} and {last_id} twice"
        )
    store.append(table, batch, rows)


def migrate(store: TableStore, data_dir: str) -> TableStore:
    """Create the store's tables and load them from `data_dir`. Idempotent, even after an interrupted run."""
    store.create()

    def copy_table(table: Table) -> None:
        if MIGRATION_BATCH not in store.table(table).batches():
            load_rows(
                store, table, MIGRATION_BATCH, scan_table(store.spark, data_dir, table)
            )

    run_concurrently(store.spark, copy_table, STORED_TABLES)
    return store


def describe_store(store: TableStore) -> DataFrame:
    """Return the data type, row count and null count for each column of each stored table."""

    def profile_table(table: Table) -> DataFrame:
        rows = store.read(table)
        stats_sql = ", ".join(
            f"struct('{name}' AS column_name, {position}L AS column_position,"
            f" '{sql_type}' AS data_type, count(*) AS row_count,"
            f" count(*) - count(`{name}`) AS null_count)"
            for position, (name, sql_type) in enumerate(rows.dtypes, start=1)
        )
        profile = rows.selectExpr(f"array({stats_sql}) AS columns")
        return profile.selectExpr(f"'{table.name}' AS table_name", "inline(columns)")

    return reduce(DataFrame.unionByName, map(profile_table, STORED_TABLES))


def describe_days(store: TableStore, family: MetricFamily) -> DataFrame:
    """Return summary statistics per ingest day and batch, to reconcile a load against its source."""
    return (
        store.read_with_layout(family.table)
        .groupBy("ingest_day", "batch")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("player_id").alias("players"),
            F.min("id").alias("min_id"),
            F.max("id").alias("max_id"),
            F.sum(family.counter).alias(f"{family.counter}_sum"),
        )
    )


def create_tables(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Migrate the roster and history into a store, then reopen it and profile its tables."""
    location = location or scratch_path(spark, "store")
    migrate(TableStore(spark, location), data_dir)
    return describe_store(TableStore(spark, location).create())

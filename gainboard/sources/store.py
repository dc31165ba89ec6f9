"""Table storage for the roster, the four history tables and a log of every ingested document.

    <location>/players/, skilling/, bossing/, clues/, player_stats/
    <location>/competition_intake/, player_intake/      accepted and quarantined documents
    <location>/rates/                                   the hourly rates, if saved to the store
    <location>/archive/                                 a separate store for archived players

History is partitioned by `ingest_day`. Each table supports one writer at a time.
"""

from __future__ import annotations

import copy
import json
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gainboard.schema import HISTORY_TABLES, RATES, STORED_TABLES, Table
from gainboard.sources import files
from gainboard.sources.batches import BatchTable, CommitListings
from gainboard.sources.documents import DOCUMENT_KINDS, DocumentKind

_TABLE_METADATA_FILE = "_table.json"
# Marker file in a table's commit log that tells a stream to start with the base rows.
_CREATED = "created"
_COMMITS_PER_BATCH = 1000
_LAYOUT = {"layout": "commits"}


def nan_as_null(df: DataFrame, table: Table, *extra_exprs: str) -> DataFrame:
    """Select the table's columns, replacing NaN with null."""
    return df.selectExpr(
        *(
            (
                f"nanvl(`{name}`, NULL) AS `{name}`"
                if sql_type == "double"
                else f"`{name}`"
            )
            for name, sql_type in table.columns.items()
        ),
        *extra_exprs,
    )


def read_file_stream(
    spark: SparkSession, pattern: str, table: Table, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a table's rows from the Parquet files that arrive under a path or glob pattern."""
    reader = spark.readStream.schema(table.ddl).option("recursiveFileLookup", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return nan_as_null(reader.parquet(pattern), table)


@dataclass(frozen=True)
class ChangeFeed:
    """A stream of commit events (`notices`) and a function (`rows`) that loads the data for each micro-batch."""

    notices: DataFrame
    rows: Callable[[DataFrame], DataFrame]


class TableStore:
    """A collection of tables under one root location."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self.location = location.rstrip("/")
        self._listings: CommitListings | None = None

    def for_one_run(self) -> TableStore:
        """Return a view that caches each table's commit listing and afterwards sees only its own new commits."""
        view = copy.copy(self)
        view._listings = {}
        return view

    def create(self, base: str | None = None) -> TableStore:
        """Create any missing tables. Existing tables are validated and left unchanged.

        `base` is another store or a folder of `<table>.parquet`. New tables reference its rows
        in place, without copying or modifying them. It must not be appended to afterwards.
        """
        for table in STORED_TABLES:
            self._define(table, base)
        return self

    def keep_rates(self, rates_df: DataFrame) -> None:
        """Overwrite the store's rates table, which takes precedence over a `rates.csv` in the store."""
        self.replace(RATES, rates_df)
        self._define(RATES, base=None)

    @property
    def archive(self) -> TableStore:
        return TableStore(self.spark, f"{self.location}/archive")

    def last_archived_id(self, table: Table) -> int:
        """Return the table's maximum archived ID, or 0 if there is none. New rows must use higher IDs."""
        base = self._base_of(table)
        base_max_id = base.last_archived_id(table) if base and base.holds(table) else 0
        if not self.archive.holds(table):
            return base_max_id
        return max(
            base_max_id,
            self.archive.read(table).selectExpr("coalesce(max(id), 0)").first()[0],
        )

    def holds(self, table: Table) -> bool:
        return files.exists(self.spark, self._definition_path(table))

    def table(self, table: Table) -> BatchTable:
        """Return the `BatchTable` that stores a table's batches."""
        path = f"{self.location}/{table.name}"
        if table in HISTORY_TABLES:
            columns = {**table.columns, "doc_seq": "bigint", "ingest_day": "date"}
            return BatchTable(
                self.spark, path, columns, ["ingest_day"], listings=self._listings
            )
        return BatchTable(self.spark, path, table.columns, listings=self._listings)

    def intake(self, kind: DocumentKind) -> BatchTable:
        """Return the table of ingested documents, partitioned into `status=accepted` and `status=quarantined`."""
        columns = {
            **kind.envelope.columns,
            "deliveries": "bigint",
            "reason": "string",
            "player_id": "bigint",
            "created_date": "timestamp_ntz",
            "body": kind.body,
            "status": "string",
        }
        path = f"{self.location}/{kind.name}_intake"
        return BatchTable(
            self.spark,
            path,
            columns,
            ["status"],
            ranged_by="doc_seq",
            listings=self._listings,
        )

    def read(self, table: Table) -> DataFrame:
        """Read all rows of a table, with its declared columns."""
        return self.read_with_layout(table).select(*table.columns)

    def read_with_layout(self, table: Table) -> DataFrame:
        """Read a table with its `batch` column and, for history tables, `ingest_day` and the source `doc_seq`.

        Filters on batch or day use partition pruning. Base rows have a null batch.
        """
        return self._with_base(table, self.table(table).read())

    def watch(
        self, *tables: Table, combine: Callable[..., DataFrame] = lambda df: df
    ) -> ChangeFeed:
        """Return a change feed of existing rows, then each committed batch, for `runner.start_incremental_merge`.

        A resubmitted batch is redelivered. `combine` builds a single DataFrame from multiple tables.
        """
        reader = self.spark.readStream.option("maxFilesPerTrigger", _COMMITS_PER_BATCH)
        commit_streams = (
            reader.text(self._commits_path(t)).withColumn("name", F.lit(t.name))
            for t in tables
        )

        def read_table_changes(
            table: Table, events: list[tuple[str, str]]
        ) -> DataFrame:
            table_events = {text for text, name in events if name == table.name}
            view = self.for_one_run()
            df = view.table(table).read_batch(
                *(int(text) for text in table_events if text.isdigit())
            )
            return (
                view._with_base(table, df) if _CREATED in table_events else df
            ).select(*table.columns)

        def read_changes(batch_df: DataFrame) -> DataFrame:
            events = batch_df.collect()
            return combine(*(read_table_changes(table, events) for table in tables))

        return ChangeFeed(reduce(DataFrame.union, commit_streams), read_changes)

    def append(self, table: Table, batch_id: int, df: DataFrame) -> None:
        """Append `df` as a batch. Resubmitting a batch overwrites only that batch's rows.

        A null in a required column fails the write, and no part of the batch is committed.
        """
        self.table(table).append(
            batch_id, _to_storage_schema(_enforce_not_null(df, table), table)
        )

    def replace(self, table: Table, df: DataFrame) -> None:
        """Atomically overwrite the table with `df`."""
        self.table(table).replace(
            self.next_batch(), _to_storage_schema(_enforce_not_null(df, table), table)
        )

    def generation(self, table: Table) -> int:
        """Return the number of times the table has been overwritten."""
        return max(self.table(table).generations().values(), default=0)

    def next_batch(self) -> int:
        """Return a batch ID greater than any used in the store."""
        tables = [
            *map(self.table, (*STORED_TABLES, RATES)),
            *map(self.intake, DOCUMENT_KINDS),
        ]
        return 1 + max(
            (batch_id for table in tables for batch_id in table.batches()), default=0
        )

    def _define(self, table: Table, base: str | None) -> None:
        if self.holds(table):
            self._checked_definition(table)
            return
        metadata = {
            "schema": table.ddl,
            "base": base and files.qualify_path(self.spark, base),
        }
        marker_path = f"{self._commits_path(table)}/{_CREATED}"
        if not files.exists(self.spark, marker_path):
            files.write_text_atomic(self.spark, marker_path, _CREATED)
        files.write_text_atomic(
            self.spark,
            self._definition_path(table),
            json.dumps({**metadata, **_LAYOUT}),
        )

    def _with_base(self, table: Table, df: DataFrame) -> DataFrame:
        base = self._base_of(table)
        if base is None or self.generation(table):
            return df
        if base.holds(table):
            base_df = base.read(table)
        else:
            base_df = self.spark.read.schema(table.ddl).parquet(
                f"{base.location}/{table.name}.parquet"
            )
        return _to_storage_schema(base_df, table).unionByName(
            df, allowMissingColumns=True
        )

    def _commits_path(self, table: Table) -> str:
        return f"{self.location}/{table.name}/commits"

    def _definition_path(self, table: Table) -> str:
        return f"{self.location}/{table.name}/{_TABLE_METADATA_FILE}"

    def _base_of(self, table: Table) -> TableStore | None:
        base = self._checked_definition(table)["base"]
        return TableStore(self.spark, base) if base else None

    def _checked_definition(self, table: Table) -> dict:
        if not self.holds(table):
            raise FileNotFoundError(
                f"{self.location} is not a store: it has no table {table.name}"
            )
        metadata = json.loads(files.read_text(self.spark, self._definition_path(table)))
        if metadata["schema"] != table.ddl:
            raise ValueError(
                f"{table.name} is stored with another schema: {metadata['schema']}"
            )
        if not metadata.items() >= _LAYOUT.items():
            raise ValueError(
                f"{table.name} is stored in an earlier layout, which has no record of its commits"
            )
        return metadata


def _to_storage_schema(df: DataFrame, table: Table) -> DataFrame:
    if table not in HISTORY_TABLES:
        return nan_as_null(df, table)
    doc_seq_expr = "doc_seq" if "doc_seq" in df.columns else "bigint(NULL) AS doc_seq"
    return nan_as_null(df, table, doc_seq_expr, "date(created_date) AS ingest_day")


def _enforce_not_null(df: DataFrame, table: Table) -> DataFrame:
    return df.withColumns(
        {
            name: F.coalesce(
                name, F.raise_error(f"{table.name}.{name} must not be null")
            )
            for name in table.required
        }
    )

"""Incrementally maintain each series' latest value, delta and cumulative gain without rescanning history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gainboard.operators.ordered import OrderedGroups
from gainboard.operators.series import delta_col, zero_float_noise
from gainboard.operators.skew import join_lookup
from gainboard.schema import READING_ORDER, Table
from gainboard.sources.batches import BatchTable, KeyedTable, CommitListings
from gainboard.sources.scratch import materialize, materialize_if_large
from gainboard.sources.store import nan_as_null

# Sentinel version for incoming readings. Any stored version takes precedence during deduplication,
# so a redelivered reading is a no-op.
_INCOMING_BATCH = -1
# The ledger is partitioned by a hash of the first key. Changing the bucket count requires a new location.
LEDGER_BUCKETS = 8
DAY_NUMBER = "unix_date(date(created_date))"


class ProgressTracker:
    """Maintains one state row per series, equivalent to `series_progress` over all rows merged so far.

    A separate ledger stores each reading with its predecessor's values. An in-order reading needs
    only the state row of its series. A late-arriving reading takes its predecessor's values from
    the next ledger entry, which is then rewritten with corrected values. The ledger is therefore
    scanned only for late readings, pruned to their buckets and to batches with data on or after their day.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        table: Table,
        keys: Sequence[str],
        measures: Sequence[str],
    ) -> None:
        self.location = location
        self.table = table
        self.keys = list(keys)
        self.measures = list(measures)
        self._listings: CommitListings = {}

        def build_schema(names: Sequence[str], *prefixes: str) -> dict[str, str]:
            return {
                prefix + name: table.columns[name]
                for name in names
                for prefix in prefixes
            }

        self._ledger = BatchTable(
            spark,
            f"{location}/ledger",
            {
                **build_schema([*keys, *READING_ORDER], ""),
                **build_schema(measures, "", "previous_", "old_delta_"),
                "is_new": "boolean",
                "is_latest": "boolean",
                "bucket": "int",
            },
            ["bucket"],
            ranged_by=DAY_NUMBER,
            listings=self._listings,
        )
        self._progress = KeyedTable(
            spark,
            f"{location}/progress",
            {
                **build_schema(keys, ""),
                **build_schema(measures, "", "delta_", "cumulative_"),
                "readings": "bigint",
                "last_id": "bigint",
                "created_date": "timestamp_ntz",
            },
            keys,
            listings=self._listings,
        )

    def read(self) -> DataFrame:
        """Return the current state, one row per series.

        Each measure has its latest value and `delta_` and `cumulative_` columns. These are followed by
        the `readings` count and the `last_id` and `created_date` of the latest reading.
        """
        self._listings.clear()
        return zero_float_noise(self._progress.read(), self.measures)

    def read_after(
        self, batch_id: int, needed_for: DataFrame | None = None
    ) -> DataFrame:
        """Return the state as of `batch_id`. If `needed_for` is given, rows not matching its keys may be pruned."""
        return zero_float_noise(
            self._progress.read(batch_id + 1, needed_for), self.measures
        )

    def changes(self, batch_id: int) -> DataFrame:
        """Return the readings that a batch inserted (`is_new`) or whose predecessor it changed.

        `delta_<measure>` replaces `old_delta_<measure>`, which is 0 for a new reading.
        """
        return self._with_deltas(self._ledger.read_batch(batch_id))

    def changes_through(self, batch_id: int, from_day: int | None = None) -> DataFrame:
        """Return the `changes` of all batches up to and including `batch_id`, with a `batch` column.

        If `from_day` (a `DAY_NUMBER`) is given, batches with no data on or after that day are skipped.
        """
        return self._with_deltas(
            self._ledger.read(before=batch_id + 1, reaching=from_day)
        )

    def merge(self, batch_id: int, batch_df: DataFrame) -> None:
        """Merge a batch of readings, which may be arbitrarily late. Replaying a batch is a no-op."""
        self._listings.clear()
        if self._progress.has_batch(batch_id):
            return
        readings = nan_as_null(batch_df, self.table).dropna(subset=self.keys)
        readings = readings.select(*self.keys, *READING_ORDER, *self.measures)
        self._ledger.append(
            batch_id,
            self._entries(batch_id, readings).withColumn("bucket", self._bucket()),
        )
        self._progress.upsert(batch_id, self._touched_series(batch_id))

    def _bucket(self) -> Column:
        return F.pmod(
            F.hash(F.col(self.keys[0]).cast(self.table.columns[self.keys[0]])),
            LEDGER_BUCKETS,
        )

    def _with_deltas(self, entries: DataFrame) -> DataFrame:
        return entries.withColumns({f"delta_{m}": delta_col(m) for m in self.measures})

    def _no_values(self) -> str:
        return f"if(false, struct({', '.join(self.measures)}), NULL)"

    def _entries(self, batch_id: int, readings: DataFrame) -> DataFrame:
        """Order incoming readings with their stored neighbours and return the new or changed ledger entries."""
        df = readings.selectExpr(
            "*", f"{self._no_values()} AS old", f"{_INCOMING_BATCH}L AS version"
        )
        if self._ledger.current(before=batch_id):
            stored_neighbours = materialize_if_large(self._around(batch_id, readings))
            df = df.unionByName(stored_neighbours)
        first_stored_expr = f"if(version = {_INCOMING_BATCH}, NULL, struct(created_date, id, -version, old))"
        with_previous = (
            OrderedGroups.of(df, self.keys, [*READING_ORDER, "version"])
            .totals(first_stored=(F.min, F.expr(first_stored_expr)))
            .neighbours(following={"next_id": "id"})
            .where("next_id IS DISTINCT FROM id")
            .neighbours(previous={"before": F.struct(*self.measures)})
            .rows.selectExpr(
                "*",
                "coalesce(before, first_stored.old) AS previous",
                f"version = {_INCOMING_BATCH} AS is_new",
                "next_id IS NULL AS is_latest",
            )
        )
        previous_changed = " OR ".join(
            f"previous.{m} IS DISTINCT FROM old.{m}" for m in self.measures
        )
        derived_exprs = (
            expr
            for m in self.measures
            for expr in (
                f"previous.{m} AS previous_{m}",
                f"coalesce({m} - old.{m}, 0) AS old_delta_{m}",
            )
        )
        return with_previous.where(f"is_new OR {previous_changed}").selectExpr(
            "*", *derived_exprs
        )

    def _around(self, batch_id: int, readings: DataFrame) -> DataFrame:
        """Return the stored readings that may be adjacent to the incoming ones.

        For each affected series, return all readings at or after its earliest incoming reading, with their
        predecessor's values in `old`. If there are none, return the latest stored reading with a null `old`.
        """
        earliest_incoming = readings.groupBy(*self.keys).agg(
            F.expr("min(struct(created_date, id)) AS start")
        )
        last_readings = self._progress.read(
            before=batch_id, needed_for=readings
        ).selectExpr(*self.keys, "created_date", "last_id AS id", *self.measures)
        affected_series = materialize(last_readings.join(earliest_incoming, self.keys))
        in_order = affected_series.where("struct(created_date, id) < start").selectExpr(
            *readings.columns, f"{self._no_values()} AS old", "0L AS version"
        )

        late_series = affected_series.where("struct(created_date, id) >= start").select(
            *self.keys, "start"
        )
        late_days = late_series.select(
            self._bucket().alias("bucket"), "start.created_date"
        )
        min_day_by_bucket = dict(
            late_days.groupBy("bucket").agg(F.expr(f"min({DAY_NUMBER})")).collect()
        )
        if not min_day_by_bucket:
            return in_order
        bucket_predicates = (
            f"bucket = {bucket} AND created_date >= CAST(date_from_unix_date({day}) AS TIMESTAMP_NTZ)"
            for bucket, day in min_day_by_bucket.items()
        )
        old_fields = ", ".join(f"previous_{m} AS {m}" for m in self.measures)
        entries = (
            self._ledger.read(before=batch_id, reaching=min(min_day_by_bucket.values()))
            .where(" OR ".join(bucket_predicates))
            .selectExpr(
                *readings.columns, f"struct({old_fields}) AS old", "batch AS version"
            )
        )
        candidates = join_lookup(entries, late_series, self.keys, spread_by=["id"])
        return in_order.unionByName(
            candidates.where("struct(created_date, id) >= start").drop("start")
        )

    def _touched_series(self, batch_id: int) -> DataFrame:
        """Return the updated state row for each series that the batch changed."""
        changes = self.changes(batch_id).withColumnRenamed("id", "last_id")
        latest_cols = [
            *self.measures,
            *(f"delta_{m}" for m in self.measures),
            "last_id",
            "created_date",
        ]
        sum_exprs = {
            f"cumulative_{m}": f"sum(delta_{m} - old_delta_{m})" for m in self.measures
        }
        sum_exprs["readings"] = "count_if(is_new)"
        updates = changes.groupBy(*self.keys).agg(
            *(
                F.expr(f"max({name}) FILTER (WHERE is_latest) AS {name}")
                for name in latest_cols
            ),
            *(F.expr(f"{expr} AS {name}") for name, expr in sum_exprs.items()),
        )
        stored = self._progress.read(before=batch_id, needed_for=changes)
        return updates.join(
            stored.selectExpr(*self.keys, "struct(*) AS old"), self.keys, "left"
        ).selectExpr(
            *self.keys,
            *(
                f"if(last_id IS NULL, old.{name}, {name}) AS {name}"
                for name in latest_cols
            ),
            *(f"{name} + coalesce(old.{name}, 0) AS {name}" for name in sum_exprs),
        )

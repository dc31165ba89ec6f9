"""Parquet tables written in numbered batches, so that retries are idempotent."""

from __future__ import annotations

import json
import math
import re
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from gainboard.functions.values import typed_literal
from gainboard.schema import to_ddl
from gainboard.sources import files
from gainboard.sources.scratch import is_small

_COMMIT_PATTERN = re.compile(r"/commits/(\d+)_(\d+)_(\d*)_(-?\d*)(?=,|}$)")
_MERGED = "merged"


@dataclass(frozen=True)
class Commit:
    """A completed write. The file name encodes every field, so one directory listing gives the table state."""

    attempt: int
    generation: int
    batch: int | None
    """None for a compaction commit."""
    reach: int | None = None
    """The maximum value of the table's `ranged_by` expression in the batch."""

    @property
    def name(self) -> str:
        parts = (self.attempt, self.generation, self.batch, self.reach)
        return "_".join("" if part is None else str(part) for part in parts)

    @property
    def folder(self) -> str:
        if self.batch is None:
            return f"{_MERGED}/merge={self.attempt}"
        return f"generation={self.generation}/batch={self.batch}/attempt={self.attempt}"


CommitListings = dict[str, list[Commit]]
"""Cache of commits by table path. A table that uses it lists its commits once, until the cache is cleared."""


def empty_dataframe(spark: SparkSession, columns: Mapping[str, str]) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from unions and joins."""
    null_exprs = (
        f"CAST(NULL AS {sql_type}) AS `{name}`" for name, sql_type in columns.items()
    )
    return spark.range(0).selectExpr(*null_exprs).limit(0)


class BatchTable:
    """A single-writer table laid out as `generation=G/batch=N/attempt=A/[partition=P/]`.

    A write becomes visible once it has a file in `commits/`, so readers and streams never see partial writes.
    Each generation starts with a full snapshot of the table. Readers ignore older generations, superseded
    attempts and files replaced by compaction, all of which remain in storage until their owner expires them.

    `ranged_by` is an integer SQL expression that tends to increase across batches, such as a day. It enables
    data skipping: a read with a lower bound skips batches whose maximum is below that bound.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: Mapping[str, str],
        partition_by: Sequence[str] = (),
        *,
        ranged_by: str | None = None,
        listings: CommitListings | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self.columns = columns
        self.partition_by = partition_by
        self.ranged_by = ranged_by
        self._listings = listings

    def generations(self) -> dict[int, int]:
        """Map each committed batch to its generation, oldest batch first."""
        return {
            commit.batch: commit.generation
            for commit in _latest_commit_per_batch(self._commits())
        }

    def batches(self) -> list[int]:
        """Return the IDs of all batches ever committed, oldest first."""
        return list(self.generations())

    def current(self, before: int | None = None) -> dict[int, int]:
        """Map each active batch to its generation, optionally as of just `before` a batch."""
        return {
            commit.batch: commit.generation
            for commit in _get_active_commits(self._commits(), before)
        }

    def version(self) -> int:
        """Return the table version, which increases with every commit."""
        return len(self._commits())

    def added_since(self, version: int) -> list[int] | None:
        """Return the batch IDs appended since `version`, or None if any rows in that version were replaced."""
        commits = self._commits()
        previous = set(_get_active_commits(commits[:version]))
        current = set(_get_active_commits(commits))
        generation = max((commit.generation for commit in previous), default=0)
        if not previous <= current or any(
            commit.generation != generation for commit in current
        ):
            return None
        return sorted(commit.batch for commit in current - previous)

    def read(self, before: int | None = None, reaching: int | None = None) -> DataFrame:
        """Read the table with its `batch` column, optionally as of just `before` a batch.

        If `reaching` is set, skip batches whose maximum `ranged_by` value is below it.
        """
        commits = self._commits()
        selected = _get_active_commits(commits, before)
        if reaching is not None:
            selected = [
                commit
                for commit in selected
                if commit.reach is not None and commit.reach >= reaching
            ]
        return self._read(commits, selected)

    def read_batch(self, *batch_ids: int) -> DataFrame:
        """Read the given batches, ignoring any that are not active."""
        commits = self._commits()
        requested = set(batch_ids)
        return self._read(
            commits,
            [
                commit
                for commit in _get_active_commits(commits)
                if commit.batch in requested
            ],
        )

    def append(self, batch_id: int, df: DataFrame) -> None:
        """Append a batch. Resubmitting a batch overwrites only that batch's rows."""
        generations = self.generations()
        self._write(
            generations.get(batch_id, max(generations.values(), default=0)),
            batch_id,
            df,
        )

    def replace(self, batch_id: int, df: DataFrame) -> None:
        """Overwrite the table with `df`, which may be derived from the table itself."""
        self._write(
            max(self.current(before=batch_id).values(), default=0) + 1, batch_id, df
        )

    def layout(self) -> DataFrame:
        """Return one row per active `folder`, with its partition and its `files` and `bytes` totals."""
        commits = self._commits()
        df = self._read(
            commits,
            _get_active_commits(commits),
            "_metadata.file_path",
            "_metadata.file_size",
        )
        folder = F.regexp_extract(
            "file_path", rf".*/((?:generation=|{_MERGED}/merge=).*)/", 1
        ).alias("folder")
        files_df = df.select(*self.partition_by, "file_path", "file_size").distinct()
        return files_df.groupBy(folder, *self.partition_by).agg(
            F.count("*").alias("files"), F.sum("file_size").alias("bytes")
        )

    def merge_files(
        self, partition_filter: Column, target_bytes: int, order: Sequence[str]
    ) -> None:
        """Compact partitions matching `partition_filter` into files of about `target_bytes`, sorted by `order`.

        Partitions at or below their target file count are skipped. Rows keep their batch ID, so resubmitting a
        batch after compaction still overwrites only its own rows. Requires exactly one partition column.
        """
        (partition_col,) = self.partition_by
        partition_value = F.col(partition_col).cast("string")
        folder_stats = (
            self.layout()
            .withColumns({"value": partition_value, "chosen": partition_filter})
            .collect()
        )
        file_counts = _plan_compaction(
            [row for row in folder_stats if row.chosen], target_bytes
        )
        if not file_counts:
            return
        commits = self._commits()
        active_commits = _get_active_commits(commits)
        commit = Commit(len(commits), active_commits[0].generation, None)
        df = self._read(commits, active_commits, "attempt").where(
            partition_value.isin(*file_counts)
        )
        bucket = F.pmod(
            F.xxhash64(*order),
            typed_literal(file_counts, "map<string, int>")[partition_value],
        )
        repartitioned_df = df.repartition(
            4 * sum(file_counts.values()), partition_col, bucket
        )
        self._save(repartitioned_df.sortWithinPartitions(partition_col, *order), commit)
        unchanged = [row.folder for row in folder_stats if row.value not in file_counts]
        self._commit(
            commit,
            json.dumps(
                unchanged
                + [f"{commit.folder}/{partition_col}={v}" for v in file_counts]
            ),
        )

    def _commits(self) -> list[Commit]:
        """Return all commits, oldest first."""
        listings = {} if self._listings is None else self._listings
        if (commits := listings.get(self.path)) is None:
            matches = _COMMIT_PATTERN.findall(
                files.listing(self.spark, f"{self.path}/commits")
            )
            parsed = (
                Commit(*(int(part) if part else None for part in groups))
                for groups in matches
            )
            commits = listings[self.path] = sorted(
                parsed, key=lambda commit: commit.attempt
            )
        return commits

    def _commit(self, commit: Commit, content: str) -> None:
        files.write_text_atomic(
            self.spark, f"{self.path}/commits/{commit.name}", content
        )
        if self._listings is not None:
            self._listings[self.path] = [*self._commits()[: commit.attempt], commit]

    def _read(
        self, commits: Sequence[Commit], selected: Sequence[Commit], *extra_cols: str
    ) -> DataFrame:
        """Read the selected commits of one generation, resolving paths through the latest compaction manifest."""
        compactions = [
            c
            for c in commits
            if c.batch is None and selected and c.generation == selected[0].generation
        ]
        older = {
            c.folder: c
            for c in selected
            if compactions and c.attempt < compactions[-1].attempt
        }
        folders = [commit.folder for commit in selected if commit.folder not in older]
        if not older:
            return self._scan(self.path, folders, extra_cols)
        manifest = json.loads(
            files.read_text(self.spark, f"{self.path}/commits/{compactions[-1].name}")
        )
        folders += [folder for folder in manifest if folder.rpartition("/")[0] in older]
        merged_df = self._scan(
            f"{self.path}/{_MERGED}",
            [f for f in manifest if f.startswith(_MERGED)],
            extra_cols,
            older,
        )
        return self._scan(self.path, folders, extra_cols).unionByName(merged_df)

    def _scan(
        self,
        base: str,
        folders: Sequence[str],
        extra_cols: Sequence[str],
        commits: Mapping[str, Commit] | None = None,
    ) -> DataFrame:
        columns = {**self.columns, "batch": "bigint", "attempt": "bigint"}
        if folders:
            reader = self.spark.read.schema(to_ddl(columns)).option("basePath", base)
            df = reader.parquet(*(f"{self.path}/{folder}" for folder in folders))
        else:
            df = empty_dataframe(
                self.spark,
                {**columns, "_metadata": "struct<file_path: string, file_size: long>"},
            )
        if commits:
            df = df.where(
                f"attempt IN ({', '.join(str(commit.attempt) for commit in commits.values())})"
            )
        return df.select(*self.columns, "batch", *extra_cols)

    def _write(self, generation: int, batch_id: int, df: DataFrame) -> None:
        if batch_id < 0:
            raise ValueError(f"a batch number can't be negative: {batch_id}")
        commit = Commit(len(self._commits()), generation, batch_id)
        cast_exprs = (
            f"CAST(`{name}` AS {sql_type}) AS `{name}`"
            for name, sql_type in self.columns.items()
        )
        self._save(df.selectExpr(*cast_exprs), commit)
        if self.ranged_by:
            written_df = self._scan(self.path, [commit.folder], [])
            commit = replace(
                commit, reach=written_df.selectExpr(f"max({self.ranged_by})").first()[0]
            )
        self._commit(commit, str(batch_id))

    def _save(self, df: DataFrame, commit: Commit) -> None:
        folder = f"{self.path}/{commit.folder}"
        if files.exists(self.spark, folder):
            files.rename(
                self.spark,
                folder,
                files.make_hidden_sibling_path(self.spark, folder, "stopped"),
            )
        df.write.partitionBy(*self.partition_by).parquet(folder)


def _latest_commit_per_batch(commits: Iterable[Commit]) -> list[Commit]:
    """Return the latest commit for each batch, ordered by batch ID."""
    latest = {commit.batch: commit for commit in commits if commit.batch is not None}
    return [latest[batch_id] for batch_id in sorted(latest)]


def _get_active_commits(
    commits: Iterable[Commit], before: int | None = None
) -> list[Commit]:
    candidates = [
        commit
        for commit in _latest_commit_per_batch(commits)
        if before is None or commit.batch < before
    ]
    latest_generation = max((commit.generation for commit in candidates), default=0)
    return [commit for commit in candidates if commit.generation == latest_generation]


def _plan_compaction(folder_stats: Iterable[Row], target_bytes: int) -> dict[str, int]:
    """Return the target file count for each partition that has more files than its size requires."""
    file_counts, sizes = Counter(), Counter()
    for row in folder_stats:
        file_counts[row.value] += row.files
        sizes[row.value] += row.bytes
    target_counts = {
        value: math.ceil(size / target_bytes) for value, size in sizes.items()
    }
    return {
        value: count
        for value, count in target_counts.items()
        if count < file_counts[value]
    }


class KeyedTable:
    """A merge-on-read table with one row per key, where each batch stores only the changed rows.

    The table is fully rewritten every `rewrite_every` batches, which bounds the number of versions
    per key that a reader has to deduplicate.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: Mapping[str, str],
        keys: Sequence[str],
        rewrite_every: int = 8,
        *,
        listings: CommitListings | None = None,
    ) -> None:
        self.versions = BatchTable(spark, path, columns, listings=listings)
        self.keys = keys
        self.rewrite_every = rewrite_every

    def has_batch(self, batch_id: int) -> bool:
        return batch_id in self.versions.generations()

    def read(
        self, before: int | None = None, needed_for: DataFrame | None = None
    ) -> DataFrame:
        """Return the latest row for each key, optionally as of just `before` a batch.

        A large table is first semi-joined to `needed_for` on their shared key columns to reduce the shuffle.
        """
        df = self.versions.read(before)
        if needed_for is not None and not is_small(df):
            join_keys = [key for key in self.keys if key in needed_for.columns]
            df = df.join(
                needed_for.select(*join_keys).distinct(), join_keys, "left_semi"
            )
        return (
            self._newest(df)
            if len(self.versions.current(before)) > 1
            else df.drop("batch")
        )

    def upsert(self, batch_id: int, updates_df: DataFrame) -> None:
        """Upsert `updates_df`, which must have one row per key. Other rows are unchanged."""
        if len(self.versions.current(before=batch_id)) < self.rewrite_every:
            self.versions.append(batch_id, updates_df)
            return
        updates_df = updates_df.select(
            *self.versions.columns, F.lit(batch_id).cast("long").alias("batch")
        )
        snapshot_df = self._newest(
            self.versions.read(before=batch_id).unionByName(updates_df)
        )
        self.versions.replace(batch_id, snapshot_df)

    def add(self, batch_id: int, increments_df: DataFrame) -> None:
        """Increment the non-key columns by `increments_df`, which may have multiple rows per key."""
        df = increments_df.withColumn("_added", F.lit(True))
        df = df.unionByName(
            self.read(before=batch_id, needed_for=increments_df),
            allowMissingColumns=True,
        )
        sum_exprs = (
            F.sum(name).alias(name)
            for name in self.versions.columns
            if name not in self.keys
        )
        totals_df = df.groupBy(*self.keys).agg(
            F.bool_or("_added").alias("_added"), *sum_exprs
        )
        self.upsert(batch_id, totals_df.where("_added"))

    def _newest(self, versions_df: DataFrame) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*self.keys).orderBy(F.desc("batch"))
        )
        return (
            versions_df.withColumn("_age", row_number)
            .where("_age = 1")
            .drop("_age", "batch")
        )

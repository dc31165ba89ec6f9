"""Hot key detection and salted joins for skewed data.

A continuously polled player, a catch-all team or a repeatedly delivered document can account for a
third of a table. Aggregations tolerate this skew through partial aggregation before the shuffle.
Windows and joins do not, so they use this module to check for hot keys first.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gainboard.functions.values import typed_literal
from gainboard.sources.scratch import is_small

# Session config that sets how many rows of one key a task gets. Derived from the data by default.
SLICE_ROWS_SETTING = "spark.gainboard.sliceRows"
MIN_SLICE_ROWS = 100_000

# The slice size grows if a table would need more slices than this. That bounds the hot key metadata
# that is collected or broadcast, regardless of table size.
MAX_SLICES = 32_768
SAMPLES_PER_SLICE = 16
SAMPLE_SEED = 17


def key_hash_sql(keys: Sequence[str]) -> str:
    """Return SQL that hashes keys of any type, including nulls. Collisions only cause extra splits."""
    return f"xxhash64({', '.join(['0', *(f'`{key}`' for key in keys)])})"


@dataclass(frozen=True)
class HotKeys:
    """Hashes and estimated row counts of keys with more than `slice_rows` rows, largest first."""

    keys: Sequence[str]
    sizes: Mapping[int, float]
    slice_rows: float

    def contains_row(self) -> Column:
        return self.contains_hash(key_hash_sql(self.keys))

    def contains_hash(self, hash_sql: str) -> Column:
        return F.expr(f"{hash_sql} IN ({', '.join(f'{key}L' for key in self.sizes)})")

    def slices_of_row(self) -> Column:
        """Return an expression for the number of slices to split the row's key into."""
        slice_counts = [
            math.ceil(size / self.slice_rows) for size in self.sizes.values()
        ]
        hashes = typed_literal(list(self.sizes), "array<bigint>")
        index = (
            F.array_position(hashes, F.expr(key_hash_sql(self.keys))).cast("int") - 1
        )
        return F.when(
            self.contains_row(), F.get(typed_literal(slice_counts, "array<int>"), index)
        ).otherwise(1)


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> HotKeys | None:
    """Detect hot keys by sampling the key columns. Return None if there are none.

    The estimate only affects the choice of query plan, never the result.
    """
    if is_small(rows):
        return None
    return find_hot_keys_in_sample(
        sample_rows(rows.selectExpr(f"{key_hash_sql(keys)} AS key")), keys
    )


def get_sample_fraction(spark: SparkSession) -> float:
    """Return the fraction needed to sample about `SAMPLES_PER_SLICE` rows from the smallest slice."""
    return min(
        1.0,
        SAMPLES_PER_SLICE
        / (int(spark.conf.get(SLICE_ROWS_SETTING, "0")) or MIN_SLICE_ROWS),
    )


def sample_rows(rows: DataFrame) -> DataFrame:
    return rows.sample(get_sample_fraction(rows.sparkSession), SAMPLE_SEED)


def find_hot_keys_in_sample(
    sample_df: DataFrame, keys: Sequence[str]
) -> HotKeys | None:
    """Detect hot keys in a `sample_rows` result whose `key` column holds the `key_hash_sql` hash."""
    spark = sample_df.sparkSession
    configured_rows = int(spark.conf.get(SLICE_ROWS_SETTING, "0"))
    fraction = get_sample_fraction(spark)
    top_keys_df = (
        sample_df.rollup("key")
        .agg((F.count("*") / fraction).alias("size"))
        .where(F.col("size") > (configured_rows or MIN_SLICE_ROWS))
        .orderBy(F.desc("size"))
        .limit(MAX_SLICES + 1)
    )
    sizes = dict(top_keys_df.collect())
    total_rows = sizes.pop(None, 0)
    # Splitting costs an extra pass, so it is only triggered by a key that could cause a straggler task.
    # Once triggered, use small slices so that hash partitioning distributes them evenly.
    rows_per_task = _target_rows_per_task(spark, total_rows)
    slice_rows = max(
        configured_rows or max(MIN_SLICE_ROWS, rows_per_task / 16),
        total_rows / MAX_SLICES,
    )
    if max(sizes.values(), default=0) <= max(
        slice_rows, 0 if configured_rows else rows_per_task / 2
    ):
        return None
    return HotKeys(
        keys,
        {key: size for key, size in sizes.items() if size > slice_rows},
        slice_rows,
    )


def _target_rows_per_task(spark: SparkSession, total_rows: float) -> float:
    """Return the rows per shuffle partition or the capped rows per core, whichever is larger."""
    per_partition = total_rows / int(spark.conf.get("spark.sql.shuffle.partitions"))
    per_core = total_rows / spark.sparkContext.defaultParallelism
    return max(per_partition, min(per_core, 20 * MIN_SLICE_ROWS))


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str],
) -> DataFrame:
    """Join `rows` to a lookup table with few rows per key; `how` is inner, left, left_semi or left_anti.

    A lookup known to be small is broadcast. Otherwise a shuffle join is used, and rows with hot keys
    are salted by a hash of their `spread_by` columns. The salt is deterministic, so a retried task
    sends every row to the same partition.
    """
    if is_small(lookup):
        return rows.join(F.broadcast(lookup), list(on), how)
    hot_keys = find_hot_keys(rows, on)
    if hot_keys is None:
        return rows.join(lookup, list(on), how)
    num_slices = hot_keys.slices_of_row()
    salted_df = rows.withColumn("_salt", F.pmod(F.hash(*spread_by), num_slices))
    replicated_df = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_slices - 1))
    )
    return salted_df.join(replicated_df, [*on, "_salt"], how).drop("_salt")

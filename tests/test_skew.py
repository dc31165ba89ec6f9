"""Test that skew-aware operators split hot keys across tasks and match native Spark results."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from gainboard.audits.integrity import integrity_audit
from gainboard.operators.ordered import OrderedGroups
from gainboard.operators.ranking import (
    assign_ids,
    top_n_per_group,
    with_offsets,
    with_global_rank,
    with_group_rank,
)
from gainboard.operators.skew import find_hot_keys, join_lookup
from gainboard.plans.progress import history_deltas
from gainboard.sources.scratch import is_small
from tests.compare import assert_same_rows, get_physical_plan, collect_rows


def make_skewed_df(session, count: int = 600):
    """Build a DataFrame where a third of the keys are null and a third are 'hot'. Times and values repeat."""
    return session.range(count).selectExpr(
        "id",
        "CASE id % 3 WHEN 0 THEN NULL WHEN 1 THEN 'hot' ELSE string(id div 9) END AS key",
        "pmod(hash(id), 7) AS time",
        "nullif(pmod(hash(id, 1), 5), 0) AS value",
    )


def test_small_input_is_not_sampled(spark):
    df = make_skewed_df(spark).withColumn(
        "key", F.raise_error("sampled").cast("string")
    )
    assert is_small(df)
    assert find_hot_keys(df, ["key"]) is None


def test_hot_keys_in_large_table_are_split_evenly_across_partitions(spark):
    count = 3_000_000
    df = make_skewed_df(spark, count).withColumn("time", F.lit(0))
    hot_keys = find_hot_keys(df, ["key"])
    assert list(hot_keys.sizes.values()) == pytest.approx([count / 3] * 2, rel=0.3)

    numbered_df = OrderedGroups.of(df, ["key"], ["time", "id"]).numbered("n").rows
    hot_key_df = numbered_df.withColumn("task", F.spark_partition_id()).where(
        "key = 'hot'"
    )
    partition_stats = hot_key_df.groupBy("task").agg(F.count("*"), F.sum("n")).collect()
    assert max(stats[1] for stats in partition_stats) < count / 3 / 2
    assert sum(stats[2] for stats in partition_stats) == sum(range(count // 3 + 1))


def test_unskewed_table_uses_native_window(spark):
    df = spark.range(3_000_000).selectExpr("id", "id % 1000 AS key")
    assert not is_small(df)
    assert not OrderedGroups.of(df, ["key"], ["id"]).sliced


@pytest.mark.parametrize("keys", [["key"], []])
def test_sliced_windows_match_native_windows(at_scale, keys):
    df = make_skewed_df(at_scale)
    groups = OrderedGroups.of(df, keys, ["time", "id"])
    assert groups.sliced
    sliced_groups = (
        groups.where("id % 11 != 0")
        .neighbours(previous={"before": "value"}, following={"after": "value"})
        .running(so_far=(F.sum, "value"), lowest=(F.min, "before"))
        .totals(highest=(F.max, "so_far"))
    )
    partition_clause = f"PARTITION BY {keys[0]}" if keys else ""
    over_clause = f"OVER ({partition_clause} ORDER BY time, id)"
    expected_df = (
        df.where("id % 11 != 0")
        .selectExpr(
            "*",
            f"lag(value) {over_clause} AS before",
            f"lead(value) {over_clause} AS after",
        )
        .selectExpr(
            "*",
            f"sum(value) {over_clause} AS so_far",
            f"min(before) {over_clause} AS lowest",
        )
        .selectExpr("*", f"max(so_far) OVER ({partition_clause}) AS highest")
    )
    assert sliced_groups.rows.columns == expected_df.columns
    assert_same_rows(collect_rows(sliced_groups.rows), collect_rows(expected_df))


@pytest.mark.parametrize("job", [history_deltas, integrity_audit])
def test_chained_sliced_windows_add_no_file_scans(spark, at_scale, awkward_dir, job):
    native_plan, sliced_plan = (
        get_physical_plan(job(session, awkward_dir)) for session in (spark, at_scale)
    )
    assert "_slice" in sliced_plan and sliced_plan.count(
        "FileScan"
    ) == native_plan.count("FileScan")


def test_ties_across_slices_get_same_rank(either_session):
    df = make_skewed_df(either_session)
    expected_df = df.selectExpr("*", "rank() OVER (PARTITION BY key ORDER BY value)")
    assert_same_rows(
        collect_rows(with_group_rank(df, ["key"], "value", member="id")),
        collect_rows(expected_df),
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_native_join(at_scale, how):
    df = make_skewed_df(at_scale)
    lookup_df = at_scale.range(40).selectExpr(
        "if(id = 0, 'hot', string(id)) AS key", "id AS found"
    )
    joined_df = join_lookup(df, lookup_df, ["key"], how, spread_by=["id"])
    assert "_salt" in get_physical_plan(
        joined_df
    ) and "Broadcast" not in get_physical_plan(joined_df)
    assert_same_rows(
        collect_rows(joined_df), collect_rows(df.join(lookup_df, "key", how))
    )


@pytest.fixture
def many_files(spark):
    """Return a session that splits even small outputs into many files, several per task."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.files.maxRecordsPerFile", "30")
    return session


def test_ids_are_contiguous_across_files(many_files):
    numbered_df = assign_ids(
        many_files.range(500).toDF("arrival"), [F.desc("arrival")], after=1000
    )
    assert len(
        numbered_df.inputFiles()
    ) > 8 and "SinglePartition" not in get_physical_plan(numbered_df)
    assert_same_rows(
        collect_rows(numbered_df), [(arrival, 1500 - arrival) for arrival in range(500)]
    )


def test_offsets_accumulate_across_files(many_files):
    offsets_df = with_offsets(
        many_files.range(500).selectExpr("id", "id % 4 AS n"), ["id"], ["n"]
    )
    assert "SinglePartition" not in get_physical_plan(offsets_df)
    expected = [
        (row_id, row_id % 4, sum(prior_id % 4 for prior_id in range(row_id)))
        for row_id in range(500)
    ]
    assert_same_rows(collect_rows(offsets_df), expected)


def test_global_rank_matches_native_rank(many_files):
    df = make_skewed_df(many_files)
    ranked_df = with_global_rank(df, "value", member="id")
    assert "SinglePartition" not in get_physical_plan(ranked_df)
    assert_same_rows(
        collect_rows(ranked_df),
        collect_rows(df.selectExpr("*", "rank() OVER (ORDER BY value)")),
    )


def test_top_n_applies_partial_limit_before_shuffle(spark):
    plan = get_physical_plan(top_n_per_group(make_skewed_df(spark), ["key"], ["id"], 2))
    assert plan.index("Exchange") < plan.index("2, Partial")


@pytest.mark.parametrize("key", ["id % 500", "if(id % 2 = 0, 0, id % 500)"])
def test_window_partition_count_scales_with_row_count(spark, monkeypatch, key):
    monkeypatch.setattr("gainboard.operators.ordered.TASK_ROWS", 250)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.gainboard.sliceRows", "50")
    df = session.range(6000).selectExpr("id", f"{key} AS key")
    numbered_df = OrderedGroups.of(df, ["key"], ["id"]).numbered("number").rows
    partitions = numbered_df.rdd.glom().collect()
    assert len(partitions) > 16 and max(map(len, partitions)) < 750
    expected = df.selectExpr(
        "*", "row_number() OVER (PARTITION BY key ORDER BY id)"
    ).collect()
    assert sorted(row for partition in partitions for row in partition) == sorted(
        expected
    )

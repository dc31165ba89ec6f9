from __future__ import annotations

from datetime import datetime, timedelta, timezone

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from gainboard.functions.labels import enum_name, metric_label, name_key
from gainboard.functions.times import (
    format_timestamp,
    hours_between,
    parse_timestamp,
    timestamp_literal,
    truncate_to_hour,
    truncate_to_second,
)
from gainboard.functions.values import (
    typed_literal,
    count_at_most,
    without_noise,
    zero_if_missing,
)

# This local time falls in the daylight saving gap of the session time zone.
DST_GAP_TIMESTAMP = datetime(2025, 3, 9, 2, 30, 15, 999_999)


def apply(spark, column_fn, values: list) -> list:
    df = spark.createDataFrame(pa.table({"value": values}))
    return [row[0] for row in df.select(column_fn("value")).collect()]


def evaluate_column(spark, column):
    return spark.range(1).select(column).toArrow()[0][0].as_py()


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.text("abzAé_'3 -", max_size=12), min_size=30, max_size=60))
def test_labels_follow_title_case(spark, slugs):
    assert apply(spark, metric_label, slugs) == [
        slug.replace("_", " ").title() for slug in slugs
    ]


def test_enum_names_drop_separators_unless_overridden(spark):
    slugs = ["glass_cannon", "tier2x", "f2p", None]
    assert apply(spark, enum_name, slugs) == ["GlassCannon", "Tier2X", "F2P", None]
    overridden = apply(spark, lambda slug: enum_name(slug, {"f2p": "F2p"}), slugs)
    assert overridden == ["GlassCannon", "Tier2X", "F2p", None]


def test_name_keys_ignore_case_and_separators_but_not_accents(spark):
    names = ["Iron_-Zoë ", "iron zoë", "-IRON ZOË", "iron zoe"]
    assert apply(spark, name_key, names) == ["iron zoë"] * 3 + ["iron zoe"]


def test_timestamp_functions_ignore_session_time_zone(spark):
    timestamp = timestamp_literal(DST_GAP_TIMESTAMP)
    assert evaluate_column(spark, format_timestamp(timestamp)) == "2025-03-09 02:30:15"
    assert evaluate_column(
        spark, truncate_to_second(timestamp)
    ) == DST_GAP_TIMESTAMP.replace(microsecond=0)
    assert evaluate_column(spark, truncate_to_hour(timestamp)) == datetime(
        2025, 3, 9, 2
    )
    earlier = timestamp_literal(DST_GAP_TIMESTAMP - timedelta(minutes=90))
    assert evaluate_column(spark, hours_between(earlier, timestamp)) == 1.5


def test_aware_timestamp_converts_to_utc_and_formats_midnight_in_full(spark):
    timestamp = datetime(2025, 3, 9, 2, tzinfo=timezone(timedelta(hours=2)))
    assert (
        evaluate_column(spark, format_timestamp(timestamp_literal(timestamp)))
        == "2025-03-09 00:00:00"
    )


def test_parses_timestamps_with_or_without_fractional_seconds(spark):
    assert (
        evaluate_column(spark, parse_timestamp(F.lit("2025-03-09 02:30:15.999999")))
        == DST_GAP_TIMESTAMP
    )
    assert evaluate_column(
        spark, parse_timestamp(F.lit("2025-03-09T00:00:00"))
    ) == datetime(2025, 3, 9)
    assert evaluate_column(spark, parse_timestamp(F.lit(None).cast("string"))) is None


@pytest.mark.parametrize(
    "text", ["soon", "2025", "2025-02-30 10:00:00", "2025-03-09 02:30:15+02:00"]
)
def test_malformed_timestamp_raises(spark, text):
    with pytest.raises(PySparkException, match="malformed timestamp"):
        apply(spark, parse_timestamp, [text])


def test_missing_values_and_floating_point_noise_become_zero(spark):
    assert apply(spark, zero_if_missing, [1.5, None, float("nan")]) == [1.5, 0, 0]
    assert apply(spark, zero_if_missing, [2**62 + 1, None]) == [2**62 + 1, 0]
    assert apply(spark, without_noise, [0.1 + 0.2 - 0.3, -1e-8, None]) == [
        0,
        -1e-8,
        None,
    ]


@pytest.mark.parametrize("length", [0, 1, 4, 7])
def test_binary_search_count_matches_linear_scan(spark, length):
    sorted_values = [n // 2 * 3 for n in range(length)]
    array = typed_literal(sorted_values, "array<bigint>")
    values = list(range(-1, 12))
    counts = apply(
        spark, lambda value: count_at_most(array, length, F.col(value)), values
    )
    assert counts == [
        sum(element <= value for element in sorted_values) for value in values
    ]

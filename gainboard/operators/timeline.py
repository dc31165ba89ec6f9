"""Time series operators that avoid self-joins: gap filling, as-of joins and drop detection."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gainboard.operators.ordered import OrderedGroups
from gainboard.schema import READING_ORDER
from gainboard.sources.scratch import materialize_if_large


def fill_missing_days(
    daily_df: DataFrame,
    keys: Sequence[str],
    start_date: date | None = None,
    end_date: date | None = None,
) -> DataFrame:
    """Fill gaps in data with one row per key and `day`, giving each key a row for every calendar day.

    The range is `start_date` to `end_date`, defaulting to each key's own date range. Missing days are
    forward-filled (leading days are backfilled from the first row) and have `observed` set to false.
    Each window partition is bounded by the number of calendar days.
    """
    window = Window.partitionBy(*keys).orderBy("day")
    backfill_start = F.when(F.isnull(F.lag("day").over(window)), F.lit(start_date))
    date_range = F.sequence(
        F.coalesce(backfill_start, "day"),
        F.coalesce(F.date_sub(F.lead("day").over(window), 1), F.lit(end_date), "day"),
    )
    filled_df = daily_df.withColumn("_span", date_range).withColumn(
        "_day", F.explode("_span")
    )
    output_cols = {"observed": F.expr("day = _day"), "day": F.col("_day")}
    return filled_df.withColumns(output_cols).drop("_span", "_day")


def join_as_of(
    requests: DataFrame,
    readings: DataFrame,
    keys: Sequence[str],
    as_of_col: str,
    value_col: str,
) -> DataFrame:
    """Add the `earliest` and `latest` values recorded at or before each request's `as_of_col`.

    A null timestamp means no upper bound. Requests and readings are unioned and sorted per key, so the
    work scales with the sum of their row counts rather than the product, as in a range join.
    """
    request_events = requests.select(
        *keys,
        F.col(as_of_col).alias("created_date"),
        F.xxhash64(*requests.columns).alias("id"),
        F.struct(*requests.columns).alias("request"),
    )
    reading_events = readings.select(
        *keys, *READING_ORDER, F.struct(*READING_ORDER, value_col).alias("reading")
    )
    events = request_events.unionByName(reading_events, allowMissingColumns=True)
    order = [F.isnull("created_date"), "created_date", F.isnull("reading"), "id"]
    with_bounds = OrderedGroups.of(events, keys, order).running(
        earliest=(F.min, "reading"), latest=(F.max, "reading")
    )
    return with_bounds.rows.where("reading IS NULL").selectExpr(
        "request.*",
        f"earliest.`{value_col}` AS earliest",
        f"latest.`{value_col}` AS latest",
    )


def find_drops_with_recovery(
    readings: DataFrame, keys: Sequence[str], counter: str
) -> DataFrame:
    """Return the readings where the counter dropped, with the time it recovered.

    Adds `previous_<counter>` and `previous_snapshot` from the previous row, and `recovered_at`: the time
    of the first later reading at or above the previous value, if any. The counter must not be null.

    Joining each drop to all later readings is quadratic for a flapping series. Instead, drops are
    indexed and each increase is assigned the number of drops before it. Drop i precedes increase k
    if and only if i < k, that is, at some bit i has 0, k has 1 and all higher bits match. Each such
    bit and prefix defines a group in which every increase follows every drop, so only the values
    need comparing, which is done by sorting. A row belongs to at most log2(drops in its series) groups.
    """
    previous_col = f"previous_{counter}"
    changes_df = (
        OrderedGroups.of(readings, keys, READING_ORDER)
        .neighbours(
            previous={previous_col: counter, "previous_snapshot": "snapshot_date"}
        )
        .with_columns({"_fell": F.expr(f"`{counter}` < `{previous_col}`")})
        .running(_peak=(F.max, previous_col), _falls=(F.sum, F.expr("int(_fell)")))
        # An increase can only be a recovery if it starts below an earlier peak.
        .rows.where(
            f"_fell OR (`{counter}` > `{previous_col}` AND `{previous_col}` < _peak)"
        )
    )
    with_drop_counts = OrderedGroups.of(
        materialize_if_large(changes_df), keys, READING_ORDER
    ).totals(_all_falls=(F.max, "_falls"))
    bit_groups_df = (
        materialize_if_large(with_drop_counts.rows)
        .selectExpr(
            "*",
            "_falls - int(_fell) AS _number",
            "explode(sequence(0, length(bin(_all_falls)) - 1)) AS _bit",
        )
        .where("(getbit(_number, _bit) = 0) = _fell")
        .selectExpr("*", "shiftright(_number, _bit + 1) AS _prefix")
    )
    descending_order = [
        F.expr(f"~if(_fell, `{previous_col}`, `{counter}`)"),
        "_fell",
        "id",
    ]
    return (
        OrderedGroups.of(bit_groups_df, [*keys, "_bit", "_prefix"], descending_order)
        .running(recovered_at=(F.min, F.expr("if(_fell, NULL, created_date)")))
        .rows.where("_fell")
        .groupBy(*readings.columns, previous_col, "previous_snapshot")
        .agg(F.min("recovered_at").alias("recovered_at"))
    )

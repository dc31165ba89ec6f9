"""Mix sources according to target weights, with a cap on the number of epochs per source."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gainboard.functions.values import typed_literal
from gainboard.llm.steps import store, row_struct
from gainboard.llm.text import WORD_PATTERN
from gainboard.operators.ranking import number_rows
from gainboard.operators.skew import join_lookup

Weights = Mapping[str | None, float] | Sequence[float]
"""Weights by source (default 0), or a sequence assigned round-robin to sources sorted by name, nulls last."""

# Draws below the cutoff (`boundary`) get one extra copy. A `closing_draw` at or above the cutoff gets one
# too, while a `closing_draw` below it is swapped for the draw at the cutoff.
_NUM_COPIES_SQL = """whole_epochs + int(CASE draw WHEN closing_draw THEN draw >= boundary
                                          WHEN boundary THEN closing_draw < boundary
                                          ELSE draw < boundary END IS TRUE)"""


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    volume: float = 1.0,
    max_epochs: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Compute copies per document for a mix of `volume` times the corpus word count. Requires a `source` column.

    The volume is allocated to sources by weight. Each source is capped at `max_epochs` times its size, and
    the excess is redistributed until none exceeds its cap or all are capped. Every document is included once
    per whole epoch of its source. For the fractional epoch, documents are sampled in seeded order while they
    fit. One more is then added or swapped in, whichever gets closest to the target. Documents are never split,
    so a source misses its target by at most half the first document that didn't fit, and usually by far less.

    Returns each row's `doc_id`, `source`, `size` (word count), `source_size`, the source's `target`, `copies`
    and `taken` (words across all copies). Null is treated as a regular source. Texts without words are never
    sampled. The order depends on ID and text, so it is deterministic and duplicate rows are sampled together.
    """
    sizes = store(docs.select("doc_id", "source", *_sampling_keys(seed), _word_count()))
    planned = join_lookup(
        sizes,
        _plan_source_epochs(sizes, weights, volume, max_epochs),
        ["key"],
        spread_by=["draw"],
    )
    planned = planned.withColumn(
        "copies", F.expr(f"if(size > 0, {_NUM_COPIES_SQL}, 0)")
    )
    return planned.selectExpr(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        "copies",
        "size * copies AS taken",
    )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    volume: float = 1.0,
    max_epochs: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Replicate each row of `docs` according to `plan_mix`. Copies keep all columns, including the ID."""
    plan = _plan_source_epochs(
        store(docs.select(*_sampling_keys(seed), _word_count())),
        weights,
        volume,
        max_epochs,
    )
    rows = docs.where(F.col("text").rlike(WORD_PATTERN)).select(
        row_struct(), *_sampling_keys(seed)
    )
    planned = join_lookup(rows, plan, ["key"], spread_by=["draw"])
    return planned.selectExpr(
        "row", f"explode(array_repeat(0, int({_NUM_COPIES_SQL})))"
    ).select("row.*")


def _word_count() -> Column:
    return (
        F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0))
        .cast("long")
        .alias("size")
    )


def _sampling_keys(seed: int) -> list[Column]:
    """Return a null-safe join `key` for the source and `draw`, a seeded hash that sets the sampling order."""
    return [
        F.array("source").alias("key"),
        F.xxhash64(F.lit(seed), "doc_id", "text").alias("draw"),
    ]


def _plan_source_epochs(
    sizes: DataFrame, weights: Weights, volume: float, max_epochs: int
) -> DataFrame:
    """Return one row per source with its target, whole epochs and the draws that get an extra copy."""
    if volume < 0 or max_epochs < 0:
        raise ValueError("the volume and the epochs must not be negative")
    sources = _with_source_weights(
        sizes.groupBy("key").agg(F.sum("size").alias("source_size")), weights
    )
    cap = F.col("source_size").cast("double") * max_epochs
    sources = sources.withColumn(
        "target",
        F.least(cap, F.col("weight") * _solve_words_per_weight(sources, cap, volume)),
    )
    sources = sources.withColumn(
        "whole_epochs", F.expr("nvl(floor(try_divide(target, source_size)), 0)")
    )

    draws = store(
        sizes.where("size > 0").groupBy("key", "draw").agg(F.sum("size").alias("size"))
    )
    cutoffs = _find_sampling_cutoffs(
        draws, sources.selectExpr("key", "target - whole_epochs * source_size AS gap")
    )
    candidates = join_lookup(draws, cutoffs, ["key"], spread_by=["draw"])
    candidates = candidates.withColumn(
        "miss", F.expr("abs(gap - if(draw < boundary, boundary_size - size, size))")
    )
    adjustments = candidates.where("miss < gap").groupBy("key")
    adjustments = adjustments.agg(F.expr("min_by(draw, (miss, draw)) AS closing_draw"))
    return store(sources.join(cutoffs, "key", "left").join(adjustments, "key", "left"))


def _find_sampling_cutoffs(draws: DataFrame, budgets: DataFrame) -> DataFrame:
    """Find each source's first draw that overflows its word budget (`gap`), and the budget left before it.

    Uses radix selection: each pass narrows the draw range by one byte, which avoids sorting the documents.
    """
    ranges = budgets.withColumns({"low": F.lit(-(2**63)), "high": F.lit(2**63 - 1)})
    preceding_words = F.sum("words").over(
        Window.partitionBy("key").orderBy("low")
    ) - F.col("words")
    for shift in range(56, -1, -8):
        in_range = join_lookup(draws, ranges, ["key"], spread_by=["draw"]).where(
            "draw BETWEEN low AND high"
        )
        buckets = in_range.groupBy(
            "key", "gap", F.shiftright("draw", shift).alias("part")
        ).agg(
            F.sum("size").alias("words"),
            F.min("draw").alias("low"),
            F.max("draw").alias("high"),
        )
        ranges = store(
            buckets.withColumn("gap", F.col("gap") - preceding_words).where(
                "0 <= gap AND gap < words"
            )
        )
        if ranges.where("low != high").isEmpty():
            break
    return ranges.selectExpr("key", "low AS boundary", "words AS boundary_size", "gap")


def _with_source_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or min(values) < 0:
        raise ValueError("there must be weights, and none may be negative")
    source = F.col("key")[0]
    if isinstance(weights, Mapping):
        weights_by_name = {
            name: weight for name, weight in weights.items() if name is not None
        }
        weight = F.try_element_at(
            typed_literal(weights_by_name, "map<string, double>"), source
        )
        weight = F.when(source.isNull(), float(weights.get(None, 0))).otherwise(
            F.nvl(weight, F.lit(0.0))
        )
        return store(sources.withColumn("weight", weight))
    numbered = number_rows(sources, [source.asc_nulls_last()], "number")
    index = ((F.col("number") - 1) % len(values)).cast("int")
    return store(
        numbered.withColumn(
            "weight", F.get(typed_literal(values, "array<double>"), index)
        ).drop("number")
    )


def _solve_words_per_weight(sources: DataFrame, cap: Column, volume: float) -> float:
    """Solve for the words per unit of weight that reach the target volume, with each source limited to `cap`.

    Uses water-filling: each pass splits the remaining budget among uncapped sources, so the value never decreases.
    """
    words_per_weight = 0.0
    while True:
        is_capped = F.col("weight") * words_per_weight >= cap
        remaining_budget = F.sum("source_size") * volume - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        updated = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, F.col("weight"))))
        ).first()[0]
        if updated is None or updated <= words_per_weight:
            return words_per_weight
        words_per_weight = updated

"""Predict an account's build from its skill experience."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gainboard.models import kernels
from gainboard.models.vectors import catalogue, collect_bounded, sum_of, to_vectors
from gainboard.operators.players import join_players
from gainboard.schema import OVERALL, PLAYERS, SKILLING
from gainboard.sources.scratch import materialize
from gainboard.sources.tables import scan_table

# Builds differ in the skills they leave untrained, so shares are log-transformed, with this smoothing offset.
MIN_SHARE = 1e-4
# Variance smoothing, so that a skill with near-zero variance can't dominate the prediction.
MIN_VARIANCE = 0.05


def predict_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted and stored build for each player with skill readings.

    Uses Gaussian naive Bayes on each skill's share of the player's experience. The model's statistics
    are additive, which allows leave-one-out prediction: an incorrect label can't leak into its own
    prediction.
    """
    skilling = scan_table(spark, data_dir, SKILLING).withColumn(
        "skill", F.lower("skill_name")
    )
    skill_names = [
        name for name in catalogue(skilling, "skill") if name != OVERALL.lower()
    ] or [""]
    experience = to_vectors(skilling, ["player_id"], "skill", "exp", skill_names)
    log_shares = f"transform(vector, x -> ln(x / total + {MIN_SHARE})) AS features"
    profiles = materialize(
        join_players(experience, scan_table(spark, data_dir, PLAYERS), ["rsn", "build"])
        .selectExpr("*", f"greatest({sum_of('vector')}, 1) AS total")
        .selectExpr("rsn", "build", log_shares)
    )
    return _predict_leave_one_out(profiles, len(skill_names))


def _predict_leave_one_out(profiles: DataFrame, size: int) -> DataFrame:
    def sum_powers(power: int) -> Column:
        return F.expr(
            f"array({', '.join(f'sum(pow(features[{n}], {power}))' for n in range(size))})"
        )

    by_build = profiles.where("build IS NOT NULL").groupBy("build")
    class_stats = sorted(
        collect_bounded(by_build.agg(F.count("*"), sum_powers(1), sum_powers(2)))
    )
    if not class_stats:
        null_prediction = ["string(NULL) AS predicted_build", "0D AS confidence"]
        return profiles.selectExpr("rsn", "build", *null_prediction)
    builds, *statistics = zip(*class_stats, strict=True)
    counts, sums, sums_of_squares = map(np.array, statistics)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = kernels.to_matrix(batch["features"])
            label_mask = np.array(batch["build"].to_pylist(), object)[
                :, None
            ] == np.array(builds, object)
            # Leave-one-out statistics. Axes: player, build, skill.
            loo_counts = counts - label_mask
            means = (sums - label_mask[..., None] * features[:, None]) / np.maximum(
                loo_counts, 1
            )[..., None]
            scatter = (
                sums_of_squares.sum(axis=0)
                - label_mask.any(axis=1, keepdims=True) * features**2
            )
            scatter -= (loo_counts[..., None] * means**2).sum(axis=1)
            variance = (
                scatter / np.maximum(loo_counts.sum(axis=1, keepdims=True), 1)
                + MIN_VARIANCE
            )

            neg_log_likelihood = (
                (features[:, None] - means) ** 2 / variance[:, None]
            ).sum(axis=2) / 2
            neg_log_likelihood = np.where(
                loo_counts > 0, neg_log_likelihood, np.finfo(float).max
            )
            class_scores = loo_counts * np.exp(
                neg_log_likelihood.min(axis=1, keepdims=True) - neg_log_likelihood
            )
            no_training_data = ~loo_counts.any(axis=1)
            predicted = pa.array(builds).take(
                pa.array(class_scores.argmax(axis=1), mask=no_training_data)
            )
            confidence = class_scores.max(axis=1) / np.where(
                no_training_data, 1, class_scores.sum(axis=1)
            )
            yield pa.record_batch(
                [batch["rsn"], batch["build"], predicted, confidence],
                names=["rsn", "build", "predicted_build", "confidence"],
            )

    schema = "rsn string, build string, predicted_build string, confidence double"
    return profiles.mapInArrow(predict, schema)

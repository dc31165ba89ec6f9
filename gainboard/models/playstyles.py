"""Cluster players by the distribution of their play time across skills and bosses."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gainboard.functions.values import typed_literal
from gainboard.models.vectors import catalogue, sum_of, to_vectors
from gainboard.operators.players import join_players
from gainboard.operators.series import union_families
from gainboard.schema import BOSS, BOSSING, OVERALL, PLAYERS, SKILL, SKILLING
from gainboard.session import run_concurrently
from gainboard.sources.outputs import publish
from gainboard.sources.scratch import materialize
from gainboard.sources.tables import scan_table

# k-means can converge to a poor local optimum, so try several seeds and keep the lowest-cost model.
SEEDS = (1, 2, 3)


def cluster_playstyles(
    spark: SparkSession, data_dir: str, clusters: int = 6, output: str | None = None
) -> DataFrame:
    """Return each player's `cluster` and `distance` to its centroid, based on shares of lifetime hours.

    Centroids are written to `output`, with each cluster's player count and mean share per metric.
    """
    skills = scan_table(spark, data_dir, SKILLING).where(F.col("skill_name") != OVERALL)
    readings = union_families(
        {SKILL: skills, BOSS: scan_table(spark, data_dir, BOSSING)}
    )
    readings = readings.where("hours > 0").withColumn(
        "name", F.concat_ws(":", "family", "metric")
    )
    metric_names = catalogue(readings, "name")
    hours = to_vectors(readings, ["player_id"], "name", "hours", metric_names)
    profiles = materialize(
        join_players(hours, scan_table(spark, data_dir, PLAYERS), ["rsn"])
        .selectExpr("rsn", "vector", f"{sum_of('vector')} AS total_hours")
        .selectExpr(
            "rsn", "total_hours", "transform(vector, x -> x / total_hours) AS profile"
        )
    ).withColumn("features", array_to_vector("profile"))

    if profiles.isEmpty():
        clustered = profiles.withColumn("cluster", F.lit(0))
    else:
        clustered = _fit_best_model(profiles, clusters).transform(profiles)
    mean = vector_to_array(Summarizer.mean(F.col("features")))
    shares = F.map_from_arrays(
        typed_literal(metric_names, "array<string>"), mean
    ).alias("shares")
    centroids = publish(
        clustered.groupBy("cluster").agg(F.expr("count(*) AS players"), shares), output
    )

    residuals_expr = "zip_with(profile, map_values(shares), (own, mean) -> own - mean)"
    # Safe to broadcast: there is only one row per cluster.
    return clustered.join(F.broadcast(centroids), "cluster").selectExpr(
        "rsn",
        "total_hours",
        "bigint(cluster) AS cluster",
        f"sqrt({sum_of(residuals_expr, 'x * x')}) AS distance",
    )


def _fit_best_model(profiles: DataFrame, clusters: int) -> KMeansModel:
    def fit(seed: int, seeding_steps: int = 2) -> KMeansModel:
        params = {"seed": seed, "initSteps": seeding_steps, "maxIter": 50, "tol": 1e-3}
        # The block solver fails when there are fewer distinct profiles than clusters.
        return KMeans(k=clusters, predictionCol="cluster", solver="row", **params).fit(
            profiles
        )

    models = run_concurrently(profiles.sparkSession, fit, SEEDS)
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    if len(best_model.clusterCenters()) < clusters:
        # k-means|| seeding can miss rare profiles when a few outliers dominate; retry with more steps to cover them.
        return fit(SEEDS[0], seeding_steps=2 * clusters)
    return best_model

"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dishledger.functions.money import TOTAL_TYPE
from dishledger.learning.model_folder import ModelArtifactStore
from dishledger.operators.dedupe import last_per_key
from dishledger.session import run_concurrently
from dishledger.sources import outbox
from dishledger.sources.extracts import BONUS_OUTBOX, Extracts
from dishledger.storage.scratch import materialize_with_metrics

FEATURES = ("recency_days", "orders_count", "total_spent")
# K-means can converge to a poor local optimum, so keep the best of several initializations.
NUM_INITIALIZATIONS = 3


def build_rfm_profiles(payments: DataFrame) -> DataFrame:
    """Compute RFM features per bonus account, using the latest payment for each order."""
    costs = payments.filter("size(product_payments) > 0").select(
        "order_id",
        "event_id",
        "user_id",
        F.expr("unix_date(date(event_ts)) as day"),
        outbox.sum_payment_lines("product_cost").alias("cost"),
    )
    orders_by_user = last_per_key(costs, ["order_id"], ["event_id"]).groupBy("user_id")
    totals = orders_by_user.agg(
        F.max("day").alias("last_day"),
        F.count("*").alias("orders_count"),
        F.greatest(F.sum("cost"), F.lit(0)).cast(TOTAL_TYPE).alias("total_spent"),
    )
    totals, metrics = materialize_with_metrics(totals, today=F.max("last_day"))
    recency = (F.lit(metrics["today"]) - F.col("last_day")).cast("int")
    return totals.withColumn("recency_days", recency).select("user_id", *FEATURES)


def customer_segments(
    spark: SparkSession, sources: str, output: str | None = None, segments: int = 5
) -> DataFrame:
    """Cluster bonus accounts with k-means on log-transformed, standardized RFM features.

    Saves the scaling parameters and centroids so new accounts can be assigned a segment later.
    """
    profiles = build_rfm_profiles(
        outbox.parse_events(Extracts(spark, sources).read(BONUS_OUTBOX), outbox.PAYMENT)
    )
    log_features = [F.log1p(name) for name in FEATURES]
    num_users, means, stddevs = profiles.agg(
        F.count("*"),
        F.array(*map(F.avg, log_features)),
        F.array(*map(F.stddev_pop, log_features)),
    ).first()
    store = ModelArtifactStore(spark, output)
    store.save_json(
        "scaling", {"log1p_of": FEATURES, "means": means, "deviations": stddevs}
    )
    total_sum_of_squares = num_users * sum(1 for stddev in stddevs if stddev)

    # Cap the number of segments at the number of distinct profiles.
    segments = profiles.select(*log_features).distinct().limit(segments).count()
    if segments < 2:
        store.save_json("centres", [[0.0] * len(FEATURES)] * segments)
        store.report(unexplained_share=float(total_sum_of_squares > 0))
        return profiles.withColumn("segment", F.lit(0))
    scaled_features = [
        (value - mean) / stddev if stddev else F.lit(0.0)
        for value, mean, stddev in zip(log_features, means, stddevs, strict=True)
    ]
    features_df = profiles.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )

    kmeans = partial(KMeans, k=segments, initSteps=segments, maxIter=50, tol=5e-3)
    estimators = [
        kmeans(seed=seed, predictionCol="segment")
        for seed in range(NUM_INITIALIZATIONS)
    ]
    models = run_concurrently(
        spark, *[partial(estimator.fit, features_df) for estimator in estimators]
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)

    store.save_json(
        "centres", [centroid.tolist() for centroid in best_model.clusterCenters()]
    )
    store.report(
        unexplained_share=best_model.summary.trainingCost / max(total_sum_of_squares, 1)
    )
    return best_model.transform(features_df).drop("features")

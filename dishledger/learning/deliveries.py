"""Models that predict delivery duration and the probability of a low rating.

Both fit a regression on target encodings of the courier, restaurant and hour of day: each
category's mean training label, smoothed towards the global mean. Couriers and restaurants not
seen in training fall back to the global mean.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dishledger.functions.times import timestamp_literal
from dishledger.learning.model_folder import ModelArtifactStore
from dishledger.sources.deliveries import timed_deliveries
from dishledger.sources.documents import get_current_orders
from dishledger.sources.extracts import FEED_DELIVERIES, ORDER_DOCS, Extracts
from dishledger.storage.scratch import materialize

LOW_RATING_THRESHOLD = 3
# Target encoding smoothing strength, as a pseudo-count of deliveries at the global mean.
PRIOR_DELIVERIES = 10

_CATEGORICAL_COLUMNS = ("courier_id", "restaurant_id", "order_hour")
_L2_REG_PARAM = 1e-4


@dataclass(frozen=True)
class TargetEncodedRegression:
    """A regression of ``outcome`` on target encodings and extra ``features``, both given as SQL."""

    outcome: str
    features: tuple[str, ...]
    estimator: type[LinearRegression] | type[LogisticRegression]
    fitted: type[LinearRegressionModel] | type[LogisticRegressionModel]

    def fit(self, train_df: DataFrame, store: ModelArtifactStore) -> bool:
        """Fit the model and save it to ``store``. Return False if there are no labeled rows."""
        labeled_df = train_df.selectExpr("*", f"double({self.outcome}) as label")
        (global_mean,) = labeled_df.agg(F.avg("label")).first()
        if global_mean is None:
            return False
        labeled_df = labeled_df.withColumn("deviation", F.col("label") - global_mean)
        unpivoted_df = labeled_df.unpivot(
            "deviation", list(_CATEGORICAL_COLUMNS), "factor", "level"
        )
        stats_df = unpivoted_df.groupBy("factor", "level").agg(
            F.count("*").alias("deliveries"), F.sum("deviation").alias("total")
        )
        features_df = self._with_features(
            labeled_df, store.save("track_records", stats_df), True
        )
        self.estimator(regParam=_L2_REG_PARAM).fit(features_df).save(
            store.location("regression")
        )
        return True

    def score(self, deliveries: DataFrame, store: ModelArtifactStore) -> DataFrame:
        """Score ``deliveries`` with the saved model, appending its prediction columns."""
        features_df = self._with_features(
            deliveries, store.load("track_records"), False
        )
        return self.fitted.load(store.location("regression")).transform(features_df)

    def _with_features(
        self, rows: DataFrame, stats_df: DataFrame, is_training: bool
    ) -> DataFrame:
        # Use leave-one-out encoding in training. Including a row's own label would leak the
        # target and overstate the encodings' predictive power.
        excluded_total, excluded_count = ("deviation", 1) if is_training else ("0", 0)
        features = list(self.features)
        for factor in _CATEGORICAL_COLUMNS:
            stats_col = f"{factor}_record"
            lookup_df = stats_df.filter(F.col("factor") == factor)
            lookup_df = lookup_df.selectExpr(
                f"level as {factor}", f"struct(deliveries, total) as {stats_col}"
            )
            # Broadcast the hourly lookup: shuffling on 24 join keys would use at most 24 tasks.
            lookup_df = F.broadcast(lookup_df) if factor == "order_hour" else lookup_df
            rows = rows.join(lookup_df, factor, "left")
            smoothed_count = (
                f"{stats_col}.deliveries - {excluded_count} + {PRIOR_DELIVERIES}"
            )
            features.append(
                f"coalesce(({stats_col}.total - {excluded_total}) / ({smoothed_count}), 0)"
            )
        return rows.withColumn(
            "features", array_to_vector(F.array(*map(F.expr, features)))
        )


# A log target keeps predictions positive and estimates the median, limiting the long tail's effect.
DURATION_MODEL = TargetEncodedRegression(
    "ln(minutes)", (), LinearRegression, LinearRegressionModel
)
LOW_RATING_MODEL = TargetEncodedRegression(
    "is_low", ("ln(minutes)",), LogisticRegression, LogisticRegressionModel
)


def _split_train_test(
    spark: SparkSession, sources: str, split_at: datetime
) -> tuple[DataFrame, DataFrame]:
    """Split completed deliveries into train (ordered before ``split_at``) and test sets."""
    extracts = Extracts(spark, sources)
    orders = get_current_orders(extracts.read(ORDER_DOCS), "restaurant_id")
    orders = materialize(orders.selectExpr("order_key as order_id", "restaurant_id"))
    deliveries = timed_deliveries(extracts.read(FEED_DELIVERIES)).join(
        orders, "order_id", "left"
    )
    examples_df = materialize(
        deliveries.selectExpr(
            "delivery_id",
            "order_ts",
            "courier_id",
            "restaurant_id",
            "string(hour(order_ts)) as order_hour",
            "double(seconds) / 60 as minutes",
            f"rate <= {LOW_RATING_THRESHOLD} as is_low",
        )
    )
    is_training = F.col("order_ts") < timestamp_literal(split_at)
    return examples_df.filter(is_training), examples_df.filter(~is_training)


def delivery_time_model(
    spark: SparkSession,
    sources: str,
    output: str | None = None,
    split_at: datetime = datetime(2024, 3, 1),
) -> DataFrame:
    """Predict test set delivery durations in minutes from features available at order time."""
    train_df, test_df = _split_train_test(spark, sources, split_at)
    store = ModelArtifactStore(spark, output)
    columns = ["delivery_id", "minutes as actual_minutes"]
    if not DURATION_MODEL.fit(train_df, store):
        return test_df.selectExpr(*columns, "double(null) as predicted_minutes")
    scored_df = DURATION_MODEL.score(test_df, store)
    predictions_df = materialize(
        scored_df.selectExpr(*columns, "exp(prediction) as predicted_minutes")
    )

    (median,) = train_df.agg(F.percentile_approx("minutes", 0.5)).first()
    actual = F.col("actual_minutes")
    metrics_df = predictions_df.agg(
        F.avg(F.abs(actual - F.col("predicted_minutes"))).alias("mean_absolute_error"),
        F.avg(F.abs(actual - median)).alias("error_of_training_median"),
    )
    store.report(**metrics_df.first().asDict())
    return predictions_df


def low_rating_model(
    spark: SparkSession,
    sources: str,
    output: str | None = None,
    split_at: datetime = datetime(2024, 3, 1),
) -> DataFrame:
    """Predict the probability of a low rating for each test set delivery, given its duration."""
    train_df, test_df = _split_train_test(spark, sources, split_at)
    store = ModelArtifactStore(spark, output)
    if not LOW_RATING_MODEL.fit(train_df, store):
        return test_df.selectExpr(
            "delivery_id", "is_low", "double(null) as low_probability"
        )
    low_probability = vector_to_array(F.col("probability"))[1].alias("low_probability")
    scored_df = LOW_RATING_MODEL.score(test_df, store)
    predictions_df = materialize(
        scored_df.select("delivery_id", "is_low", low_probability)
    )

    evaluator = BinaryClassificationEvaluator(rawPredictionCol="low_probability")
    auc = evaluator.evaluate(
        predictions_df.selectExpr("low_probability", "double(is_low) as label")
    )
    store.report(area_under_roc=auc)
    return predictions_df

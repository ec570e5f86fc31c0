"""Product recommendations for bonus accounts.

Users tend to reorder popular dishes from a few restaurants. Payments don't identify the
restaurant, so products are grouped into co-purchase clusters (the ``shelf`` column). A product's
score is the user's purchase count in its cluster times its share of that cluster's buyers.

This makes exact top-N retrieval cheap: if a user has purchased ``b`` products in a cluster, the
top ``n`` unpurchased products are among that cluster's top ``b + n``.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dishledger.functions.times import timestamp_literal
from dishledger.learning.model_folder import ModelArtifactStore
from dishledger.operators.components import connected_components
from dishledger.operators.ordered import add_row_numbers
from dishledger.session import run_concurrently
from dishledger.sources import outbox
from dishledger.sources.extracts import BONUS_OUTBOX, Extracts
from dishledger.storage.scratch import materialize

_PURCHASE_KEY = ["user_id", "product_id"]
_RANKS_PER_ROW = 4096


def _rank_by_popularity(products_df: DataFrame, name: str, by: list[str]) -> DataFrame:
    keyed_df = products_df.withColumn("fewer_buyers", -F.col("buyers"))
    return add_row_numbers(keyed_df, name, ["fewer_buyers", "product_id"], by).drop(
        "fewer_buyers"
    )


def fit_popularity_model(
    line_items_df: DataFrame, purchases_df: DataFrame
) -> DataFrame:
    """Compute each product's ``overall_place``, cluster (``shelf``), ``share`` and ``shelf_place``."""
    buyer_counts_df = purchases_df.groupBy("product_id").agg(
        F.count("*").alias("buyers")
    )
    products_df = materialize(
        _rank_by_popularity(buyer_counts_df, "overall_place", by=[])
    )

    # Pair each line item with its payment's most popular product, then link each product to its
    # most frequent pairing. A payment comes from one source row, so window partitions are small.
    best_seller_rank = F.min("overall_place").over(Window.partitionBy("event_id"))
    pairs_df = line_items_df.join(products_df, "product_id").select(
        "overall_place", best_seller_rank.alias("lead")
    )
    pair_counts_df = (
        pairs_df.filter("lead != overall_place")
        .groupBy("overall_place", "lead")
        .count()
    )
    edges_df = pair_counts_df.groupBy("overall_place").agg(
        F.expr("max_by(lead, struct(count, -lead))")
    )
    clusters_df = connected_components(edges_df).toDF("overall_place", "shelf")

    clustered_df = products_df.join(clusters_df, "overall_place", "left")
    clustered_df = clustered_df.withColumn(
        "shelf", F.coalesce("shelf", "overall_place")
    )
    totals_df = materialize(
        clustered_df.groupBy("shelf").agg(F.sum("buyers").alias("shelf_buyers"))
    )
    shares_df = clustered_df.join(totals_df, "shelf").withColumn(
        "share", F.expr("buyers / shelf_buyers")
    )
    return _rank_by_popularity(
        shares_df.drop("shelf_buyers"), "shelf_place", by=["shelf"]
    )


def _explode_candidate_ranks(
    user_stats_df: DataFrame, slots: int, name: str
) -> DataFrame:
    """Emit one row per rank from 1 to ``owned + slots``, chunking long ranges to avoid skew."""
    max_rank = f"owned + {int(slots)}"
    chunks_df = user_stats_df.selectExpr(
        "*", f"explode(sequence(1, {max_rank}, {_RANKS_PER_ROW})) as start"
    )
    ranks = f"sequence(start, least(start + {_RANKS_PER_ROW - 1}, {max_rank}))"
    return chunks_df.hint("rebalance").selectExpr("*", f"explode({ranks}) as {name}")


def _get_popular_candidates(
    purchases_df: DataFrame, model_df: DataFrame, slots: int
) -> DataFrame:
    user_stats_df = purchases_df.groupBy("user_id").agg(F.count("*").alias("owned"))
    candidates_df = _explode_candidate_ranks(
        user_stats_df, slots, "overall_place"
    ).join(model_df, "overall_place")
    return candidates_df.selectExpr(*_PURCHASE_KEY, "overall_place", "0d as score")


def _get_affinity_candidates(
    purchases_df: DataFrame, model_df: DataFrame, slots: int
) -> DataFrame:
    user_stats_df = (
        purchases_df.join(model_df, "product_id")
        .groupBy("user_id", "shelf")
        .agg(F.count("*").alias("owned"), F.sum("times").alias("affinity"))
    )
    candidates_df = _explode_candidate_ranks(user_stats_df, slots, "shelf_place").join(
        model_df, ["shelf", "shelf_place"]
    )
    return candidates_df.selectExpr(
        *_PURCHASE_KEY, "overall_place", "affinity * share as score"
    )


def _select_top_unpurchased(
    candidates_df: DataFrame, purchases_df: DataFrame, slots: int
) -> DataFrame:
    scores_df = candidates_df.groupBy(*_PURCHASE_KEY).agg(
        F.max("score").alias("score"), F.max("overall_place").alias("overall_place")
    )
    rank_window = Window.partitionBy("user_id").orderBy(
        F.desc("score"), "overall_place"
    )
    ranked_df = scores_df.join(purchases_df, _PURCHASE_KEY, "left_anti").select(
        "user_id", F.row_number().over(rank_window).alias("slot"), "product_id"
    )
    return ranked_df.filter(F.col("slot") <= slots)


def recommend_products(
    purchases_df: DataFrame, model_df: DataFrame, slots: int
) -> DataFrame:
    """Return each user's top unpurchased products, filling spare slots with global best-sellers."""
    personalized_df = _get_affinity_candidates(purchases_df, model_df, slots)
    return _select_top_unpurchased(
        personalized_df.unionByName(
            _get_popular_candidates(purchases_df, model_df, slots)
        ),
        purchases_df,
        slots,
    )


def product_recommendations(
    spark: SparkSession,
    sources: str,
    output: str | None = None,
    split_at: datetime = datetime(2024, 3, 1),
    slots: int = 10,
) -> DataFrame:
    """Generate product recommendations from purchases made before ``split_at``.

    The number of users who later purchased a recommended product is reported alongside the same
    metric for a global popularity baseline.
    """
    payments = outbox.parse_events(
        Extracts(spark, sources).read(BONUS_OUTBOX), outbox.PAYMENT
    )
    line_items_df = materialize(
        outbox.explode_payment_lines(payments).select(
            "event_id", "event_ts", *_PURCHASE_KEY
        )
    )
    is_training = F.col("event_ts") < timestamp_literal(split_at)
    train_df = line_items_df.filter(is_training)
    test_df = line_items_df.filter(~is_training).select(*_PURCHASE_KEY).distinct()
    purchases_df = materialize(
        train_df.groupBy(*_PURCHASE_KEY).agg(F.count("*").alias("times"))
    )

    store = ModelArtifactStore(spark, output)
    model_df = store.save("shelves", fit_popularity_model(train_df, purchases_df))
    recommendations_df = materialize(recommend_products(purchases_df, model_df, slots))
    baseline_df = _select_top_unpurchased(
        _get_popular_candidates(purchases_df, model_df, slots), purchases_df, slots
    )

    def count_hits(df: DataFrame) -> int:
        return df.join(test_df, _PURCHASE_KEY).select("user_id").distinct().count()

    model_hits, baseline_hits = run_concurrently(
        spark, lambda: count_hits(recommendations_df), lambda: count_hits(baseline_df)
    )
    store.report(hits=model_hits, hits_of_best_sellers=baseline_hits)
    return recommendations_df

"""Test sketches against exact counts, and models against held-out data and naive baselines."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from dishledger.learning.deliveries import delivery_time_model, low_rating_model
from dishledger.learning.demand import forecast, restaurant_demand_forecast
from dishledger.learning.model_folder import ModelArtifactStore
from dishledger.learning.recommendations import product_recommendations
from dishledger.learning.segments import FEATURES, customer_segments
from dishledger.reports import customers
from dishledger.reports.fraud import payout_fraud_review
from tests.helpers import run_reference_sql, create_df, rows, values
from tests.landing import line_item, ts

SPLIT_TS = ts("2024-03-01")


@pytest.fixture(scope="module")
def sources(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="module")
def timed(sources):
    deliveries_pdf = run_reference_sql("timed_deliveries", sources).to_pandas()
    return deliveries_pdf.assign(
        seconds=(
            deliveries_pdf.delivery_ts - deliveries_pdf.order_ts
        ).dt.total_seconds()
    )


def test_customer_estimates_are_close_to_exact_counts(spark, sources):
    users_by_group = defaultdict(list)
    for order in run_reference_sql("closed_order_documents", sources).to_pylist():
        month = order["order_ts"].date().replace(day=1)
        users_by_group[order["restaurant_id"], month].append(order["user_id"])

    estimates = rows(customers.approx_restaurant_customers(spark, sources))

    order_counts = sorted((*key, len(users)) for key, users in users_by_group.items())
    assert [row[:3] for row in estimates] == order_counts
    for restaurant, month, _, estimate in estimates:
        assert estimate == pytest.approx(
            len(set(users_by_group[restaurant, month])), rel=0.03, abs=1
        )


def test_sketches_have_bounded_size_and_count_distinct_customers(spark):
    orders_df = spark.range(300_000).selectExpr(
        "'r' as restaurant_id",
        "string(id % 100000) as user_id",
        "date_add(date'2024-01-01', int(id % 3)) as order_ts",
    )

    sketches_df = customers.daily_customer_sketches(orders_df)

    assert max(map(len, values(sketches_df, "customers"))) < 17_000
    yearly_df = customers.estimate_customers_per_period(sketches_df, F.year("day"))
    assert values(yearly_df, "customers_estimate") == [pytest.approx(100_000, rel=0.03)]


def test_delivery_time_model_beats_median_baseline(spark, sources, timed, tmp_path):
    train_pdf = timed[timed.order_ts < SPLIT_TS]
    test_pdf = timed[timed.order_ts >= SPLIT_TS]

    scored_pdf = (
        delivery_time_model(spark, sources, str(tmp_path)).toArrow().to_pandas()
    )

    assert sorted(scored_pdf.delivery_id) == sorted(test_pdf.delivery_id)
    assert (scored_pdf.predicted_minutes > 0).all()
    mae = (scored_pdf.actual_minutes - scored_pdf.predicted_minutes).abs().mean()
    assert mae < 0.8 * (test_pdf.seconds - train_pdf.seconds.median()).abs().mean() / 60
    metrics = ModelArtifactStore(spark, str(tmp_path)).load_json("quality")
    assert metrics["mean_absolute_error"] == pytest.approx(mae)


def test_low_rating_model_exceeds_auc_threshold(spark, sources, timed):
    scored_pdf = low_rating_model(spark, sources).toArrow().to_pandas()

    assert (
        scored_pdf.is_low.sum() == (timed[timed.order_ts >= SPLIT_TS].rate <= 3).sum()
    )
    pos_scores, neg_scores = (
        scored_pdf[scored_pdf.is_low == flag].low_probability.to_numpy()
        for flag in (True, False)
    )
    assert (pos_scores[:, None] > neg_scores).mean() > 0.7


def test_predictions_have_no_label_leakage_and_require_training_data(spark, landing):
    for i, (rate, end_time) in enumerate(((1, "12:30"), (5, "12:30"), (5, "23:00"))):
        timestamps = {
            "ordered": "2024-03-02 12:00",
            "delivered": f"2024-03-02 {end_time}",
        }
        landing.delivery(f"d{i}", "unknown", "unseen", rate, **timestamps)
    assert (
        values(delivery_time_model(spark, landing.land()), "predicted_minutes")
        == [None] * 3
    )

    landing.delivery("only_example", "o1")
    sources = landing.land()

    minutes = values(delivery_time_model(spark, sources), "predicted_minutes")
    assert minutes == pytest.approx([40] * 3)
    (_, _, low_rated_score), (_, _, high_rated_score), _ = rows(
        low_rating_model(spark, sources)
    )
    assert 0 <= low_rated_score == high_rated_score <= 1


def test_forecast_beats_seasonal_naive_baseline(spark, sources):
    start = date(2024, 3, 4)
    orders = run_reference_sql("closed_order_documents", sources).to_pylist()
    daily_counts = Counter(
        (order["restaurant_id"], order["order_ts"].date()) for order in orders
    )

    predictions = rows(restaurant_demand_forecast(spark, sources))

    assert len(predictions) == 28 * len(
        {restaurant for restaurant, day in daily_counts if day < start}
    )
    sse = baseline_sse = 0
    for restaurant, day, actual, estimate in predictions:
        assert actual == daily_counts[restaurant, day] and estimate >= 0
        sse += (actual - estimate) ** 2
        baseline_sse += (
            actual - daily_counts[restaurant, start + timedelta(day.weekday() - 7)]
        ) ** 2
    assert sse < 0.7 * baseline_sse


def test_forecast_is_flat_for_constant_demand_and_ignores_future_data(spark):
    start = date(2024, 3, 4)
    counts = [
        ("r", start + timedelta(day), 10 if day < 0 else 999) for day in range(-56, 5)
    ]
    daily_df = create_df(spark, "restaurant_id string, day date, orders int", counts)

    forecast_df = forecast(daily_df, start, days=7)

    assert values(forecast_df, "forecast_orders") == pytest.approx([10] * 7)


def test_recommendations_exclude_past_purchases_and_beat_popularity_baseline(
    spark, sources, tmp_path
):
    purchased = defaultdict(set)
    held_out = defaultdict(set)
    for sale in run_reference_sql("events_bonus_transaction", sources).to_pylist():
        (purchased if sale["event_ts"] < SPLIT_TS else held_out)[sale["user_id"]].add(
            sale["product_id"]
        )
    buyer_counts = Counter(
        product for products in purchased.values() for product in products
    )
    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )

    model_recs = defaultdict(set)
    for user, _, product in rows(
        product_recommendations(spark, sources, str(tmp_path))
    ):
        model_recs[user].add(product)

    assert model_recs.keys() == purchased.keys()
    assert all(
        len(model_recs[user] & (buyer_counts.keys() - purchased[user])) == 10
        for user in purchased
    )
    baseline_recs = {
        user: [p for p in best_sellers if p not in purchased[user]][:10]
        for user in purchased
    }
    hits, baseline_hits = (
        sum(bool(held_out[u] & set(r[u])) for u in purchased)
        for r in (model_recs, baseline_recs)
    )
    assert hits > 1.2 * baseline_hits
    metrics = ModelArtifactStore(spark, str(tmp_path)).load_json("quality")
    assert metrics == {"hits": hits, "hits_of_best_sellers": baseline_hits}


def test_recommendations_are_limited_to_available_candidates(spark, landing):
    landing.payment("o1", line_item("a"), line_item("b"), line_item("c"), user=1)
    landing.payment("o2", line_item("a"), line_item("a"), user=2)
    landing.payment("o3", line_item("too_new"), user=3, at="2024-03-01")

    assert rows(product_recommendations(spark, landing.land())) == [
        (2, 1, "b"),
        (2, 2, "c"),
    ]


def test_segments_are_compact_and_match_saved_centroids(spark, sources, tmp_path):
    users_pdf = customer_segments(spark, sources, str(tmp_path)).toArrow().to_pandas()

    log_features = np.log1p(users_pdf[list(FEATURES)].astype(float).to_numpy())
    scaled = (log_features - log_features.mean(0)) / log_features.std(0)
    segment_means = np.array(
        [scaled[users_pdf.segment == segment].mean(0) for segment in range(5)]
    )
    assert ((scaled - segment_means[users_pdf.segment]) ** 2).sum() < 0.3 * (
        scaled**2
    ).sum()
    saved_centroids = np.array(
        ModelArtifactStore(spark, str(tmp_path)).load_json("centres")
    )
    for centroids in (segment_means, saved_centroids):
        nearest = ((scaled[:, None] - centroids) ** 2).sum(2).argmin(1)
        assert (nearest == users_pdf.segment).mean() > 0.98


def test_weekly_seasonality_is_learned_from_full_history(spark):
    monday = date(2024, 3, 4)
    old_row = ("r", monday - timedelta(weeks=20), 100_000)
    daily_df = create_df(
        spark, "restaurant_id string, day date, orders long", [old_row]
    )

    forecast_df = forecast(daily_df, monday, 7)

    (_, monday_forecast), (_, tuesday_forecast), *_ = rows(
        forecast_df, "day", "forecast_orders"
    )
    assert monday_forecast > 10 * tuesday_forecast


def test_segmentation_saves_model_for_single_profile(spark, landing, tmp_path):
    landing.payment("o1", line_item("a", 10))

    customer_segments(spark, landing.land(), str(tmp_path / "model"))

    artifacts = ModelArtifactStore(spark, str(tmp_path / "model"))
    assert artifacts.load_json("centres") == [[0, 0, 0]]
    assert artifacts.load_json("scaling")["means"] == pytest.approx(
        np.log1p([0, 1, 10])
    )


def test_profiles_use_latest_non_empty_payment_per_order(spark, landing):
    landing.payment("o1", line_item("a", 10), user=1, at="2024-01-01")
    landing.payment(
        "o1", line_item("a", 20), line_item("b", 5), user=2, at="2024-01-03 23:59:59"
    )
    landing.payment("o1", user=3, at="2024-02-01")
    landing.payment("o2", line_item("a", -7), user=4, at="2024-01-05")

    profiles = rows(customer_segments(spark, landing.land()).drop("segment"))

    assert profiles == [(2, 2, 1, 25), (4, 0, 1, 0)]


def test_fraud_review_flags_manipulation_in_payout_month(spark, landing):
    rng = random.Random(9)
    landing.basics()
    for i in range(12):
        landing.courier(f"c{i}")
        landing.restaurant(f"r{i}")
    for i in range(600):
        order = f"o{i}"
        courier = f"c{rng.randrange(12)}"
        restaurant = f"r{rng.randrange(12)}"
        landing.order(order, restaurant=restaurant)
        paid_with_bonuses = rng.random() < (0.6 if restaurant == "r7" else 0.03)
        landing.payment(
            order, line_item("p1", 100, paid=70 if paid_with_bonuses else 0)
        )
        landing.delivery(order, order, courier, rate=rng.choice((3, 4, 5)))
        if rng.random() < (0.7 if courier == "c5" else 0.03):
            landing.delivery(order, order, courier, rate=5)
    # In December, which is already paid out, only a different courier's ratings were raised.
    landing.order("december", "2023-12-15")
    for i in range(900):
        courier = "c5" if i > 100 else "c6"
        for rate in (3, 5 if courier == "c6" else 3):
            landing.delivery(f"d{i}", "december", courier, rate)

    review_df = payout_fraud_review(
        spark, landing.land(), run_date=ts("2024-02-10").date()
    )

    flagged = rows(
        review_df.where("reasons != ''"), "payee_id", "review_rank", "reasons"
    )
    assert [row[:2] for row in flagged] == [("c5", 1), ("r7", 1)]
    assert (
        "rating_raised_later" in flagged[0][2]
        and flagged[1][2] == "paid_mostly_in_bonuses"
    )
    assert review_df.count() == 24

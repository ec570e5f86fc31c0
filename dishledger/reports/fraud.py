"""Fraud risk scoring that ranks couriers and restaurants for review.

Each signal is a boolean predicate on a delivery or an order, such as whether its rating was
raised later. Every signal also has legitimate causes, so a payee is an outlier only when its hit
rate exceeds the baseline by more than chance and normal variation between payees can explain.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dishledger.functions.money import TOTAL_TYPE
from dishledger.marts import ledger, settlement
from dishledger.operators.ordered import add_row_numbers
from dishledger.snowflake.derive import Derivation
from dishledger.snowflake.loads import DELIVERY_INTAKE, PAYMENT_INTAKE
from dishledger.snowflake.tables import DIM_ORDERS, FACT_DELIVERIES, FACT_PRODUCT_SALES
from dishledger.sources.documents import CLOSED
from dishledger.sources.extracts import Extracts
from dishledger.storage.scratch import materialize

COURIER_SIGNALS = {
    "top_rating": "rate = 5",
    "rating_raised_later": "rate > first_read.rate",
    "tip_raised_later": "tip_sum > first_read.tip_sum",
    "taken_over_later": "courier_id != first_read.courier_id",
    "outsized_tip": "tip_sum > 0.3 * order_sum",
}
RESTAURANT_SIGNALS = {
    "paid_mostly_in_bonuses": "bonus_payment > 0.5 * total_sum",
    "outsized_bonus_grant": "bonus_grant > 0.2 * total_sum",
    "payment_corrected": "payments > 1",
    "cost_above_price": "overpriced_lines > 0",
    "paid_but_not_closed": f"order_status != '{CLOSED}'",
}

# Minimum score, in standard deviations, for a signal to be listed as a reason.
REASON_THRESHOLD = 3.0

_PAYEE_KEY = ["payee_type", "payee_id"]


def _count_signals(
    cases: DataFrame, payee_type: str, signals: dict[str, str]
) -> DataFrame:
    """Count total ``cases`` and matching ``hits`` per payee and ``signal``."""
    counts = cases.groupBy(F.col(f"{payee_type}_id").alias("payee_id")).agg(
        F.count("*").alias("cases"),
        *[
            F.expr(f"count_if({predicate}) as {name}")
            for name, predicate in signals.items()
        ],
    )
    signal_counts = counts.unpivot(
        ["payee_id", "cases"], list(signals), "signal", "hits"
    )
    return signal_counts.withColumn("payee_type", F.lit(payee_type))


def count_courier_signals(deliveries: DataFrame, feed: DataFrame) -> DataFrame:
    first_version = F.expr(
        "min_by(struct(rate, tip_sum, courier_id), seq) as first_read"
    )
    cases = deliveries.join(
        feed.groupBy("delivery_id").agg(first_version), "delivery_id"
    )
    return _count_signals(cases, "courier", COURIER_SIGNALS)


def count_restaurant_signals(
    sales: DataFrame, orders: DataFrame, payments: DataFrame
) -> DataFrame:
    totals = sales.groupBy("order_key").agg(
        *[
            F.sum(name).alias(name)
            for name in ("total_sum", "bonus_payment", "bonus_grant")
        ],
        F.expr("count_if(total_sum > price * count + 0.01) as overpriced_lines"),
    )
    payment_counts = payments.groupBy(F.col("order_id").alias("order_key")).agg(
        F.expr("count(*) payments")
    )
    cases = totals.join(payment_counts, "order_key").join(orders, "order_key")
    return _count_signals(cases, "restaurant", RESTAURANT_SIGNALS)


def _compute_divergence_term(observed: Column, expected: Column) -> Column:
    return F.when(observed > 0, observed * F.log(observed / expected)).otherwise(0.0)


def compute_risk_scores(signal_counts: DataFrame) -> DataFrame:
    """Compute each payee's ``risk_score`` and ``reasons``.

    ``signal_counts`` should be materialized. The broadcast aggregates have one row per signal.
    """
    baseline_rates = signal_counts.groupBy("signal").agg(
        F.expr("(sum(hits) + 0.5) / (sum(cases) + 1) as usual")
    )
    hits = F.col("hits")
    cases = F.col("cases")
    expected = F.expr("cases * usual")
    # The binomial deviance residual is approximately normal, even for rare signals.
    deviance = 2 * (
        _compute_divergence_term(hits, expected)
        + _compute_divergence_term(cases - hits, cases - expected)
    )
    residual = F.signum(hits - expected) * F.sqrt(F.greatest(deviance, F.lit(0.0)))
    residuals = signal_counts.join(F.broadcast(baseline_rates), "signal").withColumn(
        "excess", residual
    )

    # Correct for overdispersion: legitimate payees can also vary more than chance predicts.
    robust_deviation = (
        "greatest(1d, 1.4826 * percentile_approx(abs(excess), 0.5)) as spread"
    )
    dispersion = residuals.groupBy("signal").agg(F.expr(robust_deviation))
    scores = residuals.join(F.broadcast(dispersion), "signal").selectExpr(
        *_PAYEE_KEY, "signal", "cases", "greatest(excess / spread, 0d) as score"
    )
    flagged_signals = F.collect_list(
        F.when(F.col("score") >= REASON_THRESHOLD, F.col("signal"))
    )
    return scores.groupBy(*_PAYEE_KEY).agg(
        F.max("cases").alias("case_count"),
        F.expr("round(sqrt(sum(score * score)), 6) as risk_score"),
        F.concat_ws(", ", F.sort_array(flagged_signals)).alias("reasons"),
    )


def payout_fraud_review(
    spark: SparkSession, sources: str, run_date: date = date(2024, 4, 10)
) -> DataFrame:
    """Rank payees by their ``risk_score`` for the month before ``run_date``.

    ``reward_sum`` is each payee's pending payout for that month.
    """
    facts = (FACT_DELIVERIES, FACT_PRODUCT_SALES)
    derivation = Derivation(Extracts(spark, sources), reread=facts)
    feed, payments, orders, deliveries, sales = derivation.get(
        DELIVERY_INTAKE, PAYMENT_INTAKE, DIM_ORDERS, *facts
    )
    deliveries, sales = (
        df.filter(ledger.in_paid_month(run_date)) for df in (deliveries, sales)
    )
    signal_counts = count_courier_signals(deliveries, feed).unionByName(
        count_restaurant_signals(sales, orders, payments)
    )
    rewards = ledger.monthly_pay(deliveries).selectExpr(
        "'courier' as payee_type",
        "courier_id as payee_id",
        "courier_reward_sum as reward",
    )
    settlements = settlement.daily_pay(sales, orders)
    rewards = rewards.union(
        settlements.selectExpr("'restaurant'", "restaurant_id", "restaurant_reward_sum")
    )
    payouts = rewards.groupBy(*_PAYEE_KEY).agg(F.sum("reward").alias("reward"))

    review = compute_risk_scores(materialize(signal_counts)).join(
        payouts, _PAYEE_KEY, "left"
    )
    review = review.withColumn("lower_risk", -F.col("risk_score"))
    ranked = add_row_numbers(
        review, "review_rank", ["lower_risk", "payee_id"], by=["payee_type"]
    )
    return ranked.selectExpr(
        *_PAYEE_KEY,
        "review_rank",
        "risk_score",
        "reasons",
        "case_count",
        f"cast(coalesce(reward, 0) as {TOTAL_TYPE}) as reward_sum",
    )

"""Loyalty programme reports built from the bonus event log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dishledger.functions.money import TOTAL_TYPE, zero_if_null, percent_of
from dishledger.functions.times import month_start
from dishledger.operators import checks
from dishledger.operators.dedupe import first_per_key, last_per_key
from dishledger.operators.frames import union_all
from dishledger.operators.ordered import as_of_join, partition_ordered_rows
from dishledger.sources import outbox
from dishledger.sources.extracts import BONUS_OUTBOX, BONUS_RANKS, Extracts
from dishledger.storage.scratch import materialize_with_metrics

EVENT_ORDER = ["event_ts", "event_id"]


def bonus_balance_reconciliation(spark: SparkSession, sources: str) -> DataFrame:
    """Reconcile each reported balance against the previous balance plus intervening movements."""
    events = Extracts(spark, sources).read(BONUS_OUTBOX)
    event_cols = ["user_id", *EVENT_ORDER]
    net_grant = outbox.sum_payment_lines("bonus_grant") - outbox.sum_payment_lines(
        "bonus_payment"
    )
    timeline = union_all(
        [
            outbox.parse_events(events, outbox.PAYMENT).select(
                *event_cols, net_grant.alias("movement")
            ),
            outbox.parse_events(events, outbox.RANK).selectExpr(
                *event_cols, "rank_award as movement"
            ),
            outbox.parse_events(events, outbox.BALANCE).select(*event_cols, "balance"),
        ],
        fill_missing=True,
    )
    # A statement covers the events after one balance event, up to and including the next.
    balance_event = F.when(
        F.col("balance").isNotNull(), F.struct("event_id", "balance")
    )
    ordered = partition_ordered_rows(timeline, EVENT_ORDER, by=["user_id"])
    with_opening = ordered.latest("opening", balance_event, inclusive=False)
    statements = with_opening.rows.groupBy("user_id", "opening").agg(
        F.sum("movement").alias("moved"), F.max(balance_event).alias("closing")
    )
    expected_balance = (zero_if_null("opening.balance") + zero_if_null("moved")).cast(
        TOTAL_TYPE
    )
    return statements.filter("closing is not null").select(
        "closing.event_id",
        "user_id",
        "closing.balance",
        expected_balance.alias("expected_balance"),
        (F.col("closing.balance") - expected_balance)
        .cast(TOTAL_TYPE)
        .alias("difference"),
    )


def bonus_liability_monthly(spark: SparkSession, sources: str) -> DataFrame:
    """Return the outstanding bonus balance across all accounts at each month end.

    Uses a running sum of monthly deltas, so inactive accounts need no forward-filled rows.
    """
    balances = outbox.parse_events(
        Extracts(spark, sources).read(BONUS_OUTBOX), outbox.BALANCE
    )
    balances = balances.withColumn("month_start", month_start("event_ts"))
    # Deduplicate first so the window processes at most one row per account and calendar month.
    closing_balances = last_per_key(balances, ["user_id", "month_start"], EVENT_ORDER)
    previous_balance = F.lag("balance").over(
        Window.partitionBy("user_id").orderBy("month_start")
    )
    deltas = (
        closing_balances.withColumn("previous", previous_balance)
        .groupBy("month_start")
        .agg(
            F.expr("count_if(previous is null) as opened"),
            F.expr("sum(balance - coalesce(previous, 0)) as change"),
        )
    )
    deltas, month_bounds = materialize_with_metrics(
        deltas,
        first=F.min("month_start").cast("string"),
        last=F.max("month_start").cast("string"),
    )
    first_month, last_month = (
        F.lit(month).cast("date") for month in month_bounds.values()
    )
    calendar = F.explode(
        F.sequence(first_month, last_month, F.expr("interval 1 month"))
    ).alias("month_start")
    months = spark.range(1).select(calendar).join(deltas, "month_start", "left")
    totals = (
        partition_ordered_rows(months, ["month_start"])
        .running_sum("account_count", F.col("opened"))
        .running_sum("liability_sum", F.col("change"))
    )
    return totals.rows.select(
        "month_start",
        "account_count",
        F.col("liability_sum").cast(TOTAL_TYPE),
        zero_if_null("change").cast(TOTAL_TYPE).alias("liability_change"),
    )


def sales_by_rank(spark: SparkSession, sources: str) -> DataFrame:
    """Aggregate monthly spending and bonus cost by the customer's loyalty rank at payment time."""
    extracts = Extracts(spark, sources)
    events = extracts.read(BONUS_OUTBOX)
    event_cols = ["user_id", *EVENT_ORDER]
    measures = {
        "product_cost": "cost_sum",
        "bonus_payment": "bonus_payment_sum",
        "bonus_grant": "bonus_grant_sum",
    }
    lines = outbox.explode_payment_lines(outbox.parse_events(events, outbox.PAYMENT))
    lines = lines.select("order_id", "product_id", "position", *event_cols, *measures)
    latest_lines = last_per_key(
        lines, ["order_id", "product_id"], ["event_id", "position"]
    )
    rank_changes = outbox.parse_events(events, outbox.RANK).select(
        *event_cols, "rank_id"
    )
    with_rank = as_of_join(
        latest_lines.select(*event_cols, *measures),
        rank_changes,
        ["user_id"],
        EVENT_ORDER,
    )

    totals = with_rank.groupBy(
        month_start("event_ts").alias("month_start"), "rank_id"
    ).agg(
        F.count_distinct("user_id").alias("user_count"),
        *[
            F.sum(column).cast(TOTAL_TYPE).alias(alias)
            for column, alias in measures.items()
        ],
    )
    snapshots = extracts.read(BONUS_RANKS).filter(checks.is_valid(BONUS_RANKS))
    ranks = last_per_key(snapshots, ["id"], ["fetched_at"]).selectExpr(
        "id as rank_id", "name as rank_name", "bonus_percent"
    )
    return totals.join(ranks, "rank_id", "left").select(
        "month_start", *ranks.columns, "user_count", *measures.values()
    )


def bonus_grant_audit(spark: SparkSession, sources: str) -> DataFrame:
    """Compare each order's bonus grant with the grant expected from the account's prior spending.

    Uses each order's first payment with line items, since the grant was based on that payment.
    The earned rank is the highest tier reached under the rules in effect at that time, regardless
    of the account's assigned rank; ties go to the smallest id. If no tier is reached, the rank,
    expected grant and gap are null.
    """
    extracts = Extracts(spark, sources)
    payments = outbox.parse_events(extracts.read(BONUS_OUTBOX), outbox.PAYMENT)
    cash_paid = outbox.sum_payment_lines("product_cost") - outbox.sum_payment_lines(
        "bonus_payment"
    )
    totals = payments.filter(F.size("product_payments") > 0).select(
        *("order_id", "user_id", *EVENT_ORDER),
        cash_paid.cast(TOTAL_TYPE).alias("cash_paid"),
        outbox.sum_payment_lines("bonus_grant").cast(TOTAL_TYPE).alias("granted"),
    )
    orders = partition_ordered_rows(
        first_per_key(totals, ["order_id"], ["event_id"]), EVENT_ORDER, ["user_id"]
    )
    spending = orders.running_sum(
        "spent_before", F.col("cash_paid"), inclusive=False
    ).rows
    with_tiers = as_of_join(
        spending, _build_rank_tiers(extracts.read(BONUS_RANKS)), [], ["event_ts"]
    )

    earned_tier = F.get(
        F.filter("ladder", lambda tier: tier["threshold"] <= F.col("spent_before")), 0
    )
    expected_grant = percent_of(F.col("cash_paid"), earned_tier["bonus_percent"])
    return with_tiers.select(
        *("order_id", "user_id", "cash_paid", "granted"),
        F.col("spent_before").cast(TOTAL_TYPE),
        earned_tier["id"].alias("earned_rank_id"),
        expected_grant.alias("expected_grant"),
    ).withColumn(
        "grant_gap", (F.col("granted") - F.col("expected_grant")).cast(TOTAL_TYPE)
    )


def _build_rank_tiers(snapshots: DataFrame) -> DataFrame:
    """Collect each snapshot's rank tiers into a ``ladder`` array, highest threshold first.

    Tiers are effective from ``event_ts``. The earliest snapshot also applies retroactively, so
    its ``event_ts`` is null, which sorts first.
    """
    (earliest_ts,) = snapshots.agg(F.min("fetched_at").cast("string")).first()
    fetched_at = F.col("fetched_at")
    threshold = F.col("min_payment_threshold")
    effective_from = F.when(
        fetched_at > F.lit(earliest_ts).cast("timestamp_ntz"), fetched_at
    )
    tier = F.struct(
        (-threshold).alias("step"), "id", threshold.alias("threshold"), "bonus_percent"
    )
    sorted_tiers = F.sort_array(F.collect_set(tier)).alias("ladder")
    return snapshots.groupBy(effective_from.alias("event_ts")).agg(sorted_tiers)

-- uses: events_bonus_transaction
WITH first_payments AS (
    SELECT order_id, event_id, event_ts, user_id,
           sum(product_cost) - sum(bonus_payment) AS cash_paid, sum(bonus_grant) AS granted
    FROM events_bonus_transaction
    GROUP BY order_id, event_id, event_ts, user_id
    QUALIFY event_id = min(event_id) OVER (PARTITION BY order_id)
), spending AS (
    SELECT *, sum(cash_paid) OVER (PARTITION BY user_id ORDER BY event_ts, event_id) - cash_paid
               AS spent_before,
           coalesce(
               (SELECT max(fetched_at) FROM bonus_ranks WHERE fetched_at <= event_ts),
               (SELECT min(fetched_at) FROM bonus_ranks)
           ) AS rules_of
    FROM first_payments
)
SELECT order_id, user_id, cash_paid, granted, spent_before, id AS earned_rank_id,
       round(cash_paid * bonus_percent * 0.01, 5)::DECIMAL(38, 5) AS expected_grant,
       granted - expected_grant AS grant_gap
FROM spending
LEFT JOIN bonus_ranks ON fetched_at = rules_of AND min_payment_threshold <= spent_before
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY min_payment_threshold DESC, id) = 1

-- uses: events_bonus_transaction, events_user_rank, events_user_balance
WITH timeline AS (
    SELECT event_id, event_ts, user_id, sum(bonus_grant - bonus_payment) AS movement
    FROM events_bonus_transaction GROUP BY ALL
    UNION ALL BY NAME
    SELECT event_id, event_ts, user_id, rank_award AS movement FROM events_user_rank
    UNION ALL BY NAME SELECT *, 0 AS movement FROM events_user_balance
), reports AS (
    SELECT *, sum(movement) OVER (PARTITION BY user_id ORDER BY event_ts, event_id) AS moved
    FROM timeline
    QUALIFY balance IS NOT NULL
)
SELECT event_id, user_id, balance,
       (moved + lag(balance - moved, 1, 0) OVER (PARTITION BY user_id ORDER BY event_ts, event_id))
           ::DECIMAL(38, 5) AS expected_balance,
       (balance - expected_balance)::DECIMAL(38, 5) AS difference
FROM reports

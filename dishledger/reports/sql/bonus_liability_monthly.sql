-- uses: events_user_balance
WITH months AS (
    SELECT unnest(generate_series(date_trunc('month', min(event_ts)),
                                  date_trunc('month', max(event_ts)), INTERVAL 1 MONTH))::DATE
               AS month_start
    FROM events_user_balance
), month_ends AS (
    SELECT month_start, balance
    FROM months JOIN events_user_balance ON event_ts < month_start + INTERVAL 1 MONTH
    QUALIFY row_number() OVER (
        PARTITION BY month_start, user_id ORDER BY event_ts DESC, event_id DESC
    ) = 1
)
SELECT month_start, count(*) AS account_count, sum(balance) AS liability_sum,
       sum(balance) - lag(sum(balance), 1, 0) OVER (ORDER BY month_start) AS liability_change
FROM month_ends
GROUP BY month_start

-- uses: events_bonus_transaction, events_user_rank, stg_bonus_ranks
WITH final_lines AS (
    FROM events_bonus_transaction
    QUALIFY row_number() OVER (
        PARTITION BY order_id, product_id ORDER BY event_id DESC, position DESC
    ) = 1
), ranked AS (
    SELECT * REPLACE (
               last_value(rank_id IGNORE NULLS)
                   OVER (PARTITION BY user_id ORDER BY event_ts, event_id) AS rank_id
           )
    FROM (FROM final_lines UNION ALL BY NAME FROM events_user_rank)
)
SELECT date_trunc('month', event_ts)::DATE AS month_start, rank_id, r.name AS rank_name,
       bonus_percent, count(DISTINCT user_id) AS user_count, sum(product_cost) AS cost_sum,
       sum(bonus_payment) AS bonus_payment_sum, sum(bonus_grant) AS bonus_grant_sum
FROM ranked LEFT JOIN stg_bonus_ranks AS r ON rank_id = r.id
WHERE product_id IS NOT NULL
GROUP BY ALL

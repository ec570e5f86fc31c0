-- uses: dated_deliveries, courier_versions
WITH totals AS (
    SELECT courier_id, courier_name,
           year(order_ts)::INTEGER AS settlement_year, month(order_ts)::INTEGER AS settlement_month,
           count(DISTINCT order_key) AS orders_count, sum(order_sum) AS total,
           sum(tip_sum) AS tips, sum(rate) AS stars, count(*) AS n
    FROM dated_deliveries JOIN courier_versions USING (courier_id)
    WHERE is_open AND active_from = courier_active_from AND year(order_ts) >= 2023
    GROUP BY ALL
)
SELECT courier_id, courier_name, settlement_year, settlement_month, orders_count,
       total::DECIMAL(14, 2) AS orders_total_sum,
       (((200000 * stars + n) // (2 * n))::BIGINT * 0.00001)::DECIMAL(14, 5) AS rate_avg,
       (total * 0.25)::DECIMAL(14, 2) AS order_processing_fee,
       CASE WHEN 10 * stars < 40 * n THEN greatest(total * 0.05, 100)
            WHEN 10 * stars < 45 * n THEN total * 0.07
            WHEN 10 * stars < 49 * n THEN total * 0.08
            ELSE total * 0.10 END::DECIMAL(14, 2) AS courier_order_sum,
       tips::DECIMAL(14, 2) AS courier_tips_sum,
       (tips * 0.95)::DECIMAL(14, 2) AS courier_reward_sum
FROM totals

-- uses: priced_deliveries, courier_versions
SELECT basis, courier_id, courier_name, settlement_year, settlement_month,
       count(DISTINCT order_key) AS orders_count,
       sum(order_sum)::DECIMAL(14, 2) AS orders_total_sum,
       (((200000 * sum(rate) + count(*)) // (2 * count(*)))::BIGINT * 0.00001)::DECIMAL(14, 5)
           AS rate_avg,
       (sum(order_sum) * 0.25)::DECIMAL(14, 2) AS order_processing_fee,
       sum(delivery_pay)::DECIMAL(14, 2) AS courier_order_sum,
       sum(tip_sum)::DECIMAL(14, 2) AS courier_tips_sum,
       (sum(delivery_pay) + sum(tip_sum) * 0.95)::DECIMAL(14, 2) AS courier_reward_sum
FROM priced_deliveries JOIN courier_versions USING (courier_id)
WHERE is_open
GROUP BY ALL

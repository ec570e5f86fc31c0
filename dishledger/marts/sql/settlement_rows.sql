-- uses: fact_product_sales, dim_orders, dim_restaurants, published_sales
WITH sales AS (
    SELECT 'final' AS basis, * FROM fact_product_sales JOIN dim_orders USING (order_key)
    UNION ALL BY NAME SELECT 'published' AS basis, * FROM published_sales
)
SELECT basis, restaurant_id, restaurant_active_from, restaurant_name,
       order_ts::DATE AS settlement_date,
       sum(count)::BIGINT AS orders_count,
       sum(total_sum)::DECIMAL(14, 2) AS orders_total_sum,
       sum(bonus_payment)::DECIMAL(14, 2) AS orders_bonus_payment_sum,
       sum(bonus_grant)::DECIMAL(14, 2) AS orders_bonus_granted_sum,
       (sum(total_sum) * 0.25)::DECIMAL(14, 2) AS order_processing_fee,
       sum(total_sum * 0.75 - bonus_payment)::DECIMAL(14, 2) AS restaurant_reward_sum
FROM sales JOIN dim_restaurants USING (restaurant_id)
WHERE order_status = 'CLOSED' AND active_from = restaurant_active_from
GROUP BY ALL

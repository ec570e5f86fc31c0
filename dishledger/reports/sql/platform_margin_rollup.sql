-- uses: dim_orders, fact_product_sales, join_delivery_snowflake
WITH per_order AS (
    SELECT date_trunc('month', order_ts)::DATE AS order_month, restaurant_id,
           (SELECT coalesce(sum(total_sum * 0.25), 0) FROM fact_product_sales
            WHERE order_key = o.order_key AND order_status = 'CLOSED') AS fee,
           (SELECT coalesce(sum(delivery_pay), 0) FROM join_delivery_snowflake
            WHERE order_key = o.order_key) AS pay
    FROM dim_orders AS o
)
SELECT (grouping(order_month) + grouping(restaurant_id))::INTEGER AS level,
       order_month, restaurant_id, count(*) AS orders_count,
       sum(fee)::DECIMAL(20, 2) AS fee_sum,
       sum(pay)::DECIMAL(20, 2) AS courier_pay_sum,
       sum(fee - pay)::DECIMAL(20, 2) AS margin_sum
FROM per_order
GROUP BY ROLLUP (order_month, restaurant_id)
HAVING count(*) > 0

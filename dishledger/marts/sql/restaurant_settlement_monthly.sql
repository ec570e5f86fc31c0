-- uses: fact_product_sales, dim_orders, restaurant_versions
WITH statements AS (
    SELECT restaurant_id, restaurant_name,
           year(order_ts)::INTEGER AS settlement_year, month(order_ts)::INTEGER AS settlement_month,
           count(DISTINCT order_key) AS orders_count,
           sum(total_sum)::DECIMAL(14, 2) AS orders_total_sum,
           sum(bonus_payment)::DECIMAL(14, 2) AS orders_bonus_payment_sum,
           sum(bonus_grant)::DECIMAL(14, 2) AS orders_bonus_granted_sum,
           (sum(total_sum) * 0.25)::DECIMAL(14, 2) AS order_processing_fee,
           sum(total_sum * 0.75 - bonus_payment)::DECIMAL(14, 2) AS restaurant_reward_sum
    FROM fact_product_sales
    JOIN dim_orders USING (order_key)
    JOIN restaurant_versions USING (restaurant_id)
    WHERE order_status = 'CLOSED' AND is_open
    GROUP BY ALL
)
SELECT *, [
           day
           FOR day IN [
               last_day(make_date(settlement_year, settlement_month, 1)) + n::INTEGER
               FOR n IN range(1, 21)
           ]
           IF isodow(day) <= 5
       ][10] AS pay_by
FROM statements

-- uses: fact_product_sales, dim_orders, dim_restaurants, dim_products
SELECT order_key, product_id, order_status, order_ts::DATE AS order_date, user_id, o.restaurant_id,
       restaurant_name, product_name, count, total_sum, bonus_payment, bonus_grant
FROM fact_product_sales
JOIN dim_orders AS o USING (order_key)
JOIN dim_products USING (product_id)
JOIN dim_restaurants AS r
    ON r.restaurant_id = o.restaurant_id AND r.active_from = o.restaurant_active_from

-- uses: fact_product_sales, dim_orders, product_price_history
SELECT order_key, s.product_id, o.restaurant_id, price, product_price AS menu_price,
       ((price - product_price) * count)::DECIMAL(38, 5) AS price_gap,
       CASE WHEN product_price IS NULL THEN 'not_on_menu'
            WHEN product_price < price THEN 'overcharged'
            ELSE 'undercharged' END AS finding
FROM fact_product_sales AS s
JOIN dim_orders AS o USING (order_key)
LEFT JOIN product_price_history AS h
    ON h.restaurant_id = o.restaurant_id AND h.product_id = s.product_id
    AND active_from <= order_ts AND order_ts < active_to
WHERE price IS DISTINCT FROM product_price

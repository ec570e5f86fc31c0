-- uses: payment_checks, dim_orders
SELECT event_id, order_id, line_count, unknown_lines,
       CASE WHEN negative THEN 'rejected'
            WHEN order_key IS NULL THEN 'unknown_order'
            WHEN unknown_lines > 0 THEN 'unknown_product'
            ELSE 'loaded' END AS outcome,
       if(outcome = 'loaded', 0, cost)::DECIMAL(38, 5) AS held_cost
FROM payment_checks LEFT JOIN dim_orders ON order_id = order_key

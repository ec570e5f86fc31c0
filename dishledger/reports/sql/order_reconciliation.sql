-- uses: dim_orders, fact_product_sales, fact_deliveries
WITH totals AS (
    SELECT order_key, order_status,
           (SELECT sum(total_sum) FROM fact_product_sales WHERE order_key = o.order_key)
               AS sales_total,
           (SELECT sum(order_sum) FROM fact_deliveries WHERE order_key = o.order_key)
               AS delivered_total,
           (SELECT count(*) FROM fact_deliveries WHERE order_key = o.order_key) AS delivery_count
    FROM dim_orders AS o
)
SELECT *,
       CASE WHEN order_status != 'CLOSED'
                THEN if(coalesce(sales_total, delivered_total) IS NULL, 'ok', 'not_closed')
            WHEN sales_total IS NULL THEN 'no_payment'
            WHEN delivered_total IS NULL THEN 'no_delivery'
            WHEN sales_total != delivered_total THEN 'amount_differs'
            ELSE 'ok' END AS verdict
FROM totals

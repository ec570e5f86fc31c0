-- uses: fact_product_sales, dim_orders, dim_products
WITH sold AS (
    SELECT o.restaurant_id, date_trunc('month', order_ts)::DATE AS month_start, product_id,
           product_name, sum(count)::BIGINT AS units, sum(total_sum) AS revenue
    FROM fact_product_sales
    JOIN dim_orders AS o USING (order_key)
    JOIN dim_products USING (product_id)
    WHERE order_status = 'CLOSED'
    GROUP BY ALL
)
SELECT restaurant_id, month_start,
       (row_number() OVER (monthly ORDER BY revenue DESC, product_id))::INTEGER AS product_rank,
       product_id, product_name, units, revenue,
       revenue::DOUBLE / nullif(sum(revenue) OVER monthly, 0)::DOUBLE AS revenue_share
FROM sold
WINDOW monthly AS (PARTITION BY restaurant_id, month_start)
QUALIFY product_rank <= 5

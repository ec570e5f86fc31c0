-- uses: events_bonus_transaction
WITH baskets AS (
    SELECT order_id, product_id, count(*) OVER (PARTITION BY product_id) AS support
    FROM events_bonus_transaction
    GROUP BY order_id, product_id
)
SELECT a.product_id, b.product_id AS other_product_id, count(*) AS basket_count,
       count(*) / a.support AS confidence,
       confidence * (SELECT count(DISTINCT order_id) FROM baskets) / b.support AS lift
FROM baskets AS a JOIN baskets AS b ON a.order_id = b.order_id AND a.product_id != b.product_id
GROUP BY a.product_id, b.product_id, a.support, b.support
HAVING count(*) >= 3

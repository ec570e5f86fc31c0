-- uses: menu_queue, explode_menu, restaurant_versions
WITH first_seen AS (
    SELECT item.*, fetched_at
    FROM explode_menu AS item JOIN menu_queue USING (seq)
    WHERE blocked_by_seq IS NULL AND product_price >= 0
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY seq, position) = 1
)
SELECT product_id, product_name, product_price, p.active_from, TIMESTAMP '2099-12-31' AS active_to,
       p.restaurant_id, v.active_from AS restaurant_active_from
FROM first_seen AS p
ASOF JOIN restaurant_versions AS v
    ON p.restaurant_id = v.restaurant_id AND fetched_at >= applies_from

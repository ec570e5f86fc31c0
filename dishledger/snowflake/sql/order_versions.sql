-- uses: order_queue, restaurant_versions
SELECT o.* EXCLUDE (miss, blocked_by_seq), v.active_from AS restaurant_active_from, blocked_by_seq
FROM order_queue AS o
ASOF JOIN restaurant_versions AS v
    ON o.restaurant_id = v.restaurant_id AND fetched_at >= applies_from

-- uses: valid_deliveries, dim_orders, courier_versions
-- Every feed row that can become a fact. order_ts is the order system's.
SELECT delivery_id, order_key, d.courier_id, v.active_from AS courier_active_from,
       date_trunc('second', delivery_ts) AS delivery_ts, rate, order_sum, tip_sum,
       o.order_ts, seq, fetched_at
FROM valid_deliveries AS d
JOIN dim_orders AS o ON order_id = order_key
ASOF JOIN courier_versions AS v ON d.courier_id = v.courier_id AND fetched_at >= applies_from

-- uses: valid_deliveries, dim_orders, dim_couriers, resolved_deliveries
SELECT seq, delivery_id, order_id, courier_id,
       order_id NOT IN (SELECT order_key FROM dim_orders) AS order_missing,
       courier_id NOT IN (SELECT courier_id FROM dim_couriers) AS courier_missing,
       EXISTS (
           FROM resolved_deliveries AS r WHERE r.delivery_id = d.delivery_id AND r.seq > d.seq
       ) AS superseded
FROM valid_deliveries AS d
WHERE seq NOT IN (SELECT seq FROM resolved_deliveries)

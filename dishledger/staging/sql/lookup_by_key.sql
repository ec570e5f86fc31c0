-- uses: stg_deliveries
SELECT * EXCLUDE (delivery_json)
FROM stg_deliveries
SEMI JOIN (FROM feed_deliveries WHERE rate = 1) USING (order_id, delivery_id, courier_id)

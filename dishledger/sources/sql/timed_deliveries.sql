-- uses: valid_deliveries
SELECT *
FROM valid_deliveries
QUALIFY seq = max(seq) OVER (PARTITION BY delivery_id) AND delivery_ts > order_ts

-- uses: resolved_deliveries
SELECT * FROM resolved_deliveries QUALIFY seq = max(seq) OVER (PARTITION BY delivery_id)

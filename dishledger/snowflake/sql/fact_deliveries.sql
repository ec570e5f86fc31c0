-- uses: dated_deliveries
SELECT * EXCLUDE (order_ts, seq, fetched_at) FROM dated_deliveries

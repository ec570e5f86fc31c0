SELECT *
FROM feed_deliveries
WHERE COLUMNS(* EXCLUDE (rate, order_sum, tip_sum)) IS NOT NULL

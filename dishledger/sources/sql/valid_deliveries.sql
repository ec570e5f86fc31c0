SELECT *
FROM feed_deliveries
WHERE COLUMNS(*) IS NOT NULL
  AND rate BETWEEN 1 AND 5 AND order_sum >= 0 AND tip_sum >= 0
  AND year(delivery_ts) BETWEEN 2020 AND 2499

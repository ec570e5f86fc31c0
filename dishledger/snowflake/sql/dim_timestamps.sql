-- uses: order_documents
WITH seconds AS (
    SELECT date_trunc('second', delivery_ts) AS ts FROM feed_deliveries
    UNION SELECT order_ts FROM order_documents WHERE well_formed
)
SELECT ts, year(ts)::INTEGER AS year, month(ts)::INTEGER AS month, day(ts)::INTEGER AS day,
       strftime(ts, '%H:%M:%S') AS time, ts::DATE AS date
FROM seconds
WHERE year(ts) BETWEEN 2020 AND 2499

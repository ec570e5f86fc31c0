-- uses: timed_deliveries
WITH marked AS (
    SELECT courier_id, delivery_id, order_ts, delivery_ts,
           coalesce(order_ts > max(delivery_ts) OVER (
               PARTITION BY courier_id ORDER BY order_ts, delivery_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ), true) AS starts_period
    FROM timed_deliveries
), numbered AS (
    SELECT *, count(*) FILTER (starts_period)
                  OVER (PARTITION BY courier_id ORDER BY order_ts, delivery_id) AS period
    FROM marked
), steps AS (
    SELECT courier_id, period, order_ts AS ts, 1 AS step FROM numbered
    UNION ALL SELECT courier_id, period, delivery_ts, -1 FROM numbered
)
SELECT courier_id, min(ts) AS period_start, max(ts) AS period_end,
       count(*) // 2 AS delivery_count, max(open_now)::BIGINT AS peak_open
FROM (SELECT *, sum(step) OVER (PARTITION BY courier_id ORDER BY ts, step) AS open_now FROM steps)
GROUP BY courier_id, period

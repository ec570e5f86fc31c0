-- uses: stageable_deliveries
WITH reads AS (
    SELECT order_id, delivery_id, courier_id,
           count(*) FILTER (captured) AS reads_captured,
           max(seq) FILTER (captured) AS staged_seq,
           max(seq) AS latest_seq
    FROM (
        SELECT *, order_ts >= fetched_at::DATE - 7 AND order_ts < fetched_at::DATE AS captured
        FROM stageable_deliveries
    )
    GROUP BY ALL
), contents AS (
    SELECT seq, (order_ts, delivery_ts, rate, order_sum, tip_sum) AS content FROM feed_deliveries
)
SELECT reads.*,
       CASE WHEN staged_seq IS NULL THEN 'missed'
            WHEN staged.content IS NOT DISTINCT FROM latest.content THEN 'current'
            ELSE 'stale' END AS status
FROM reads
JOIN contents AS latest ON latest.seq = latest_seq
LEFT JOIN contents AS staged ON staged.seq = staged_seq

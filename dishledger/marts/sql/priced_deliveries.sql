-- uses: resolved_deliveries, dated_deliveries
-- Delivery facts with their pay, on three bases: everything, what was known on 2024-03-10, and
-- what was known on the pay day of each order's own month.
WITH pay_days AS (
    SELECT DISTINCT date_trunc('month', order_ts) AS paid_month,
           paid_month + INTERVAL 1 MONTH + INTERVAL 9 DAYS AS pay_day
    FROM resolved_deliveries
), facts AS (
    SELECT 'final' AS basis, * FROM dated_deliveries
    UNION ALL
    SELECT 'published', * FROM resolved_deliveries
    WHERE fetched_at < '2024-03-10'
    QUALIFY seq = max(seq) OVER (PARTITION BY delivery_id)
    UNION ALL
    SELECT 'paid', d.* FROM resolved_deliveries AS d JOIN pay_days ON fetched_at < pay_day
    QUALIFY seq = max(seq) OVER (PARTITION BY delivery_id, paid_month)
        AND date_trunc('month', order_ts) = paid_month
), tiered AS (
    SELECT *,
           year(order_ts)::INTEGER AS settlement_year,
           month(order_ts)::INTEGER AS settlement_month,
           10 * sum(rate) OVER courier_month // count(*) OVER courier_month AS tenths,
           CASE WHEN tenths < 40 THEN 1 WHEN tenths < 45 THEN 2 WHEN tenths < 49 THEN 3 ELSE 4 END
               AS tier
    FROM facts
    WINDOW courier_month AS (PARTITION BY basis, courier_id, date_trunc('month', order_ts))
)
SELECT *,
       [0.05, 0.07, 0.08, 0.10][tier]::DECIMAL(3, 2) AS pay_share,
       greatest(order_sum * pay_share, [100, 150, 175, 200][tier])::DECIMAL(18, 7) AS delivery_pay
FROM tiered

WITH first_arrivals AS (
    SELECT delivery_id, if(fetched_at < '2024-02-01', 1, 2) AS load_number, seq AS first_seq
    FROM feed_deliveries
    WHERE delivery_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY delivery_id ORDER BY load_number, seq) = 1
)
SELECT delivery_id, row_number() OVER (ORDER BY load_number, first_seq) AS id,
       load_number, first_seq
FROM first_arrivals

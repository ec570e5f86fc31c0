WITH sides AS (
    SELECT delivery_id, fetched_at >= '2024-02-01' AS in_batch,
           struct_pack(order_id, courier_id, order_ts, delivery_ts, rate, order_sum, tip_sum)
               AS content
    FROM feed_deliveries
    WHERE delivery_id IS NOT NULL
    QUALIFY seq = max(seq) OVER (PARTITION BY delivery_id, in_batch)
)
SELECT delivery_id, unnest(coalesce(batch.content, stored.content)),
       CASE WHEN stored.in_batch IS NULL THEN 'inserted'
            WHEN batch.in_batch IS NULL THEN 'kept'
            WHEN batch.content IS NOT DISTINCT FROM stored.content THEN 'unchanged'
            ELSE 'updated' END AS action
FROM (FROM sides WHERE in_batch) AS batch
FULL JOIN (FROM sides WHERE NOT in_batch) AS stored USING (delivery_id)

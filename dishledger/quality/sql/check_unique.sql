-- uses: stg_deliveries, src_table_snapshot, events_bonus_transaction
WITH keys AS (
    SELECT 'event_id' AS check_name, id::TEXT AS key_1, '' AS key_2 FROM bonus_outbox
    UNION ALL SELECT 'staged_delivery', delivery_id, '' FROM stg_deliveries
    UNION ALL SELECT 'account_user', order_user_id, '' FROM src_table_snapshot
    UNION ALL SELECT 'order_product', order_id, product_id FROM events_bonus_transaction
)
SELECT *, count(*) AS row_count FROM keys GROUP BY ALL HAVING count(*) > 1

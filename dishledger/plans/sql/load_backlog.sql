-- uses: check_payloads, check_rows, order_documents, list_pages, list_records, decoded_events
-- uses: explode_menu, menu_queue, order_queue, resolve_skip_miss, resolve_all_or_nothing
WITH list_loads(feed, load) AS (
    VALUES ('courier_pages', 'dim_couriers'), ('restaurant_pages', 'dim_restaurants')
), quarantined(load, reason) AS (
    SELECT CASE source WHEN 'user_docs' THEN 'dim_users'
                       WHEN 'restaurant_docs' THEN 'dim_products'
                       WHEN 'order_docs' THEN 'dim_orders'
                       ELSE 'fact_product_sales' END,
           field || ': ' || problem
    FROM check_payloads
    WHERE source != 'bonus_outbox'
       OR row_id IN (SELECT event_id FROM decoded_events WHERE event_type = 'bonus_transaction')
    UNION ALL
    SELECT 'dim_orders', 'date: range'
    FROM order_documents WHERE well_formed AND year(order_ts) NOT BETWEEN 2020 AND 2499
    UNION ALL
    SELECT 'fact_product_sales', 'product_payments: range'
    FROM resolve_all_or_nothing WHERE outcome = 'rejected'
    UNION ALL
    SELECT 'menu_items', 'product_price: range'
    FROM explode_menu JOIN menu_queue USING (seq) WHERE product_price < 0 AND blocked_by_seq IS NULL
    UNION ALL
    SELECT 'fact_deliveries', column_name || ': ' || rule FROM check_rows
    UNION ALL
    SELECT load, 'body: unreadable' FROM list_pages NATURAL JOIN list_loads WHERE records IS NULL
    UNION ALL
    SELECT load, 'object_id: missing'
    FROM list_records NATURAL JOIN list_loads WHERE object_id IS NULL
    UNION ALL
    SELECT load, 'name: missing' FROM list_records NATURAL JOIN list_loads WHERE name IS NULL
), everything AS (
    SELECT load, 'quarantined' AS state, reason FROM quarantined
    UNION ALL
    SELECT 'fact_deliveries', 'pending', 'unknown_order' FROM resolve_skip_miss WHERE order_missing
    UNION ALL
    SELECT 'fact_deliveries', 'pending', 'unknown_courier'
    FROM resolve_skip_miss WHERE courier_missing
    UNION ALL
    SELECT 'fact_product_sales', 'pending', outcome
    FROM resolve_all_or_nothing WHERE outcome = 'unknown_order'
    UNION ALL
    SELECT 'fact_product_sales', 'pending', 'unknown_product'
    FROM resolve_all_or_nothing WHERE outcome LIKE 'unknown%' AND unknown_lines > 0
    UNION ALL
    SELECT 'dim_orders', 'queued', 'past_cursor' FROM order_queue WHERE blocked_by_seq IS NOT NULL
    UNION ALL
    SELECT 'dim_products', 'queued', 'past_cursor' FROM menu_queue WHERE blocked_by_seq IS NOT NULL
)
SELECT *, count(*) AS row_count FROM everything GROUP BY ALL

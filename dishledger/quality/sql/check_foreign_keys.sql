-- uses: user_documents, order_documents, explode_menu, dim_couriers, dim_restaurants
-- uses: decoded_events, events_bonus_transaction, events_user_rank
WITH good_orders AS (
    FROM order_documents WHERE well_formed
), payments AS (
    FROM decoded_events WHERE well_formed AND event_type = 'bonus_transaction'
), parents(parent, missing_key) AS (
    SELECT 'order', order_key FROM good_orders
    UNION SELECT 'user', user_id FROM user_documents WHERE well_formed
    UNION SELECT 'product', product_id FROM explode_menu
    UNION SELECT 'courier', courier_id FROM dim_couriers
    UNION SELECT 'restaurant', restaurant_id FROM dim_restaurants
    UNION SELECT 'account', id::TEXT FROM bonus_users
    UNION SELECT 'rank', id::TEXT FROM bonus_ranks
), children(child, parent, missing_key) AS (
    SELECT 'delivery', 'order', order_id FROM feed_deliveries
    UNION ALL SELECT 'delivery', 'courier', courier_id FROM feed_deliveries
    UNION ALL SELECT 'order', 'user', user_id FROM good_orders
    UNION ALL SELECT 'order', 'restaurant', restaurant_id FROM good_orders
    UNION ALL SELECT 'payment', 'order', order_id FROM payments
    UNION ALL SELECT 'payment', 'account', user_id::TEXT FROM payments
    UNION ALL SELECT 'line', 'product', product_id FROM events_bonus_transaction
    UNION ALL SELECT 'event', 'rank', rank_id::TEXT FROM events_user_rank
    UNION ALL SELECT 'account', 'user', order_user_id FROM bonus_users
)
SELECT child || '_' || parent AS relation, missing_key, count(*) AS row_count
FROM children ANTI JOIN parents USING (parent, missing_key)
WHERE missing_key IS NOT NULL
GROUP BY ALL

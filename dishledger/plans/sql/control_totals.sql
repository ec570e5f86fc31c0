-- uses: stg_bonus_ranks, stg_bonus_users, stg_bonus_events, stg_order_users
-- uses: stg_order_restaurants, stg_order_orders, stg_delivery_couriers, stg_delivery_restaurants
-- uses: stg_deliveries, dim_users, dim_restaurants, dim_couriers, dim_timestamps, dim_products
-- uses: dim_orders, fact_deliveries, fact_product_sales, courier_ledger
-- uses: restaurant_settlement_daily
SELECT 'stg_bonus_ranks' AS table_name, count(*) AS row_count, NULL::DECIMAL(38, 5) AS control_total
FROM stg_bonus_ranks
UNION ALL SELECT 'stg_bonus_users', count(*), NULL FROM stg_bonus_users
UNION ALL SELECT 'stg_bonus_events', count(*), NULL FROM stg_bonus_events
UNION ALL SELECT 'stg_order_users', count(*), NULL FROM stg_order_users
UNION ALL SELECT 'stg_order_restaurants', count(*), NULL FROM stg_order_restaurants
UNION ALL SELECT 'stg_order_orders', count(*), NULL FROM stg_order_orders
UNION ALL SELECT 'stg_delivery_couriers', count(*), NULL FROM stg_delivery_couriers
UNION ALL SELECT 'stg_delivery_restaurants', count(*), NULL FROM stg_delivery_restaurants
UNION ALL SELECT 'stg_deliveries', count(*), NULL FROM stg_deliveries
UNION ALL SELECT 'dim_users', count(*), NULL FROM dim_users
UNION ALL SELECT 'dim_restaurants', count(*), NULL FROM dim_restaurants
UNION ALL SELECT 'dim_couriers', count(*), NULL FROM dim_couriers
UNION ALL SELECT 'dim_timestamps', count(*), NULL FROM dim_timestamps
UNION ALL SELECT 'dim_products', count(*), NULL FROM dim_products
UNION ALL SELECT 'dim_orders', count(*), NULL FROM dim_orders
UNION ALL SELECT 'fact_deliveries', count(*), coalesce(sum(order_sum), 0) FROM fact_deliveries
UNION ALL SELECT 'fact_product_sales', count(*), coalesce(sum(total_sum), 0) FROM fact_product_sales
UNION ALL
SELECT 'courier_ledger', count(*), coalesce(sum(courier_reward_sum), 0)::DECIMAL(38, 5)
FROM courier_ledger
UNION ALL
SELECT 'restaurant_settlement_daily', count(*),
       coalesce(sum(restaurant_reward_sum), 0)::DECIMAL(38, 5)
FROM restaurant_settlement_daily

-- uses: dim_users, dim_orders, fact_product_sales, stg_bonus_users, bonus_accounts
WITH purchases AS (
    SELECT user_id, count(DISTINCT order_key) AS closed_orders, max(order_ts) AS last_order_ts,
           sum(total_sum) AS total_spent
    FROM dim_orders LEFT JOIN fact_product_sales USING (order_key)
    WHERE order_status = 'CLOSED'
    GROUP BY user_id
), accounts AS (
    SELECT order_user_id AS user_id, count(*) AS account_count, sum(balance) AS bonus_balance
    FROM stg_bonus_users LEFT JOIN bonus_accounts ON id = bonus_accounts.user_id
    GROUP BY order_user_id
)
SELECT user_id, user_name, coalesce(closed_orders, 0) AS closed_orders, last_order_ts,
       coalesce(total_spent, 0) AS total_spent, coalesce(account_count, 0) AS account_count,
       coalesce(bonus_balance, 0) AS bonus_balance
FROM dim_users LEFT JOIN purchases USING (user_id) LEFT JOIN accounts USING (user_id)

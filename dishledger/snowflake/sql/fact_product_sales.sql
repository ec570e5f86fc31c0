-- uses: events_bonus_transaction, resolve_all_or_nothing
SELECT order_id AS order_key, product_id, quantity AS count, price, product_cost AS total_sum,
       bonus_payment, bonus_grant
FROM events_bonus_transaction
WHERE event_id IN (SELECT event_id FROM resolve_all_or_nothing WHERE outcome = 'loaded')
QUALIFY row_number() OVER (
    PARTITION BY order_id, product_id ORDER BY event_id DESC, position DESC
) = 1

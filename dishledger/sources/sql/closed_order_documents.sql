-- uses: order_documents
SELECT order_key, order_ts, restaurant_id, user_id
FROM order_documents
WHERE well_formed
QUALIFY seq = max(seq) OVER (PARTITION BY order_key) AND order_status = 'CLOSED'

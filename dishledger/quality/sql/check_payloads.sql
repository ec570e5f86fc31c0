-- uses: user_documents, menu_documents, order_documents, decoded_events
WITH payloads AS (
    SELECT 'user_docs' AS source, seq AS row_id, body, MAP {
               '_id': user_id IS NULL, 'name': user_name IS NULL, 'login': user_login IS NULL,
               'update_ts': update_ts IS NULL
           } AS faulty
    FROM user_documents
    UNION ALL
    SELECT 'restaurant_docs', seq, body, MAP {
               '_id': restaurant_id IS NULL, 'update_ts': update_ts IS NULL, 'menu': NOT menu_usable
           }
    FROM menu_documents
    UNION ALL
    SELECT 'order_docs', seq, body, MAP {
               '_id': order_key IS NULL, 'date': order_ts IS NULL, 'user': user_id IS NULL,
               'final_status': order_status IS NULL, 'restaurant': restaurant_id IS NULL,
               'update_ts': update_ts IS NULL
           }
    FROM order_documents
    UNION ALL
    SELECT 'bonus_outbox', event_id, body, CASE event_type
               WHEN 'bonus_transaction' THEN MAP {
                   'user_id': user_id IS NULL, 'order_id': order_id IS NULL,
                   'order_date': order_date IS NULL, 'product_payments': NOT lines_usable
               }
               WHEN 'user_rank' THEN MAP {
                   'user_id': user_id IS NULL, 'rank_id': rank_id IS NULL,
                   'rank_name': rank_name IS NULL, 'rank_award': rank_award IS NULL
               }
               WHEN 'user_balance' THEN MAP {'user_id': user_id IS NULL, 'balance': balance IS NULL}
           END
    FROM decoded_events
)
SELECT DISTINCT source, row_id, if(body IS NULL, '$', entry.key) AS field,
       CASE WHEN body IS NULL THEN 'not_json'
            WHEN coalesce(json_type(body, '/' || entry.key), 'NULL') = 'NULL' THEN 'missing'
            ELSE 'invalid' END AS problem
FROM (SELECT *, unnest(map_entries(faulty)) AS entry FROM payloads)
WHERE entry.value

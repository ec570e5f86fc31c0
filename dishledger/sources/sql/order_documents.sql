-- uses: exported_documents
SELECT seq, fetched_at, body, object_id AS order_key, update_ts,
       try_cast(regexp_extract(body ->> '/date/$date',
                               '^(\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d)(\.\d+)?Z$', 1)
                AS TIMESTAMP) AS order_ts,
       if(json_type(body, '/final_status') = 'VARCHAR', body ->> '/final_status', NULL)
           AS order_status,
       if(json_type(body, '/restaurant/id/$oid') = 'VARCHAR', body ->> '/restaurant/id/$oid', NULL)
           AS restaurant_id,
       if(json_type(body, '/user/id/$oid') = 'VARCHAR', body ->> '/user/id/$oid', NULL) AS user_id,
       order_key IS NOT NULL AND update_ts IS NOT NULL AND order_ts IS NOT NULL
           AND order_status IS NOT NULL AND restaurant_id IS NOT NULL
           AND user_id IS NOT NULL AS well_formed
FROM exported_documents
WHERE collection = 'order_docs'

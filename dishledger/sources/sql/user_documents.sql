-- uses: exported_documents
SELECT seq, fetched_at, body, object_id AS user_id, update_ts,
       if(json_type(body, '/name') = 'VARCHAR', body ->> '/name', NULL) AS user_name,
       if(json_type(body, '/login') = 'VARCHAR', body ->> '/login', NULL) AS user_login,
       user_id IS NOT NULL AND update_ts IS NOT NULL
           AND user_name IS NOT NULL AND user_login IS NOT NULL AS well_formed
FROM exported_documents
WHERE collection = 'user_docs'

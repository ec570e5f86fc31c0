-- Every document row. body is null unless it is a JSON object; unusable fields are null.
WITH exported AS (
    SELECT 'user_docs' AS collection, seq, fetched_at, doc FROM user_docs
    UNION ALL SELECT 'restaurant_docs', seq, fetched_at, doc FROM restaurant_docs
    UNION ALL SELECT 'order_docs', seq, fetched_at, doc FROM order_docs
), parsed AS (
    SELECT *, if(json_type(try_cast(doc AS JSON)) = 'OBJECT', try_cast(doc AS JSON), NULL) AS body
    FROM exported
)
SELECT *,
       if(json_type(body, '/_id/$oid') = 'VARCHAR', body ->> '/_id/$oid', NULL) AS object_id,
       try_cast(regexp_extract(body ->> '/update_ts/$date',
                               '^(\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?)Z$', 1)
                AS TIMESTAMP) AS update_ts
FROM parsed

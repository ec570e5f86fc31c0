-- Every outbox event once, with the fields of all three known types. Unusable fields are null.
WITH parsed AS (
    SELECT DISTINCT id AS event_id, event_ts, event_type,
           if(json_type(try_cast(event_value AS JSON)) = 'OBJECT',
              try_cast(event_value AS JSON), NULL) AS body
    FROM bonus_outbox
), decoded AS (
    -- A JSON string keeps its quotes under json_extract, so it never casts to a number.
    SELECT *,
           if(json_type(body, '/user_id') LIKE '%INT',
              try_cast(body ->> '/user_id' AS BIGINT), NULL) AS user_id,
           if(json_type(body, '/rank_id') LIKE '%INT',
              try_cast(body ->> '/rank_id' AS BIGINT), NULL) AS rank_id,
           if(json_type(body, '/rank_name') = 'VARCHAR', body ->> '/rank_name', NULL) AS rank_name,
           try_cast(json_extract(body, '/rank_award')::TEXT AS DECIMAL(19, 5)) AS rank_award,
           try_cast(json_extract(body, '/balance')::TEXT AS DECIMAL(19, 5)) AS balance,
           if(json_type(body, '/order_id') = 'VARCHAR', body ->> '/order_id', NULL) AS order_id,
           try_cast(regexp_extract(body ->> '/order_date',
                                   '^\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d$')
                    AS TIMESTAMP) AS order_date,
           [{
               product_id: if(json_type(l, '/product_id') = 'VARCHAR', l ->> '/product_id', NULL),
               product_name:
                   if(json_type(l, '/product_name') = 'VARCHAR', l ->> '/product_name', NULL),
               price: try_cast(json_extract(l, '/price')::TEXT AS DECIMAL(19, 5)),
               quantity: if(json_type(l, '/quantity') LIKE '%INT',
                            try_cast(l ->> '/quantity' AS INTEGER), NULL),
               product_cost: try_cast(json_extract(l, '/product_cost')::TEXT AS DECIMAL(19, 5)),
               bonus_payment: try_cast(json_extract(l, '/bonus_payment')::TEXT AS DECIMAL(19, 5)),
               bonus_grant: try_cast(json_extract(l, '/bonus_grant')::TEXT AS DECIMAL(19, 5))
           } FOR l IN json_extract(body, '$.product_payments[*]')] AS lines
    FROM parsed
)
SELECT *,
       json_type(body, '/product_payments') IS NOT DISTINCT FROM 'ARRAY' AND len([
           1 FOR l IN lines
           IF l.product_id IS NULL OR l.product_name IS NULL OR l.price IS NULL
               OR l.quantity IS NULL OR l.product_cost IS NULL OR l.bonus_payment IS NULL
               OR l.bonus_grant IS NULL
       ]) = 0 AS lines_usable,
       user_id IS NOT NULL AND CASE event_type
           WHEN 'bonus_transaction'
               THEN order_id IS NOT NULL AND order_date IS NOT NULL AND lines_usable
           WHEN 'user_rank'
               THEN rank_id IS NOT NULL AND rank_name IS NOT NULL AND rank_award IS NOT NULL
           WHEN 'user_balance' THEN balance IS NOT NULL
           ELSE false
       END AS well_formed
FROM decoded

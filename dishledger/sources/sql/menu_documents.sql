-- uses: exported_documents
WITH decoded AS (
    SELECT seq, fetched_at, body, object_id AS restaurant_id, update_ts,
           [{
               product_id: if(json_type(item, '/_id/$oid') = 'VARCHAR', item ->> '/_id/$oid', NULL),
               product_name: if(json_type(item, '/name') = 'VARCHAR', item ->> '/name', NULL),
               product_price: if(json_type(item, '/price') IN ('BIGINT', 'UBIGINT', 'DOUBLE'),
                                 try_cast(item ->> '/price' AS DECIMAL(19, 5)), NULL)
           } FOR item IN json_extract(body, '$.menu[*]')] AS items
    FROM exported_documents
    WHERE collection = 'restaurant_docs'
)
SELECT *,
       json_type(body, '/menu') IS NOT DISTINCT FROM 'ARRAY' AND len([
           1 FOR item IN items
           IF item.product_id IS NULL OR item.product_name IS NULL OR item.product_price IS NULL
       ]) = 0 AS menu_usable,
       restaurant_id IS NOT NULL AND update_ts IS NOT NULL AND menu_usable AS well_formed
FROM decoded

-- uses: menu_documents
SELECT seq, (place - 1)::INTEGER AS position, restaurant_id, item.*,
       date_trunc('second', update_ts) AS active_from
FROM menu_documents, unnest(items) WITH ORDINALITY AS listed(item, place)
WHERE well_formed

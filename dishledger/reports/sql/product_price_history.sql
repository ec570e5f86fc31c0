-- uses: menu_documents, explode_menu
WITH menus AS (
    SELECT restaurant_id, date_trunc('second', update_ts) AS ts, max(seq) AS seq
    FROM menu_documents
    WHERE well_formed
    GROUP BY ALL
), numbered AS (
    SELECT seq, row_number() OVER history AS menu_number,
           lead(ts, 1, TIMESTAMP '2099-12-31') OVER history AS next_ts
    FROM menus
    WINDOW history AS (PARTITION BY restaurant_id ORDER BY ts)
), listings AS (
    FROM explode_menu JOIN numbered USING (seq)
    QUALIFY position = min(position) OVER (PARTITION BY seq, product_id)
), runs AS (
    SELECT *, menu_number - row_number() OVER (
               PARTITION BY restaurant_id, product_id, product_name, product_price
               ORDER BY menu_number
           ) AS run
    FROM listings
)
SELECT restaurant_id, product_id, product_name, product_price,
       min(active_from) AS active_from, arg_max(next_ts, menu_number) AS active_to
FROM runs
GROUP BY restaurant_id, product_id, product_name, product_price, run

-- uses: decoded_events, events_bonus_transaction, dim_products
SELECT e.event_id, e.order_id,
       count(l.position)::INTEGER AS line_count,
       (count(l.position) - count(p.product_id))::INTEGER AS unknown_lines,
       coalesce(bool_or(quantity < 0 OR price < 0 OR product_cost < 0
                        OR bonus_payment < 0 OR bonus_grant < 0), false) AS negative,
       coalesce(sum(product_cost), 0) AS cost
FROM decoded_events AS e
LEFT JOIN events_bonus_transaction AS l USING (event_id)
LEFT JOIN dim_products AS p ON l.product_id = p.product_id
WHERE well_formed AND event_type = 'bonus_transaction'
GROUP BY ALL

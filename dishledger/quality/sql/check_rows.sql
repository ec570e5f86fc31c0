SELECT seq, column_name, if(is_null, 'not_null', 'range') AS rule, delivery_id
FROM feed_deliveries, LATERAL (
    VALUES ('order_id', order_id IS NULL, false),
           ('delivery_id', delivery_id IS NULL, false),
           ('courier_id', courier_id IS NULL, false),
           ('order_ts', order_ts IS NULL, false),
           ('delivery_ts', delivery_ts IS NULL, year(delivery_ts) NOT BETWEEN 2020 AND 2499),
           ('rate', rate IS NULL, rate NOT BETWEEN 1 AND 5),
           ('order_sum', order_sum IS NULL, order_sum < 0),
           ('tip_sum', tip_sum IS NULL, tip_sum < 0)
) AS checked(column_name, is_null, out_of_range)
WHERE is_null OR out_of_range

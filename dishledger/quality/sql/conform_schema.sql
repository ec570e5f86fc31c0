SELECT seq, delivery_id, order_ts::DATE AS order_ts, rate::INTEGER AS rate,
       order_sum::DECIMAL(14, 2) AS order_sum, tip_sum::DECIMAL(14, 2) AS tip_sum,
       0::DECIMAL(14, 2) AS order_processing_fee, NULL::BIGINT AS courier_key
FROM feed_deliveries

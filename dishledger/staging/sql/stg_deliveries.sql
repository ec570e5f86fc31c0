-- uses: stageable_deliveries
SELECT order_id, delivery_id, courier_id,
       concat('{"order_id":', to_json(order_id),
              ',"delivery_id":', to_json(delivery_id),
              ',"courier_id":', to_json(courier_id),
              ',"order_ts":', strftime(order_ts, '"%Y-%m-%d %H:%M:%S.%f"'),
              ',"delivery_ts":', strftime(delivery_ts, '"%Y-%m-%d %H:%M:%S.%f"'),
              ',"rate":', coalesce(rate::TEXT, 'null'),
              ',"sum":', coalesce(order_sum::TEXT, 'null'),
              ',"tip_sum":', coalesce(tip_sum::TEXT, 'null'), '}') AS delivery_json,
       order_ts, delivery_ts, fetched_at AS update_ts, seq AS source_seq
FROM stageable_deliveries
QUALIFY seq = max(seq) OVER (PARTITION BY order_id, delivery_id, courier_id)

-- uses: priced_deliveries, courier_versions
SELECT delivery_id, order_key, courier_id, courier_name, order_ts, delivery_ts, rate, order_sum,
       tip_sum, pay_share, delivery_pay
FROM priced_deliveries JOIN courier_versions USING (courier_id)
WHERE basis = 'final' AND active_from = courier_active_from

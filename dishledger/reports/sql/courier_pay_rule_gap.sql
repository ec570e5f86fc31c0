-- uses: courier_ledger, courier_ledger_as_coded
SELECT courier_id, settlement_year, settlement_month,
       d.courier_reward_sum AS documented_reward,
       coalesce(c.courier_reward_sum, 0)::DECIMAL(14, 2) AS coded_reward,
       (documented_reward - coded_reward)::DECIMAL(14, 2) AS reward_gap,
       (d.courier_order_sum - coalesce(c.courier_order_sum, 0))::DECIMAL(14, 2) AS order_pay_gap,
       d.orders_count - coalesce(c.orders_count, 0) AS orders_dropped
FROM courier_ledger AS d
LEFT JOIN courier_ledger_as_coded AS c USING (courier_id, settlement_year, settlement_month)

-- uses: courier_ledger
SELECT courier_id, courier_name, settlement_year, settlement_month,
       DATE '2024-04-10' AS payout_date, orders_count, courier_reward_sum
FROM courier_ledger
WHERE settlement_year = 2024 AND settlement_month = 3

-- uses: ledger_rows, settlement_rows, courier_versions
SELECT 'courier_ledger' AS mart, courier_id AS payee_id, active_from AS payee_active_from,
       make_date(settlement_year, settlement_month, 1) AS period_start, 'year_range' AS rule,
       courier_reward_sum AS reward_sum
FROM ledger_rows JOIN courier_versions USING (courier_id)
WHERE basis = 'final' AND is_open AND settlement_year NOT BETWEEN 2023 AND 2499
UNION ALL
SELECT 'restaurant_settlement_daily', restaurant_id, restaurant_active_from, settlement_date,
       rule, restaurant_reward_sum
FROM settlement_rows, LATERAL (
    VALUES ('date_range', settlement_date <= '2022-01-01' OR settlement_date >= '2050-01-01'),
           ('negative_reward', restaurant_reward_sum < 0)
) AS checked(rule, broken)
WHERE basis = 'final' AND broken

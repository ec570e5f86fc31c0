-- uses: settlement_rows
SELECT *
FROM settlement_rows
WHERE restaurant_reward_sum >= 0
  AND settlement_date > '2022-01-01' AND settlement_date < '2050-01-01'

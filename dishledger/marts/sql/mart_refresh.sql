-- uses: ledger_rows, courier_ledger
WITH stored AS (
    SELECT * EXCLUDE (basis) FROM ledger_rows WHERE basis = 'published' AND settlement_year >= 2023
)
SELECT fresh.*,
       CASE WHEN stored.courier_name IS NULL THEN 'inserted'
            WHEN fresh = stored THEN 'unchanged'
            ELSE 'updated' END AS action
FROM courier_ledger AS fresh
LEFT JOIN stored USING (courier_id, settlement_year, settlement_month)
UNION ALL
SELECT *, 'stale'
FROM stored ANTI JOIN courier_ledger USING (courier_id, settlement_year, settlement_month)

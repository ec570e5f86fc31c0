-- uses: valid_settlement_rows
SELECT * EXCLUDE (basis), basis = 'final' AS restated
FROM valid_settlement_rows
WHERE restated = (settlement_date >= '2024-03-01')

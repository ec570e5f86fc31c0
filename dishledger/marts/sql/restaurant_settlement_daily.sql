-- uses: valid_settlement_rows
SELECT * EXCLUDE (basis) FROM valid_settlement_rows WHERE basis = 'final'

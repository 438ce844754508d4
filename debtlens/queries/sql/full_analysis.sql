WITH reported AS (
    SELECT *, line_id AS revision_id, received_at AS reported_at
    FROM cells_in_force WHERE feed = 'series_cells'),
drawn AS (
    SELECT line_id AS tranche_id, entity_id, series_code AS instrument, fiscal_year, amount
    FROM cells_in_force WHERE feed = 'disbursements'),
owed AS (
    SELECT line_id AS payment_id, entity_id, series_code AS creditor, fiscal_year, amount
    FROM cells_in_force WHERE feed = 'old_service')
SELECT entity_id, fiscal_year, sheet_id, results.* EXCLUDE (entity_id, fiscal_year)
FROM (${ledger_analysis, series_cells=reported, disbursements=drawn, old_service=owed}) results
JOIN validate_sheets USING (entity_id)
WHERE is_current

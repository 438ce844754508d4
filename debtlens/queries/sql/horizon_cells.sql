-- The current cells that have a value and lie in their entity's horizon.
SELECT entity_id, series_code, fiscal_year, amount
FROM current_cells JOIN horizon_years USING (entity_id, fiscal_year)
WHERE amount IS NOT NULL

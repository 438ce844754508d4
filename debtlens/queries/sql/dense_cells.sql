-- Every series that has a value, over all years of the horizon.
SELECT entity_id, series_code, fiscal_year, amount
FROM (SELECT DISTINCT entity_id, series_code FROM horizon_cells)
JOIN horizon_years USING (entity_id)
LEFT JOIN horizon_cells USING (entity_id, series_code, fiscal_year)

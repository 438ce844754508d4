-- What a stress test compares, in the projected years.
SELECT entity_id, fiscal_year, pv_gdp, financing_gap, residual_stock
FROM horizon_years
JOIN debt_burden USING (entity_id, fiscal_year)
JOIN public_financing_gap USING (entity_id, fiscal_year)
JOIN residual_financing USING (entity_id, fiscal_year)
WHERE NOT is_history

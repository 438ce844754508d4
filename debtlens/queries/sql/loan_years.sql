-- Every projected year of every instrument that an entity borrows on, and what is drawn in it.
SELECT t.*, fiscal_year, projection_year, discount, coalesce(amount, 0) AS drawn
FROM instrument_terms t
JOIN route_instruments USING (entity_id, instrument)
JOIN horizon_years USING (entity_id)
LEFT JOIN annual_disbursements USING (entity_id, instrument, fiscal_year)
WHERE NOT is_history

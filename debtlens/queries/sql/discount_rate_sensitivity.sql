WITH at_0 AS (SELECT * REPLACE (0::DOUBLE AS discount_rate) FROM entity_settings),
at_3 AS (SELECT * REPLACE (3::DOUBLE AS discount_rate) FROM entity_settings),
at_5 AS (SELECT * REPLACE (5::DOUBLE AS discount_rate) FROM entity_settings),
at_8 AS (SELECT * REPLACE (8::DOUBLE AS discount_rate) FROM entity_settings)
SELECT entity_id, grid_rate, fiscal_year, pv_old, pv_new, pv_ppg
FROM (
    SELECT *, 0 AS grid_rate FROM (${external_debt_pv, entity_settings=at_0})
    UNION ALL SELECT *, 3 FROM (${external_debt_pv, entity_settings=at_3})
    UNION ALL SELECT *, 5 FROM (${external_debt_pv, entity_settings=at_5})
    UNION ALL SELECT *, 8 FROM (${external_debt_pv, entity_settings=at_8}))
JOIN entity_settings USING (entity_id)
WHERE fiscal_year >= projection_year - 1

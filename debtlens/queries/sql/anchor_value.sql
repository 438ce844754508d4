SELECT d.*, b.amount AS last_actual, anchor_year AS last_reported_year,
    anchor_amount AS last_reported
FROM dense_cells d
JOIN series_trends USING (entity_id, series_code)
JOIN entity_settings USING (entity_id)
LEFT JOIN horizon_cells b ON b.entity_id = d.entity_id AND b.series_code = d.series_code
    AND b.fiscal_year = projection_year - 1
WHERE d.series_code IN (SELECT series_code FROM series_catalog WHERE topic = 'real')

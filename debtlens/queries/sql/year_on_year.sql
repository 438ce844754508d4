SELECT c.*, p.amount AS previous_amount, n.amount AS next_amount,
    c.amount - p.amount AS amount_change,
    100 * (c.amount / nullif(p.amount, 0) - 1) AS growth_pct,
    100 * c.amount / nullif(b.amount, 0) AS index_value
FROM declared_cells c
JOIN entity_settings s ON s.entity_id = c.entity_id
LEFT JOIN declared_cells p ON p.entity_id = c.entity_id AND p.series_code = c.series_code
    AND p.fiscal_year = c.fiscal_year - 1
LEFT JOIN declared_cells n ON n.entity_id = c.entity_id AND n.series_code = c.series_code
    AND n.fiscal_year = c.fiscal_year + 1
LEFT JOIN declared_cells b ON b.entity_id = c.entity_id AND b.series_code = c.series_code
    AND b.fiscal_year = s.projection_year - 1

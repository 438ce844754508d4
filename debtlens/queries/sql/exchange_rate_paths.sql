SELECT entity_id, fiscal_year, a.amount AS fx_avg, e.amount AS fx_end,
    a.anchor_year AS avg_anchor, e.anchor_year AS end_anchor
FROM horizon_years
LEFT JOIN (SELECT * FROM extended_cells WHERE series_code = 'ENDA') a USING (entity_id, fiscal_year)
LEFT JOIN (SELECT * FROM extended_cells WHERE series_code = 'ENDE') e USING (entity_id, fiscal_year)

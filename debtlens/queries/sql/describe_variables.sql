SELECT entity_id, series_code, fiscal_year, amount, c.series_code IS NOT NULL AS is_declared,
    caption, units, unit_scale, coalesce(len(lineage), 0)::INT AS source_count,
    lineage[1].sheet_name AS source_sheet, lineage[1].row_no AS source_row
FROM horizon_cells LEFT JOIN series_catalog c USING (series_code)

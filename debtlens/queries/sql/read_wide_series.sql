SELECT sheet_id, series_code, fiscal_year, entity_id, amount
FROM sheet_entries JOIN (SELECT DISTINCT sheet_id, entity_id FROM input_sheets) USING (sheet_id)
WHERE amount IS NOT NULL

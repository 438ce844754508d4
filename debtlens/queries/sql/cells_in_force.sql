-- The numbers of declared codes in each entity's current sheet.
SELECT row_number() OVER () AS line_id, c.*, received_at, feed
FROM read_wide_series c
JOIN validate_sheets USING (sheet_id)
JOIN (SELECT DISTINCT sheet_id, received_at FROM input_sheets) USING (sheet_id)
JOIN series_catalog USING (series_code)
WHERE is_current

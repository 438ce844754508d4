-- The line that counts for each sheet and code.
SELECT sheet_id, fields[1] AS series_code, fields[2:] AS cells, years
FROM sheet_records JOIN sheet_headers USING (sheet_id)
WHERE line_no > 1 AND fields[1] != '' AND len(fields) <= len(years) + 1
QUALIFY line_no = max(line_no) OVER (PARTITION BY sheet_id, series_code)

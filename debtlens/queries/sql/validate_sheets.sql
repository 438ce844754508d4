WITH absent AS (
    SELECT sheet_id, unnest((SELECT list(series_code) FROM series_catalog)) AS code
        FROM sheet_headers
    EXCEPT SELECT sheet_id, series_code FROM sheet_lines),
counts AS (
    SELECT sheet_id, count(code) AS missing_count, min(code) AS first_missing,
        (SELECT count(*) FROM sheet_entries e WHERE e.sheet_id = h.sheet_id AND amount IS NULL)
            AS bad_cells
    FROM sheet_headers h LEFT JOIN absent USING (sheet_id) GROUP BY h.sheet_id)
SELECT sheet_id, entity_id,
    CASE WHEN missing_count IS NULL THEN 'bad_header' WHEN last_year IS NULL THEN 'unknown_entity'
        WHEN missing_count > 0 THEN 'missing_inputs' ELSE 'ok' END AS verdict,
    missing_count, first_missing, bad_cells,
    verdict = 'ok' AND 1 = row_number() OVER (
        PARTITION BY entity_id, verdict ORDER BY received_at DESC, sheet_id DESC) AS is_current
FROM (SELECT DISTINCT sheet_id, entity_id, received_at FROM input_sheets)
LEFT JOIN counts USING (sheet_id)
LEFT JOIN entity_settings USING (entity_id)

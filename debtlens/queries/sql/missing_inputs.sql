SELECT entity_id, series_code, topic, count(*) OVER (PARTITION BY entity_id) AS missing_count
FROM (
    SELECT entity_id, unnest((SELECT list(series_code) FROM series_catalog)) AS series_code
    FROM entity_settings)
JOIN series_catalog USING (series_code)
ANTI JOIN series_cells USING (entity_id, series_code)
WHERE feed = 'series_cells'

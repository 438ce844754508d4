WITH required AS (SELECT series_code AS code FROM series_catalog WHERE feed = 'series_cells'),
firsts AS (
    SELECT entity_id, code, min(reported_at) AS since
    FROM series_cells LEFT JOIN required ON code = series_code GROUP BY ALL)
SELECT entity_id, count(code) AS present_count,
    (SELECT count(*) FROM required) - count(code) AS missing_count,
    CASE WHEN count(code) = (SELECT count(*) FROM required)
        THEN max(since) FILTER (code IS NOT NULL) END AS ready_at
FROM firsts GROUP BY entity_id

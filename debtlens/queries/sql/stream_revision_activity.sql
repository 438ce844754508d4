SELECT make_timestamp(epoch_us(reported_at))::DATE AS report_day,
    coalesce(topic, 'unknown') AS topic,
    count(*) AS revision_count, count(*) FILTER (isfinite(amount) IS NOT TRUE) AS withdrawal_count,
    max(reported_at) AS last_reported_at
FROM (SELECT DISTINCT ON (revision_id) * FROM series_cells)
LEFT JOIN series_catalog USING (series_code)
GROUP BY 1, 2

SELECT entity_id, instrument, avg(rate) AS mean_rate
FROM rate_curve JOIN entity_settings USING (entity_id)
WHERE fiscal_year <= projection_year + 10 GROUP BY ALL

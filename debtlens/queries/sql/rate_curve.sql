WITH winners AS (
    SELECT entity_id, instrument, fiscal_year, arg_max(rate, quote_id) AS quoted
    FROM rate_quotes WHERE isfinite(rate) GROUP BY ALL)
SELECT entity_id, instrument, fiscal_year,
    last_value(quoted IGNORE NULLS) OVER (PARTITION BY entity_id, instrument ORDER BY fiscal_year)
        AS rate,
    quoted IS NOT NULL AS is_quoted
FROM entity_instruments
JOIN horizon_years USING (entity_id)
LEFT JOIN winners USING (entity_id, instrument, fiscal_year)
WHERE NOT is_external AND NOT is_history

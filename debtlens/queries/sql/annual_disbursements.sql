SELECT entity_id, instrument, fiscal_year, currency, sum(d.amount) AS amount,
    count(*) AS line_count,
    sum(sum(d.amount)) OVER (PARTITION BY entity_id, instrument ORDER BY fiscal_year) AS cumulative
FROM (SELECT DISTINCT ON (tranche_id) * FROM disbursements) d
JOIN instrument_terms USING (entity_id, instrument)
JOIN horizon_years USING (entity_id, fiscal_year)
WHERE NOT is_history AND isfinite(d.amount)
GROUP BY 1, 2, 3, 4

WITH sums AS (
    SELECT entity_id, instrument, fiscal_year, sum(COLUMNS('_(lcu|usd)$'))
    FROM lc_vintage_schedule GROUP BY ALL)
SELECT entity_id, instrument, fiscal_year, drawn AS disbursement_lcu,
    sum(drawn) OVER (PARTITION BY entity_id, instrument ORDER BY fiscal_year) AS cumulative_lcu,
    drawn / nullif(fx_avg, 0) AS disbursement_usd,
    coalesce(principal_lcu, 0) AS principal_lcu, coalesce(interest_lcu, 0) AS interest_lcu,
    coalesce(stock_lcu, 0) AS stock_lcu, coalesce(principal_usd, 0) AS principal_usd,
    coalesce(interest_usd, 0) AS interest_usd, coalesce(stock_usd, 0) AS stock_usd,
    coalesce(pv_usd, 0) AS pv_usd
FROM loan_years
JOIN exchange_rate_paths USING (entity_id, fiscal_year)
LEFT JOIN sums USING (entity_id, instrument, fiscal_year)
WHERE currency = 'LC'

WITH flows AS (
    SELECT entity_id, instrument, issue_year, fiscal_year, v.rate,
        if(in_repayment, issued / (maturity - grace), 0) AS principal_lcu,
        issued - sum(principal_lcu) OVER life AS stock_lcu,
        if(age = 0, 0, v.rate / 100 * (stock_lcu + principal_lcu)) AS interest_lcu,
        principal_lcu / nullif(fx_avg, 0) AS principal_usd,
        interest_lcu / nullif(fx_avg, 0) AS interest_usd,
        stock_lcu / nullif(fx_end, 0) AS stock_usd
    FROM expand_vintages
    JOIN lock_vintage_rate v USING (entity_id, instrument, issue_year)
    JOIN instrument_terms USING (entity_id, instrument)
    JOIN exchange_rate_paths USING (entity_id, fiscal_year)
    WINDOW life AS (PARTITION BY entity_id, instrument, issue_year ORDER BY fiscal_year))
SELECT *, if(stock_usd < npv_usd, stock_usd, npv_usd) AS pv_usd
FROM (
    SELECT f.*, sum(if(k.fiscal_year <= f.fiscal_year, 0,
        (coalesce(k.principal_usd, 0) + coalesce(k.interest_usd, 0))
            / pow(1 + discount_rate / 100, k.fiscal_year - f.fiscal_year))) AS npv_usd
    FROM flows f
    JOIN flows k USING (entity_id, instrument, issue_year)
    JOIN entity_settings USING (entity_id)
    GROUP BY ALL)

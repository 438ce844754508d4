SELECT entity_id, series_code, fiscal_year, if(is_stock, fx_end, fx_avg) AS fx_rate,
    if(lower(trim(units)) = 'dollars', amount, amount / nullif(fx_rate, 0)) AS amount_usd,
    if(lower(trim(units)) = 'dollars', amount * fx_rate, amount) AS amount_lcu
FROM horizon_cells
JOIN series_catalog USING (series_code)
JOIN exchange_rate_paths USING (entity_id, fiscal_year)
WHERE is_stock IS NOT NULL AND lower(trim(units)) IN ('dollars', 'local currency')

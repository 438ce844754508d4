WITH by_residency AS (SELECT * REPLACE (true AS residency_based) FROM entity_settings),
by_currency AS (SELECT * REPLACE (false AS residency_based) FROM entity_settings)
SELECT entity_id, fiscal_year, residency_based,
    r.ppg_stock AS stock_residency, c.ppg_stock AS stock_currency,
    r.pv_ppg AS pv_residency, c.pv_ppg AS pv_currency,
    100 * (r.ppg_stock - c.ppg_stock) / nullif(NGDPD, 0) AS stock_diff_gdp
FROM panel
JOIN (${public_external_debt, entity_settings=by_residency}) r USING (entity_id, fiscal_year)
JOIN (${public_external_debt, entity_settings=by_currency}) c USING (entity_id, fiscal_year)

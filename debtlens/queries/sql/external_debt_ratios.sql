SELECT entity_id, fiscal_year, 100 * ppg_stock_lcu / nullif(NGDPD * ENDA, 0) AS ppg_gdp,
    private_gdp,
    ppg_gdp + private_gdp AS debt_gdp, debt_gdp - lag(debt_gdp) OVER years AS debt_change,
    100 * ext_interest / nullif(lag(debt_gdp) OVER years / 100 * lag(NGDPD) OVER years, 0)
        AS effective_rate
FROM panel
JOIN external_debt_stock USING (entity_id, fiscal_year)
JOIN interest_due USING (entity_id, fiscal_year)
WINDOW years AS (PARTITION BY entity_id ORDER BY fiscal_year)

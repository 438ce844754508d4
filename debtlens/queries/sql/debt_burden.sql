SELECT entity_id, fiscal_year, 100 * pv_ppg / nullif(NGDPD, 0) AS pv_gdp,
    pv_gdp + private_gdp AS total_pv_gdp, pv_gdp * NGDPD / nullif(BX, 0) AS pv_exports,
    100 * pv_gdp / nullif(revenue_gdp, 0) AS pv_revenue,
    100 * (lag(private_st) OVER years + ext_interest + ext_amortization) / nullif(BX, 0)
        AS service_exports,
    service_exports - 100 * (lag(private_st) OVER years + coalesce(X_P_INT,
        0) + private_amortization)
        / nullif(BX, 0) AS ppg_service_exports,
    ppg_service_exports * BX / nullif(revenue_usd, 0) AS ppg_service_revenue
FROM panel
JOIN external_debt_pv USING (entity_id, fiscal_year)
JOIN external_debt_stock USING (entity_id, fiscal_year)
JOIN external_amortization USING (entity_id, fiscal_year)
JOIN interest_due USING (entity_id, fiscal_year)
JOIN government_revenue USING (entity_id, fiscal_year)
WINDOW years AS (PARTITION BY entity_id ORDER BY fiscal_year)

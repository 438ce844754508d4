SELECT entity_id, fiscal_year, issue_pv,
    100 * (coalesce(NGDPD, 0) / nullif(lag(NGDPD) OVER years, 0) - 1) AS gdp_growth,
    100 * (coalesce(BX, 0) / nullif(lag(BX) OVER years, 0) - 1) AS export_growth,
    100 * (coalesce(BM, 0) / nullif(lag(BM) OVER years, 0) - 1) AS import_growth,
    (pv_ppg - lag(pv_ppg) OVER years) / nullif(lag(NGDPD) OVER years, 0) AS pv_change,
    unfunded_ext_need / nullif(NGDPD, 0) AS unfunded_share, grants_usd + new_mlt AS total_financing,
    100 * (total_financing - issue_pv) / nullif(NGDPD, 0) AS grant_equivalent_gdp
FROM borrowing_panel
JOIN external_debt_pv USING (entity_id, fiscal_year)
JOIN government_revenue USING (entity_id, fiscal_year)
JOIN external_financing_need USING (entity_id, fiscal_year)
WINDOW years AS (PARTITION BY entity_id ORDER BY fiscal_year)

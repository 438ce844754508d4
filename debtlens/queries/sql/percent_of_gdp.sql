SELECT entity_id, fiscal_year, 100 * BX / gdp AS exports_gdp, 100 * BM / gdp AS imports_gdp,
    100 * (BM - BX) / gdp AS trade_deficit_gdp, -100 * "BIT" / gdp AS net_transfers_gdp,
    -100 * BITG / gdp AS net_official_gdp, -100 * BFD / gdp AS net_fdi_gdp
FROM (SELECT *, nullif(NGDPD, 0) AS gdp FROM panel)

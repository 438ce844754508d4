WITH shocked_panel AS (
    SELECT * EXCLUDE (jump) REPLACE (ENDA * jump AS ENDA, ENDE * jump AS ENDE,
        NGDPD / jump AS NGDPD)
    FROM (SELECT *, if(fiscal_year > projection_year, 1.3, 1)::DOUBLE AS jump FROM panel)),
shocked_rates AS (SELECT entity_id, fiscal_year, ENDA AS fx_avg, ENDE AS fx_end FROM shocked_panel),
stressed AS (${stress_results, panel=shocked_panel, exchange_rate_paths=shocked_rates})
SELECT entity_id, fiscal_year, b.pv_gdp, s.pv_gdp AS pv_gdp_stressed,
    b.financing_gap, s.financing_gap AS financing_gap_stressed,
    b.residual_stock, s.residual_stock AS residual_stock_stressed
FROM stress_results b JOIN stressed s USING (entity_id, fiscal_year)

SELECT entity_id, fiscal_year,
    max(amount) FILTER (series_code = 'NGDPD') AS gdp_extended,
    max(amount) FILTER (series_code = 'BX') AS exports_extended,
    max(amount) FILTER (series_code = 'GRG') AS revenue_extended
FROM horizon_years LEFT JOIN extended_cells USING (entity_id, fiscal_year)
GROUP BY ALL

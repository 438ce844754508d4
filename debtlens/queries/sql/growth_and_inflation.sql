SELECT entity_id, fiscal_year,
    100 * (NGDP_R / nullif(lag(NGDP_R) OVER years, 0) - 1) AS real_growth,
    100 * NGDPD / nullif(NGDP_R, 0) AS deflator,
    100 * (deflator / nullif(lag(deflator) OVER years, 0) - 1) AS deflator_growth
FROM panel WINDOW years AS (PARTITION BY entity_id ORDER BY fiscal_year)

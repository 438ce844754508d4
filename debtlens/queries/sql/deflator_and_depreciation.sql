SELECT entity_id, fiscal_year, 100 * coalesce(NGDPD, 0) / nullif(NGDP_R, 0) AS deflator_filled,
    deflator_filled / nullif(lag(deflator_filled) OVER years, 0) AS deflator_ratio,
    1 / nullif(ENDA, 0) AS usd_per_lcu,
    100 * (1 - usd_per_lcu / nullif(lag(usd_per_lcu) OVER years, 0)) AS depreciation
FROM panel WINDOW years AS (PARTITION BY entity_id ORDER BY fiscal_year)

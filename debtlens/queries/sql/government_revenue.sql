SELECT entity_id, fiscal_year,
    (coalesce(GRG, 0) - coalesce(GRGG, 0)) / nullif(ENDA, 0) AS revenue_usd,
    100 * revenue_usd / nullif(NGDPD, 0) AS revenue_gdp,
    coalesce(GRGG, 0) / nullif(ENDA, 0) AS grants_usd,
    coalesce(GRG, 0) AS receipts_lcu, grants_usd + receipts_lcu AS aid_flows
FROM panel

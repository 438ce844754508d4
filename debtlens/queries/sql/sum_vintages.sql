SELECT entity_id, instrument, fiscal_year, s.principal_usd + s.interest_usd AS service_usd,
    coalesce(sum(npv_usd), 0) AS npv_usd, s.pv_usd
FROM lc_schedule s LEFT JOIN lc_vintage_schedule USING (entity_id, instrument, fiscal_year)
GROUP BY ALL

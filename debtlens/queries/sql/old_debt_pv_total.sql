SELECT entity_id, fiscal_year, coalesce(sum(pv), 0) AS old_ext_pv
FROM horizon_years LEFT JOIN old_debt_valuation USING (entity_id, fiscal_year)
GROUP BY ALL

SELECT * EXCLUDE (pv),
    sum(service) OVER (PARTITION BY entity_id, creditor ORDER BY fiscal_year) AS service_to_date
FROM old_debt_valuation

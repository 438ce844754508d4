SELECT entity_id, instrument, issue_year, fiscal_year, fiscal_year - issue_year AS age,
    age >= grace + 1 AS in_repayment
FROM lock_vintage_rate
JOIN instrument_terms USING (entity_id, instrument)
JOIN horizon_years USING (entity_id)
WHERE age BETWEEN 0 AND maturity

SELECT entity_id, instrument, fiscal_year AS issue_year, amount AS issued, rate
FROM annual_disbursements LEFT JOIN rate_curve USING (entity_id, instrument, fiscal_year)
WHERE currency = 'LC'

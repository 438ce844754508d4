SELECT entity_id, fiscal_year, ext_interest, effective_rate
FROM interest_due JOIN external_debt_ratios USING (entity_id, fiscal_year)

-- What the desk's own series of the extended analysis rest on.
SELECT entity_id, fiscal_year, first_year, ENDA, revenue_usd, ppg_interest, financing_gap,
    residual_stock
FROM panel
JOIN government_revenue USING (entity_id, fiscal_year)
JOIN interest_due USING (entity_id, fiscal_year)
JOIN public_financing_gap USING (entity_id, fiscal_year)
JOIN residual_financing USING (entity_id, fiscal_year)

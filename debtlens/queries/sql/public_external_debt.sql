SELECT entity_id, fiscal_year, ppg_stock, pv_ppg
FROM external_debt_stock JOIN external_debt_pv USING (entity_id, fiscal_year)

SELECT entity_id, fiscal_year, round(COLUMNS(* EXCLUDE (entity_id, fiscal_year)), 6)
FROM (
    SELECT entity_id, fiscal_year, ppg_stock, ext_stock, pv_ppg, ppg_interest, ppg_amortization,
        financing_gap, residual_stock, rolled_service, gross_ext_need
    FROM external_debt_stock
    JOIN external_debt_pv USING (entity_id, fiscal_year)
    JOIN interest_due USING (entity_id, fiscal_year)
    JOIN external_amortization USING (entity_id, fiscal_year)
    JOIN public_financing_gap USING (entity_id, fiscal_year)
    JOIN residual_financing USING (entity_id, fiscal_year)
    JOIN service_with_rollover USING (entity_id, fiscal_year)
    JOIN external_financing_need USING (entity_id, fiscal_year))

SELECT entity_id, fiscal_year, PPG_X_MLT + PPG_X_ST + D_dom_fc + D_dom_nr_fc AS fc_debt_total,
    old_res_lc + old_res_fc_lcu + old_nr_lc + old_nr_fc_lcu AS old_local_total_lcu,
    public_loans_left AS old_loans_stock, ppg_mlt + coalesce(P_X_MLT, 0) AS mlt_debt_total
FROM panel
JOIN old_local_debt_stock USING (entity_id, fiscal_year)
JOIN debt_runoff USING (entity_id, fiscal_year)
JOIN external_debt_stock USING (entity_id, fiscal_year)

SELECT entity_id, fiscal_year, old_ext_pv + old_local_ext AS pv_old,
    coalesce(EXT_ARREARS, 0) AS pv_arrears, coalesce(new_mlt_pv, 0) AS pv_new,
    pv_old + pv_arrears + pv_new + st_stock AS pv_ppg
FROM borrowing_panel
JOIN old_debt_pv_total USING (entity_id, fiscal_year)
JOIN old_local_debt_stock USING (entity_id, fiscal_year)
JOIN short_term_external_debt USING (entity_id, fiscal_year)

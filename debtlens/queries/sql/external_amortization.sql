SELECT entity_id, fiscal_year,
    old_ext_principal + new_mlt_dp + st_principal AS projected_amortization,
    if(is_history, coalesce(X_PPG_AMT, 0) + local_ext_principal, projected_amortization)
        AS ppg_amortization,
    coalesce(X_P_AMT, 0) AS private_amortization,
    ppg_amortization + private_amortization AS ext_amortization
FROM borrowing_panel
JOIN old_external_service USING (entity_id, fiscal_year)
JOIN short_term_external_debt USING (entity_id, fiscal_year)
JOIN locally_issued_external_debt USING (entity_id, fiscal_year)

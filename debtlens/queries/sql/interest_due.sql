SELECT entity_id, fiscal_year,
    if(is_history, coalesce(X_PPG_INT, 0) + local_ext_interest,
        old_ext_interest + new_mlt_int + st_interest) AS ppg_interest,
    ppg_interest + coalesce(X_P_INT, 0) AS ext_interest,
    old_dom_interest + rolled_interest AS projected_dom_interest_lcu,
    if(is_history, dom_interest, projected_dom_interest_lcu) / nullif(ENDA, 0) AS dom_interest_due,
    (ppg_interest + dom_interest_due) * ENDA AS public_interest_lcu
FROM borrowing_panel
JOIN domestic_debt USING (entity_id, fiscal_year)
JOIN locally_issued_external_debt USING (entity_id, fiscal_year)
JOIN old_external_service USING (entity_id, fiscal_year)
JOIN short_term_external_debt USING (entity_id, fiscal_year)
JOIN public_debt_service USING (entity_id, fiscal_year)
JOIN service_with_rollover USING (entity_id, fiscal_year)

SELECT entity_id, fiscal_year,
    coalesce(DS_dom_lc, 0) + if(residency_based, coalesce(DS_dom_fc, 0) * ENDA, 0)
        AS old_dom_interest,
    coalesce(DS_p_dom_lc, 0) + if(residency_based, coalesce(DS_p_dom_fc, 0) * ENDA, 0)
        AS old_dom_principal,
    old_dom_interest + old_dom_principal AS old_dom_service,
    old_dom_service + old_ext_service * ENDA AS old_public_service,
    new_domestic_interest * ENDA AS planned_dom_interest,
    new_domestic_principal * ENDA AS planned_dom_principal,
    planned_dom_interest + planned_dom_principal AS planned_dom_service,
    new_mlt_int + new_mlt_dp AS mlt_service_usd, mlt_service_usd * ENDA AS mlt_service,
    planned_dom_service + mlt_service AS planned_service,
    (1 + loan_rate)
        * coalesce(lag(PPG_X_ST) OVER (PARTITION BY entity_id ORDER BY fiscal_year), 0) * ENDA
        + nr_lc_bill_service + nr_fc_bill_service * ENDA AS st_service
FROM borrowing_panel JOIN old_external_service USING (entity_id, fiscal_year)
CROSS JOIN short_term_rate

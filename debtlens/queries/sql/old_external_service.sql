SELECT entity_id, fiscal_year,
    if(residency_based, (coalesce(DS_dom_nr_lc, 0) + coalesce(DS_p_dom_nr_lc, 0)) / nullif(ENDA,
        0), 0)
        AS nr_lc_service,
    if(residency_based, coalesce(DS_dom_nr_fc, 0) + coalesce(DS_p_dom_nr_fc, 0), 0)
        AS nr_fc_service,
    nr_lc_service + nr_fc_service AS nr_service,
    if(residency_based, coalesce(DS_dom_fc, 0) + coalesce(DS_p_dom_fc, 0), 0) AS res_fc_service,
    if(residency_based, coalesce(DS_p_dom_nr_lc, 0) / nullif(ENDA, 0), coalesce(DS_p_dom_fc, 0))
        + coalesce(DS_p_dom_nr_fc, 0) AS old_local_principal,
    if(residency_based, coalesce(DS_dom_nr_lc, 0) / nullif(ENDA, 0), coalesce(DS_dom_fc, 0))
        + coalesce(DS_dom_nr_fc, 0) AS old_local_interest,
    old_local_principal + old_local_interest AS old_local_service,
    svc_total + old_local_service AS old_ext_service,
    coalesce(OLD_TOTAL_P, 0) + old_local_principal AS old_ext_principal,
    old_ext_service - old_ext_principal AS old_ext_interest
FROM panel JOIN old_service_by_creditor USING (entity_id, fiscal_year)

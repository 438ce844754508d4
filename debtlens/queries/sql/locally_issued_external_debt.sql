SELECT entity_id, fiscal_year,
    if(residency_based, coalesce(D_dom_nr_lc, 0) / nullif(ENDE, 0) + coalesce(D_dom_nr_fc, 0),
        coalesce(D_dom_fc, 0)) AS local_ext_stock,
    if(residency_based, coalesce(D_dom_nr_lc_st, 0) / nullif(ENDE, 0) + coalesce(D_dom_nr_fc_st, 0),
        coalesce(D_dom_fc_st, 0)) AS local_ext_st,
    local_ext_stock - local_ext_st AS local_ext_mlt,
    if(residency_based, coalesce(DS_dom_nr_lc, 0) / nullif(ENDA, 0) + coalesce(DS_dom_nr_fc, 0),
        coalesce(DS_dom_fc, 0)) AS local_ext_interest,
    if(residency_based, coalesce(DS_p_dom_nr_lc, 0) / nullif(ENDA, 0) + coalesce(DS_p_dom_nr_fc, 0),
        coalesce(DS_p_dom_fc, 0)) AS local_ext_principal
FROM panel

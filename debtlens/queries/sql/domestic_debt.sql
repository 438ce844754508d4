SELECT entity_id, fiscal_year,
    coalesce(D_dom_lc, 0) + coalesce(D_dom_fc, 0) * end_weight AS dom_stock,
    coalesce(D_dom_lc_st, 0) + coalesce(D_dom_fc_st, 0) * end_weight AS dom_stock_st,
    dom_stock - dom_stock_st AS dom_stock_mlt,
    coalesce(DS_dom_lc, 0) + coalesce(DS_dom_fc, 0) * end_weight AS dom_interest,
    coalesce(DS_p_dom_lc, 0) + coalesce(DS_p_dom_fc, 0) * end_weight AS dom_principal,
    lag(coalesce(D_dom_lc_st, 0)) OVER years
        + lag(coalesce(D_dom_fc_st, 0)) OVER years * if(residency_based, 0, ENDA)
            AS dom_principal_st,
    dom_principal - dom_principal_st AS dom_principal_mlt
FROM (SELECT *, if(residency_based, 0, ENDE) AS end_weight FROM panel)
WINDOW years AS (PARTITION BY entity_id ORDER BY fiscal_year)

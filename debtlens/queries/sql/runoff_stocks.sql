-- The stocks of the last actual year, less the principal paid on them since.
SELECT p.entity_id, p.fiscal_year,
    o.D_dom_lc - sum(if(p.is_history, 0, coalesce(p.DS_p_dom_lc, 0))) OVER years AS old_res_lc,
    o.D_dom_fc - sum(if(p.is_history, 0, coalesce(p.DS_p_dom_fc, 0))) OVER years AS old_res_fc,
    o.D_dom_nr_lc - sum(if(p.is_history, 0, coalesce(p.DS_p_dom_nr_lc, 0))) OVER years AS old_nr_lc,
    o.D_dom_nr_fc - sum(if(p.is_history, 0, coalesce(p.DS_p_dom_nr_fc, 0))) OVER years AS old_nr_fc,
    o.PPG_X_MLT - sum(if(p.is_history, 0, coalesce(p.OLD_TOTAL_P, 0))) OVER years
        AS public_loans_left,
    o.P_X_MLT - sum(if(p.is_history, 0, coalesce(p.X_P_AMT, 0))) OVER years AS private_loans_left
FROM panel p
LEFT JOIN (SELECT * FROM panel WHERE fiscal_year = projection_year - 1) o
    ON o.entity_id = p.entity_id AND o.fiscal_year <= p.fiscal_year
WINDOW years AS (PARTITION BY p.entity_id ORDER BY p.fiscal_year)

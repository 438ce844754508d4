WITH excesses AS (
    SELECT entity_id, fiscal_year, GRGG - GRG AS grants,
        coalesce(Com_fuel_ex, 0) + coalesce(Com_nfuel_ex, 0) - BX AS commodity_exports,
        coalesce(Com_fuel_im, 0) + coalesce(Com_nfuel_im, 0) - BM AS commodity_imports,
        greatest(D_dom_lc_st - D_dom_lc, D_dom_fc_st - D_dom_fc,
            D_dom_nr_lc_st - D_dom_nr_lc, D_dom_nr_fc_st - D_dom_nr_fc) AS short_term,
        OLD_TOTAL_P - svc_total AS old_principal, EXT_ARREARS - PPG_X_MLT AS arrears
    FROM panel JOIN old_service_by_creditor USING (entity_id, fiscal_year))
SELECT * FROM excesses
UNPIVOT (excess FOR rule_name IN (
    grants, commodity_exports, commodity_imports, short_term, old_principal, arrears))
WHERE excess > 0.0500005

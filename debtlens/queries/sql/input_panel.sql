WITH reported AS (
    SELECT * FROM horizon_cells PIVOT (max(amount) FOR series_code IN (
        'NGDPD', 'NGDP_R', 'DSA_NFIG_R', 'DSA_NFIP_R', 'DSA_NFIG_R_GDP_T_1', 'DSA_NFIP_R_GDP_T_1',
        'W111NGDP_D', 'ENDE', 'ENDA',
        'GRG', 'GRGG', 'GE', 'PBA', 'PBAF', 'GCFP', 'G_CL', 'GCDRNM', 'G_DCF', 'PV_CL', 'G_DCL',
        'BCA', 'BX', 'BM', 'Com_fuel_ex', 'Com_nfuel_ex', 'Com_fuel_im', 'Com_nfuel_im',
        'BIT', 'BITG', 'BFD', 'BE', 'BITOW', 'BFRA_CD',
        'PPG_X_MLT', 'PPG_X_ST', 'X_PPG_INT', 'X_PPG_AMT', 'EXT_ARREARS',
        'P_X_MLT', 'P_X_ST', 'X_P_INT', 'X_P_AMT', 'OLD_TOTAL_P',
        'D_dom_lc', 'D_dom_lc_st', 'DS_dom_lc', 'DS_p_dom_lc',
        'D_dom_fc', 'D_dom_fc_st', 'DS_dom_fc', 'DS_p_dom_fc',
        'D_dom_nr_lc', 'D_dom_nr_lc_st', 'DS_dom_nr_lc', 'DS_p_dom_nr_lc',
        'D_dom_nr_fc', 'D_dom_nr_fc_st', 'DS_dom_nr_fc', 'DS_p_dom_nr_fc',
        'NGDP_RPCH', 'RES')))
SELECT entity_id, fiscal_year,
    reported.* EXCLUDE (entity_id, fiscal_year) REPLACE (fx_avg AS ENDA, fx_end AS ENDE)
FROM exchange_rate_paths LEFT JOIN reported USING (entity_id, fiscal_year)

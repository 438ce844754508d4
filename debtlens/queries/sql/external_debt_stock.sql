WITH years AS (
    SELECT *, OLD_TOTAL_P - (old_local_ext
        - lag(old_local_ext) OVER (PARTITION BY entity_id ORDER BY fiscal_year)) AS repaid
    FROM borrowing_panel
    JOIN locally_issued_external_debt USING (entity_id, fiscal_year)
    JOIN old_local_debt_stock USING (entity_id, fiscal_year)
    JOIN short_term_external_debt USING (entity_id, fiscal_year))
SELECT entity_id, fiscal_year,
    sum(PPG_X_MLT + local_ext_mlt - coalesce(EXT_ARREARS, 0))
        FILTER (fiscal_year = projection_year - 1) OVER so_far
        - coalesce(sum(repaid) FILTER (NOT is_history) OVER so_far, 0) AS old_mlt_stock,
    if(is_history, coalesce(PPG_X_MLT, 0) + local_ext_stock,
        old_mlt_stock + coalesce(EXT_ARREARS, 0) + new_mlt_nom) AS ppg_mlt,
    coalesce(PPG_X_ST, 0) + if(is_history, local_ext_st, bill_stock) AS ppg_st,
    ppg_mlt + ppg_st AS ppg_stock,
    coalesce(P_X_MLT, 0) AS private_mlt, coalesce(P_X_ST, 0) AS private_st,
    private_mlt + private_st AS private_stock,
    ppg_st + private_st AS ext_st, ppg_stock + private_stock AS ext_stock,
    ppg_stock * coalesce(ENDE, 0) AS ppg_stock_lcu,
    100 * private_stock / nullif(NGDPD, 0) AS private_gdp,
    CASE WHEN NOT residency_based THEN 0
        WHEN abs(ext_stock) > 0.0000001 THEN 100 * local_ext_stock / ext_stock END AS local_share
FROM years WINDOW so_far AS (PARTITION BY entity_id ORDER BY fiscal_year)

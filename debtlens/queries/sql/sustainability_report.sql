WITH lines AS (
    SELECT *, 100 * export_part / nullif(NGDPD, 0) AS memo_exports,
        -transfer_part AS memo_transfers, -fdi_effect AS memo_fdi
    FROM (SELECT entity_id, fiscal_year, is_history, NGDPD FROM panel)
    JOIN external_debt_ratios USING (entity_id, fiscal_year)
    JOIN debt_dynamics USING (entity_id, fiscal_year)
    JOIN debt_burden USING (entity_id, fiscal_year)
    JOIN key_assumptions USING (entity_id, fiscal_year)
    JOIN government_revenue USING (entity_id, fiscal_year)
    JOIN (
        SELECT entity_id, fiscal_year, real_growth, deflator_growth, depreciation, pv_ppg,
            gross_ext_need, base_gdp
        FROM growth_and_prices
        JOIN external_debt_pv USING (entity_id, fiscal_year)
        JOIN external_financing_need USING (entity_id, fiscal_year)
        JOIN macro_base USING (entity_id, fiscal_year)) USING (entity_id, fiscal_year))
SELECT entity_id, line_name, fiscal_year, round(amount, 6) AS amount, NOT is_history AS is_projected
FROM (
    UNPIVOT lines ON COLUMNS(* EXCLUDE (entity_id, fiscal_year, is_history, NGDPD))
    INTO NAME line_name VALUE amount)
WHERE isfinite(amount)

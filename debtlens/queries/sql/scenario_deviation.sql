WITH ratios AS (
    SELECT * FROM horizon_years
    JOIN debt_burden USING (entity_id, fiscal_year)
    JOIN external_debt_ratios USING (entity_id, fiscal_year))
SELECT c.entity_id, c.fiscal_year, c.scenario, parent_id, c.pv_gdp - p.pv_gdp AS pv_gdp_diff,
    c.ppg_service_exports - p.ppg_service_exports AS ppg_service_exports_diff,
    c.debt_gdp - p.debt_gdp AS debt_gdp_diff
FROM ratios c
JOIN entity_params e ON e.entity_id = c.entity_id
JOIN ratios p ON p.entity_id = parent_id AND p.fiscal_year = c.fiscal_year
WHERE c.scenario != 'baseline' AND parent_id != c.entity_id AND NOT c.is_history

WITH fc_stock AS (SELECT entity_id, fiscal_year, sum(stock) AS f FROM fc_schedule GROUP BY ALL),
lc_stock AS (SELECT entity_id, fiscal_year, sum(stock_lcu) AS c FROM lc_schedule GROUP BY ALL),
stocks AS (
    SELECT entity_id, fiscal_year, ENDE, NGDP_R, primary_deficit, other_debt_flows,
        public_interest_lcu, NGDPD * ENDA AS gdp, nullif(gdp, 0) AS g,
        coalesce(PPG_X_ST, 0) + if(is_history,
            PPG_X_MLT + coalesce(D_dom_fc, 0) + coalesce(D_dom_nr_fc, 0),
            old_loans_stock + old_res_fc + old_nr_fc + coalesce(f, 0)) AS fc_debt,
        if(is_history, coalesce(D_dom_lc, 0) + coalesce(D_dom_nr_lc, 0),
            old_res_lc + old_nr_lc + coalesce(c, 0) + residual_stock) AS lc_debt,
        100 * (fc_debt * ENDE + lc_debt) / g AS public_gdp
    FROM panel
    JOIN debt_stock_totals USING (entity_id, fiscal_year)
    JOIN old_local_debt_stock USING (entity_id, fiscal_year)
    JOIN residual_financing USING (entity_id, fiscal_year)
    JOIN interest_due USING (entity_id, fiscal_year)
    JOIN fiscal_and_trade_balances USING (entity_id, fiscal_year)
    LEFT JOIN fc_stock USING (entity_id, fiscal_year)
    LEFT JOIN lc_stock USING (entity_id, fiscal_year))
SELECT n.entity_id, n.fiscal_year, n.fc_debt, n.lc_debt, n.public_gdp,
    n.public_gdp - p.public_gdp AS public_change,
    100 * n.primary_deficit / n.g AS primary_effect,
    100 * n.public_interest_lcu / n.g AS interest_effect,
    100 * p.fc_debt * (n.ENDE - p.ENDE) / n.g AS fx_effect,
    -p.public_gdp * p.gdp / n.g * (n.NGDP_R / nullif(p.NGDP_R, 0) - 1) AS growth_effect,
    p.public_gdp * (p.gdp / n.g - 1) - growth_effect AS inflation_effect,
    100 * n.other_debt_flows / n.g AS other_effect,
    public_change - primary_effect - interest_effect - fx_effect - growth_effect - inflation_effect
        - other_effect AS unexplained
FROM stocks n LEFT JOIN stocks p ON p.entity_id = n.entity_id AND p.fiscal_year = n.fiscal_year - 1

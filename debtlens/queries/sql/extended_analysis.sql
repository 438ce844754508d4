WITH RECURSIVE own_rate AS (SELECT 0.07::DOUBLE AS loan_rate),
fees AS (
    SELECT entity_id, fiscal_year, amount AS port_fees
    FROM current_cells WHERE series_code = 'memo_port_fees'),
loads AS MATERIALIZED (
    SELECT *, 100 * ppg_interest / nullif(revenue_usd + coalesce(port_fees, 0) / nullif(ENDA, 0), 0)
        AS interest_load
    FROM (${interest_inputs, short_term_rate=own_rate})
    LEFT JOIN fees USING (entity_id, fiscal_year)),
levels AS (
    SELECT entity_id, fiscal_year, interest_load AS level FROM loads WHERE fiscal_year = first_year
    UNION ALL
    SELECT n.entity_id, n.fiscal_year,
        coalesce(0.3 * interest_load + 0.7 * level, interest_load, level)
    FROM levels p JOIN loads n ON n.entity_id = p.entity_id AND n.fiscal_year = p.fiscal_year + 1)
SELECT entity_id, fiscal_year, round(COLUMNS(* EXCLUDE (entity_id, fiscal_year)), 6)
FROM (
    SELECT entity_id, fiscal_year, ppg_interest, financing_gap, residual_stock, port_fees,
        interest_load, if(interest_load IS NULL, NULL, level) AS smooth_load,
        interest_load - lag(smooth_load) OVER (PARTITION BY entity_id ORDER BY fiscal_year)
            AS load_surprise
    FROM loads JOIN levels USING (entity_id, fiscal_year))

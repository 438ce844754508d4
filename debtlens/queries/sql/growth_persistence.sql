WITH growth AS (
    SELECT * FROM growth_and_inflation JOIN horizon_years USING (entity_id, fiscal_year)
    WHERE real_growth BETWEEN -50 AND 50),
fits AS (
    SELECT y.entity_id, count(*)::INT AS pair_count,
        regr_intercept(y.real_growth, x.real_growth) AS intercept,
        regr_slope(y.real_growth, x.real_growth) AS slope
    FROM growth y JOIN growth x ON x.entity_id = y.entity_id AND x.fiscal_year = y.fiscal_year - 1
    WHERE y.is_history GROUP BY 1 HAVING count(*) >= 5 AND var_pop(x.real_growth) > 0.0001),
ahead AS (
    SELECT entity_id, avg(real_growth) AS projected_growth
    FROM growth WHERE fiscal_year - projection_year BETWEEN 0 AND 4 GROUP BY 1)
SELECT fits.*, CASE WHEN abs(slope) <= 0.95 THEN intercept / (1 - slope) END AS long_run_growth,
    projected_growth, projected_growth - long_run_growth AS optimism
FROM fits LEFT JOIN ahead USING (entity_id)

WITH years AS (
    SELECT *, least(projection_year + 10, last_year) AS target_year,
        if(fiscal_year = target_year, 1, 1 + bill_rate / 100) AS carry
    FROM panel JOIN residual_bills USING (entity_id, fiscal_year)
    WHERE fiscal_year BETWEEN projection_year AND projection_year + 10),
savings AS (
    SELECT *, NGDPD * ENDA * product(carry) OVER (PARTITION BY entity_id ORDER BY fiscal_year DESC)
        AS saved
    FROM years)
SELECT entity_id, target_year, last(s.residual_stock ORDER BY fiscal_year) AS residual_stock,
    100 * last(s.residual_stock ORDER BY fiscal_year) / sum(saved) AS adjustment_pct
FROM savings s GROUP BY 1, 2
HAVING bool_and((NGDPD > 0 AND ENDA > 0 AND carry > 0) IS TRUE AND s.residual_stock IS NOT NULL)

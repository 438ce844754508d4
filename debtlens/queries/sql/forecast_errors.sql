WITH growth AS (
    SELECT * FROM growth_and_inflation JOIN horizon_years USING (entity_id, fiscal_year)
    WHERE scenario = 'baseline' AND economy_id IS NOT NULL AND real_growth IS NOT NULL),
outturns AS (
    SELECT economy_id, fiscal_year,
        first(real_growth ORDER BY created_at DESC, entity_id DESC) AS outturn
    FROM growth WHERE is_history GROUP BY ALL)
SELECT economy_id, fiscal_year - projection_year AS years_ahead, count(*) AS case_count,
    avg(real_growth - outturn) AS mean_error, median(real_growth - outturn) AS median_error,
    sqrt(avg(pow(real_growth - outturn, 2))) AS rmse
FROM growth JOIN outturns USING (economy_id, fiscal_year)
WHERE NOT is_history GROUP BY ALL

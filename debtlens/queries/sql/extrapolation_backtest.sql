WITH means AS (
    SELECT entity_id, series_code, projection_year - 4 AS fiscal_year,
        list_avg(list(growth ORDER BY g.fiscal_year DESC)[1:5]) AS mean_growth
    FROM cell_growth g JOIN entity_settings USING (entity_id)
    WHERE g.fiscal_year <= projection_year - 4
        AND series_code IN ('ENDA', 'ENDE', 'NGDPD', 'NGDP_R')
    GROUP BY 1, 2, 3),
cases AS (
    SELECT b.series_code, a.fiscal_year - b.fiscal_year AS years_ahead,
        b.amount * pow(1 + mean_growth, years_ahead) AS predicted,
        100 * (predicted / a.amount - 1) AS miss
    FROM (SELECT * FROM means JOIN horizon_cells USING (entity_id, series_code, fiscal_year)) b
    JOIN horizon_cells a ON a.entity_id = b.entity_id AND a.series_code = b.series_code
        AND a.fiscal_year - b.fiscal_year IN (1, 2, 3) AND a.amount > 0)
SELECT series_code, years_ahead, count(*) AS case_count, avg(miss) AS mean_error,
    avg(abs(miss)) AS mean_abs_error, median(abs(miss)) AS median_abs_error
FROM cases WHERE isfinite(predicted) GROUP BY ALL

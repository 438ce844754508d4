-- Each series' last value and the mean of its latest five growth rates.
WITH anchors AS (
    SELECT entity_id, series_code, max(fiscal_year) AS anchor_year,
        arg_max(amount, fiscal_year) AS anchor_amount
    FROM horizon_cells GROUP BY ALL),
means AS (
    SELECT entity_id, series_code,
        list_avg(list(growth ORDER BY fiscal_year DESC)[1:5]) AS mean_growth
    FROM cell_growth GROUP BY ALL)
SELECT * FROM anchors LEFT JOIN means USING (entity_id, series_code)

SELECT entity_id, series_code, fiscal_year, anchor_year,
    CASE WHEN fiscal_year <= anchor_year THEN amount WHEN isfinite(grown) THEN grown END AS amount
FROM (
    SELECT *, anchor_amount * pow(1 + mean_growth, greatest(fiscal_year - anchor_year, 0)) AS grown
    FROM dense_cells JOIN series_trends USING (entity_id, series_code))

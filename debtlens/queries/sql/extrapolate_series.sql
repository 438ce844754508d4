WITH rules AS (
    SELECT entity_id, series_code, unnest([
        {rule_name: 'last_observed', anchor: anchor_year, periods: 5, back: 0},
        {rule_name: 'projection_year', anchor: projection_year, periods: 3, back: 1},
        {rule_name: 'year_2020', anchor: 2020, periods: 10, back: 0}], recursive := true)
    FROM series_trends JOIN entity_settings USING (entity_id)
    WHERE series_code IN (SELECT series_code FROM series_catalog WHERE topic = 'real')),
fitted AS (
    SELECT r.*,
        (SELECT amount FROM horizon_cells c WHERE c.entity_id = r.entity_id
            AND c.series_code = r.series_code AND c.fiscal_year = r.anchor) AS base,
        list_avg((SELECT list(growth ORDER BY g.fiscal_year DESC) FROM cell_growth g
            WHERE g.entity_id = r.entity_id AND g.series_code = r.series_code
                AND g.fiscal_year <= r.anchor - r.back)[1:periods]) AS mean_growth
    FROM rules r)
SELECT entity_id, series_code, rule_name, fiscal_year,
    CASE WHEN fiscal_year <= anchor THEN amount WHEN isfinite(grown) THEN grown END AS amount,
    mean_growth, fiscal_year > anchor AS is_extended
FROM (
    SELECT *, base * pow(1 + mean_growth, greatest(fiscal_year - anchor, 0)) AS grown
    FROM fitted JOIN dense_cells USING (entity_id, series_code))

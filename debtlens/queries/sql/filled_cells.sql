SELECT d.*, k.amount AS filled, d.fiscal_year - k.fiscal_year AS years_stale
FROM dense_cells d
ASOF LEFT JOIN horizon_cells k
    ON d.entity_id = k.entity_id AND d.series_code = k.series_code
        AND d.fiscal_year >= k.fiscal_year

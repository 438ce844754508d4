SELECT *,
    (row_number() OVER (PARTITION BY entity_id, series_code ORDER BY fiscal_year DESC))::INT
        AS recency
FROM declared_cells QUALIFY recency <= 5

SELECT * EXCLUDE (is_quoted),
    product(1 + rate / 100) OVER (PARTITION BY entity_id, instrument ORDER BY fiscal_year)
        AS index_value
FROM rate_curve

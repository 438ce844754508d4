SELECT * FROM (
    SELECT entity_id, economy_id, scenario, created_at,
        coalesce(first_year, 2006) AS first_year,
        coalesce(projection_year, 2018) AS projection_year,
        coalesce(last_year, 2070) AS last_year,
        coalesce(residency_based, true) AS residency_based,
        coalesce(discount_rate, 5) AS discount_rate
    FROM entity_params)
WHERE 1900 <= first_year AND first_year < projection_year AND projection_year <= last_year
    AND last_year <= 2200 AND isfinite(discount_rate) AND discount_rate BETWEEN 0 AND 100

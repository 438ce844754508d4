SELECT c.entity_id, c.series_code, c.fiscal_year, c.amount, median(abs(n.amount)) AS typical,
    abs(c.amount) / typical AS ratio, count(*)::INT AS neighbour_count
FROM declared_cells c
JOIN declared_cells n ON n.entity_id = c.entity_id AND n.series_code = c.series_code
    AND abs(n.fiscal_year - c.fiscal_year) IN (1, 2) AND n.amount != 0
GROUP BY 1, 2, 3, 4
HAVING neighbour_count >= 2 AND round(ratio, 6) > 200

-- Growth on the calendar year before, where it is defined.
SELECT c.entity_id, c.series_code, c.fiscal_year, c.amount / p.amount - 1 AS growth
FROM horizon_cells c
JOIN horizon_cells p ON p.entity_id = c.entity_id AND p.series_code = c.series_code
    AND p.fiscal_year = c.fiscal_year - 1 AND p.amount != 0

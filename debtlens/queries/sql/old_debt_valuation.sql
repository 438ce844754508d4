WITH due AS (
    SELECT entity_id, creditor, fiscal_year AS due_year, sum(amount) AS amount
    FROM (SELECT DISTINCT ON (payment_id) * FROM old_service)
    JOIN horizon_years USING (entity_id, fiscal_year)
    JOIN series_catalog ON series_code = creditor AND creditor_class IS NOT NULL
    WHERE isfinite(amount) GROUP BY ALL)
SELECT entity_id, creditor, fiscal_year, sum(if(due_year = fiscal_year, amount, 0)) AS service,
    sum(if(due_year > fiscal_year, amount / pow(discount, due_year - fiscal_year), 0))
        FILTER (fiscal_year >= projection_year - 2) AS pv
FROM due JOIN horizon_years USING (entity_id)
GROUP BY ALL

WITH years AS (
    SELECT v.*, discount,
        if(creditor_class IN ('club', 'non_club', 'commercial') AND service > 0
            AND fiscal_year - projection_year BETWEEN 0 AND 2, service, 0) AS deferred
    FROM old_debt_valuation v
    JOIN horizon_years USING (entity_id, fiscal_year)
    JOIN series_catalog ON series_code = creditor
    WHERE fiscal_year >= projection_year - 1),
dues AS (
    SELECT entity_id, creditor, fiscal_year AS due_year, service - deferred AS amount FROM years
    UNION ALL
    SELECT entity_id, creditor, fiscal_year + age,
        0.8 * deferred * (if(age >= 4, 1 / 7, 0) + 0.02 * least((11 - age) / 7, 1))
    FROM years, range(1, 11) ages(age) WHERE deferred > 0)
SELECT entity_id, creditor, fiscal_year, service, deferred,
    sum(if(due_year = fiscal_year, amount, 0)) AS service_after, pv,
    sum(if(due_year > fiscal_year, amount / pow(discount, due_year - fiscal_year), 0)) AS pv_after,
    pv - pv_after AS pv_relief
FROM years JOIN dues USING (entity_id, creditor)
GROUP BY entity_id, creditor, fiscal_year, service, deferred, pv

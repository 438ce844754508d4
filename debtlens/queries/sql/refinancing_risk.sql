WITH totals AS (
    SELECT entity_id, fiscal_year, sum(COLUMNS(['interest', 'principal', 'stock'])),
        sum(if(currency = 'FC', stock, 0)) AS fc_stock
    FROM new_debt_book GROUP BY ALL),
pairs AS (
    SELECT entity_id, t.fiscal_year, t.stock, t.fc_stock, k.fiscal_year - t.fiscal_year AS ahead,
        if(ahead > 0, k.principal, 0) AS due, k.interest
    FROM totals t JOIN totals k USING (entity_id) WHERE t.stock > 0.0100005)
SELECT entity_id, fiscal_year, stock,
    sum(if(ahead <= 1, due, 0)) / stock AS due_next_year,
    sum(if(ahead <= 5, due, 0)) / stock AS due_five_years,
    CASE WHEN sum(due) > 0.0100005 THEN sum(due * ahead) / sum(due) END AS mean_years_to_repay,
    fc_stock / stock AS fc_share,
    100 * max(interest) FILTER (ahead = 1) / stock AS interest_cost
FROM pairs GROUP BY entity_id, fiscal_year, stock, fc_stock

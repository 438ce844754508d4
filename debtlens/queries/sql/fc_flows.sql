-- Principal, stock and interest of foreign currency loans, summed drawing by drawing.
WITH due AS (
    SELECT entity_id, instrument, y.fiscal_year, y.projection_year, y.rate, y.discount,
        y.drawn AS disbursement,
        (sum(if(y.fiscal_year - d.fiscal_year > grace, d.amount, 0) ORDER BY d.fiscal_year)
            - sum(if(y.fiscal_year - d.fiscal_year > maturity, d.amount, 0) ORDER BY d.fiscal_year))
            / (maturity - grace) AS principal
    FROM loan_years y JOIN annual_disbursements d USING (entity_id, instrument)
    WHERE y.currency = 'FC' GROUP BY 1, 2, 3, 4, 5, 6, 7, grace, maturity),
stocks AS (
    SELECT *, round_even(greatest(sum(disbursement - principal) OVER years, 0) * 1e6, 0) / 1e6
        AS stock
    FROM due WINDOW years AS (PARTITION BY entity_id, instrument ORDER BY fiscal_year))
SELECT *, rate / 100 * lag(stock, 1, 0) OVER (PARTITION BY entity_id,
    instrument ORDER BY fiscal_year)
    AS interest
FROM stocks

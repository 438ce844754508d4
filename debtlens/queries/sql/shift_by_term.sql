SELECT entity_id, instrument, fiscal_year, drawn AS disbursement,
    lag(drawn, grace + 1, 0) OVER years AS starting, lag(drawn, maturity + 1, 0) OVER years AS ended
FROM loan_years WHERE currency = 'FC'
WINDOW years AS (PARTITION BY entity_id, instrument ORDER BY fiscal_year)

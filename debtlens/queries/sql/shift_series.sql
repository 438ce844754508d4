SELECT *, lag(amount, 1, 0) OVER years AS opening, lead(amount) OVER years AS next_close
FROM dense_cells
WHERE series_code IN (SELECT series_code FROM series_catalog WHERE is_stock)
WINDOW years AS (PARTITION BY entity_id, series_code ORDER BY fiscal_year)

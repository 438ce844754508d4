SELECT * FROM filled_cells
WHERE series_code IN (SELECT series_code FROM series_catalog WHERE is_stock)

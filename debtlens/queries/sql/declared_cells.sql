SELECT * FROM horizon_cells
WHERE series_code IN (SELECT series_code FROM series_catalog WHERE feed = 'series_cells')

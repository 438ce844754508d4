SELECT * FROM filled_cells WHERE series_code IN ('ENDA', 'ENDE')

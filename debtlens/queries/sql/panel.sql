-- The input series beside the settings.
SELECT * FROM horizon_years JOIN input_panel USING (entity_id, fiscal_year)

SELECT c.*, first_year, projection_year, last_year, residency_based, discount_rate
FROM declared_cells c JOIN entity_settings USING (entity_id)

SELECT * FROM new_external_total JOIN new_mlt_total USING (entity_id, fiscal_year)

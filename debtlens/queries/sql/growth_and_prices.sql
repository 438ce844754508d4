SELECT * FROM growth_and_inflation JOIN deflator_and_depreciation USING (entity_id, fiscal_year)

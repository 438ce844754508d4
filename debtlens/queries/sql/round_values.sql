SELECT entity_id, fiscal_year, round(ENDA, 6) AS ENDA, round(ENDE, 6) AS ENDE,
    round(real_growth, 6) AS real_growth, round(deflator, 6) AS deflator
FROM panel JOIN growth_and_inflation USING (entity_id, fiscal_year)

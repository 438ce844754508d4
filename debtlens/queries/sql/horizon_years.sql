-- Every year of every entity's horizon, with its settings.
SELECT *, fiscal_year < projection_year AS is_history, 1 + discount_rate / 100 AS discount
FROM (SELECT *, unnest(range(first_year, last_year + 1))::INT AS fiscal_year FROM entity_settings)

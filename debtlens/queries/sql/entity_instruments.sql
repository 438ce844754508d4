-- The list of instruments once for each entity.
SELECT * FROM (
    SELECT *, unnest((SELECT list(instrument) FROM instruments)) AS instrument FROM entity_settings)
JOIN instruments USING (instrument)

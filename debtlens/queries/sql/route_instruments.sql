SELECT entity_id, instrument, t.currency, is_external, count(*)::INT AS years_drawn
FROM annual_disbursements JOIN instrument_terms t USING (entity_id, instrument)
GROUP BY ALL

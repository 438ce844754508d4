SELECT entity_id, series_code, fiscal_year, if(outcome = 'kept', stored, incoming) AS amount,
    if(outcome = 'kept', reported_at, received_at) AS as_of, outcome
FROM (
    SELECT entity_id, series_code, fiscal_year, c.amount AS stored, s.amount AS incoming,
        reported_at, received_at,
        CASE WHEN reported_at IS NULL THEN 'inserted' WHEN received_at > reported_at THEN 'updated'
            ELSE 'kept' END AS outcome
    FROM current_cells c
    FULL JOIN (SELECT * FROM cells_in_force WHERE feed = 'series_cells') s
        USING (entity_id, series_code, fiscal_year))

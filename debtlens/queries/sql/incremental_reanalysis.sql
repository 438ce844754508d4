SELECT entity_id, fiscal_year,
    entity_id IN (
        SELECT entity_id FROM series_cells WHERE reported_at >= TIMESTAMPTZ '2025-01-01 00:00:00+00'
        UNION
        SELECT entity_id FROM disbursements WHERE booked_at >= TIMESTAMPTZ '2025-01-01 00:00:00+00')
        AS is_refreshed,
    * EXCLUDE (entity_id, fiscal_year)
FROM ledger_analysis

SELECT DISTINCT * FROM (
    SELECT 'disbursements' AS ledger, tranche_id AS line_id, entity_id, instrument AS code,
        fiscal_year,
        CASE WHEN last_year IS NULL THEN 'entity'
            WHEN currency IS NULL THEN 'code'
            WHEN (fiscal_year BETWEEN projection_year AND last_year) IS NOT TRUE THEN 'year'
            WHEN isfinite(amount) IS NOT TRUE THEN 'amount' END AS reason
    FROM disbursements
    LEFT JOIN entity_settings USING (entity_id)
    LEFT JOIN instrument_terms USING (entity_id, instrument)
    UNION ALL
    SELECT 'old_service', payment_id, entity_id, creditor, fiscal_year,
        CASE WHEN last_year IS NULL THEN 'entity'
            WHEN creditor_class IS NULL THEN 'code'
            WHEN (fiscal_year BETWEEN first_year AND last_year) IS NOT TRUE THEN 'year'
            WHEN isfinite(amount) IS NOT TRUE THEN 'amount' END
    FROM old_service
    LEFT JOIN entity_settings USING (entity_id)
    LEFT JOIN series_catalog ON series_code = creditor)
WHERE reason IS NOT NULL

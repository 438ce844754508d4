WITH RECURSIVE steps AS (
    SELECT f.*, u.pv AS unit_pv, disbursement * u.pv / 100 AS drawn_pv,
        f.principal + f.interest AS service
    FROM fc_flows f JOIN unit_loan_pv u USING (entity_id, instrument) WHERE age = 0),
rolled AS (
    SELECT entity_id, instrument, fiscal_year, drawn_pv AS worth
    FROM steps WHERE fiscal_year = projection_year
    UNION ALL
    SELECT s.entity_id, s.instrument, s.fiscal_year,
        greatest(worth * discount - service, 0) + drawn_pv
    FROM rolled r JOIN steps s ON s.entity_id = r.entity_id AND s.instrument = r.instrument
        AND s.fiscal_year = r.fiscal_year + 1)
SELECT entity_id, instrument, fiscal_year, unit_pv, drawn_pv, service,
    round(greatest(worth, 0), 6) AS pv
FROM steps JOIN rolled USING (entity_id, instrument, fiscal_year)

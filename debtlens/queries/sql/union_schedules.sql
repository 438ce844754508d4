SELECT entity_id, instrument, fiscal_year, currency, sub_group, creditor_group,
    disbursement, interest, principal, pv, stock, drawn, drawn_pv
FROM (
    SELECT s.*, disbursement AS drawn, drawn_pv
    FROM fc_schedule s JOIN fc_pv_rollforward USING (entity_id, instrument, fiscal_year)
    UNION ALL
    SELECT entity_id, instrument, fiscal_year, coalesce(disbursement_usd, 0), s.principal_usd,
        s.interest_usd, s.stock_usd, s.pv_usd, disbursement_lcu, coalesce(v.pv_usd, 0)
    FROM lc_schedule s
    LEFT JOIN (SELECT * FROM lc_vintage_schedule WHERE issue_year = fiscal_year) v
        USING (entity_id, instrument, fiscal_year))
JOIN instrument_terms USING (entity_id, instrument)

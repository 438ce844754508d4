SELECT entity_id, instrument, fiscal_year, disbursement, principal, interest, stock, pv
FROM fc_flows JOIN fc_pv_rollforward USING (entity_id, instrument, fiscal_year)

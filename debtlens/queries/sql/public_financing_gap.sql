SELECT entity_id, fiscal_year,
    coalesce(G_CL, 0) + coalesce(G_DCF, 0) - coalesce(GCFP, 0) - coalesce(GCDRNM, 0) AS other_flows,
    GE - GRG + old_public_service + planned_service + st_service + other_flows AS gross_need,
    (coalesce(fund.service, 0) + new_fund_net) * ENDA AS fund_net_payment,
    gross_need - (new_ext + coalesce(PPG_X_ST, 0)) * ENDA - coalesce(PBAF, 0) - fund_net_payment
        AS need_after_external,
    new_local_financing * ENDA AS local_financing,
    need_after_external - local_financing AS financing_gap
FROM borrowing_panel
JOIN public_debt_service USING (entity_id, fiscal_year)
LEFT JOIN (SELECT * FROM old_debt_valuation WHERE creditor = 'OLD_IMF') fund
    USING (entity_id, fiscal_year)

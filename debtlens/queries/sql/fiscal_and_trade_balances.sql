SELECT entity_id, fiscal_year, GE - GRG AS primary_deficit, GRG - GE AS primary_balance,
    coalesce(G_CL, 0) + coalesce(G_DCF, 0) - coalesce(GCFP, 0) - coalesce(GCDRNM, 0)
        AS other_debt_flows,
    BM - BX AS trade_deficit, -"BIT" AS net_transfers, -BITG AS net_official, -BFD AS net_fdi,
    shares.* EXCLUDE (entity_id, fiscal_year)
FROM panel JOIN percent_of_gdp shares USING (entity_id, fiscal_year)

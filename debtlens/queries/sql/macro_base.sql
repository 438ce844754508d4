SELECT entity_id, fiscal_year, coalesce(BCA, 0) AS base_current_account,
    coalesce(BX, 0) AS base_exports, coalesce(BM, 0) AS base_imports,
    coalesce("BIT", 0) AS base_transfers, coalesce(BITG, 0) AS base_official_transfers,
    coalesce(BFD, 0) AS base_fdi, coalesce(BE, 0) AS base_exceptional,
    coalesce(NGDPD, 0) AS base_gdp, coalesce(NGDP_R, 0) AS base_real_gdp,
    coalesce(ENDA, 0) AS base_fx_avg, coalesce(ENDE, 0) AS base_fx_end,
    coalesce(GRG, 0) AS base_revenue, coalesce(GRGG, 0) AS base_grants
FROM panel

WITH rates AS (
    SELECT *, 100 / nullif(NGDPD, 0) AS to_pct,
        real_growth / 100 AS g, deflator_growth / 100 AS p, effective_rate / 100 AS r,
        lag(debt_gdp) OVER years / nullif((1 + g) * (1 + p), 0) AS carried,
        lag(local_share) OVER years AS share_before
    FROM panel
    JOIN external_debt_ratios USING (entity_id, fiscal_year)
    JOIN external_debt_stock USING (entity_id, fiscal_year)
    JOIN interest_due USING (entity_id, fiscal_year)
    JOIN growth_and_prices USING (entity_id, fiscal_year)
    WINDOW years AS (PARTITION BY entity_id ORDER BY fiscal_year))
SELECT entity_id, fiscal_year, -(ext_interest + coalesce(BCA, 0)) * to_pct AS current_deficit,
    coalesce(BX, 0) * to_pct AS export_part, coalesce(BM, 0) * to_pct AS import_part,
    import_part - export_part AS trade_part, -coalesce("BIT", 0) * to_pct AS transfer_part,
    -coalesce(BITG, 0) * to_pct AS official_part,
    current_deficit - trade_part - transfer_part AS other_part,
    -coalesce(BFD, 0) * to_pct AS fdi_effect,
    r * carried AS interest_effect, -g * carried AS growth_effect,
    -(p * (1 + g) + share_before / 100 * depreciation / 100 * (1 + r)) * carried AS price_effect,
    interest_effect + growth_effect + price_effect AS endogenous,
    current_deficit + fdi_effect + endogenous AS explained, debt_change - explained AS unexplained,
    -coalesce(BE, 0) * to_pct AS exceptional_part,
    current_deficit - debt_change AS stabilizing_deficit
FROM rates

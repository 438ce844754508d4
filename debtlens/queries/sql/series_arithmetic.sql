SELECT entity_id, fiscal_year, BX + BM AS total_trade, BX - BM AS trade_balance,
    -BCA AS current_account_deficit, NGDPD * ENDA AS gdp_lcu,
    12 * RES / nullif(BM, 0) AS import_cover_months
FROM panel

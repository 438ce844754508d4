SELECT entity_id, fiscal_year,
    dom_stock / nullif(ENDE, 0) AS stock_usd,
    dom_stock_st / nullif(ENDE, 0) AS stock_st_usd,
    dom_stock_mlt / nullif(ENDE, 0) AS stock_mlt_usd,
    dom_interest / nullif(ENDA, 0) AS interest_usd,
    dom_principal / nullif(ENDA, 0) AS principal_usd,
    dom_principal_st / nullif(ENDA, 0) AS principal_st_usd,
    dom_principal_mlt / nullif(ENDA, 0) AS principal_mlt_usd
FROM panel JOIN domestic_debt USING (entity_id, fiscal_year)

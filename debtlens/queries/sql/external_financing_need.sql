SELECT entity_id, fiscal_year,
    ext_amortization + lag(ext_st) OVER years - coalesce(BCA, 0) - coalesce(BFD, 0)
        AS gross_ext_need,
    private_mlt - lag(private_mlt) OVER years + private_st + private_amortization
        AS private_ext_need,
    gross_ext_need - private_ext_need AS public_ext_need,
    public_ext_need - ppg_st - new_mlt AS unfunded_ext_need
FROM borrowing_panel
JOIN external_amortization USING (entity_id, fiscal_year)
JOIN external_debt_stock USING (entity_id, fiscal_year)
WINDOW years AS (PARTITION BY entity_id ORDER BY fiscal_year)

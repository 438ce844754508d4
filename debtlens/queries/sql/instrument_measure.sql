WITH sums AS (
    SELECT entity_id, fiscal_year,
        sum(if(instrument = 'NEW_COM1', principal + interest, 0)) AS com1_service,
        sum(if(instrument = 'New_dom_4_7_fc', pv, 0)) AS fc_bond_pv,
        sum(if(instrument = 'New_dom_tbill_lc', interest_lcu, 0)) AS bill_interest_lcu,
        sum(if(instrument = 'New_dom_7_lc', stock_lcu, 0)) AS long_bond_stock_lcu
    FROM classified_book LEFT JOIN lc_schedule USING (entity_id, instrument, fiscal_year)
    GROUP BY ALL)
SELECT * FROM (SELECT entity_id, fiscal_year FROM horizon_years)
LEFT JOIN sums USING (entity_id, fiscal_year)

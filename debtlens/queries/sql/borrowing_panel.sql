-- The panel with the sums over new debt that indicators use. They are null in past years.
WITH flagged AS (
    SELECT *,
        creditor_group IN ('New_dom_lc', 'New_dom_lc_st')
            OR residency_based AND creditor_group IN ('New_dom_fc', 'New_dom_fc_st') AS is_domestic,
        creditor_group IN ('New_dom_lc', 'New_dom_lc_st')
            OR residency_based AND creditor_group IN ('New_dom_nr_lc', 'New_dom_nr_lc_st')
                AS finances
    FROM classified_book),
sums AS (
    SELECT entity_id, fiscal_year,
        sum(if(instrument = 'New_dom_tbill_fc', drawn, 0)) AS fc_bills,
        sum(if(instrument = 'New_dom_nr_tbill_lc', drawn, 0)) AS nr_lc_bills,
        sum(if(instrument = 'New_dom_nr_tbill_fc', drawn, 0)) AS nr_fc_bills,
        sum(if(instrument = 'New_dom_nr_tbill_lc', principal + interest, 0)) AS nr_lc_bill_service,
        sum(if(instrument = 'New_dom_nr_tbill_fc', principal + interest, 0)) AS nr_fc_bill_service,
        sum(if(instrument = 'NEW_IMF', principal + interest - drawn, 0)) AS new_fund_net,
        sum(if(is_domestic, interest, 0)) AS new_domestic_interest,
        sum(if(is_domestic, principal, 0)) AS new_domestic_principal,
        sum(if(finances, disbursement, 0)) AS new_local_financing,
        sum(if(in_mlt, drawn_pv, 0)) AS issue_pv
    FROM flagged GROUP BY ALL)
SELECT * FROM panel
LEFT JOIN sums USING (entity_id, fiscal_year)
LEFT JOIN new_debt_totals USING (entity_id, fiscal_year)

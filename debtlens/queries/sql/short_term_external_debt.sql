WITH due AS (
    SELECT *, lag(ENDA) OVER years / nullif(ENDA, 0) AS revaluation,
        lag(coalesce(fc_bills, 0)) OVER years * revaluation AS bill_fc_due,
        lag(coalesce(nr_lc_bills, 0)) OVER years AS bill_nr_lc_due,
        lag(coalesce(nr_fc_bills, 0)) OVER years * revaluation AS bill_nr_fc_due
    FROM borrowing_panel WINDOW years AS (PARTITION BY entity_id ORDER BY fiscal_year))
SELECT entity_id, fiscal_year, bill_fc_due, bill_nr_lc_due, bill_nr_fc_due,
    if(residency_based,
        lead(bill_nr_lc_due) OVER entity + lead(bill_nr_fc_due) OVER entity / nullif(ENDE, 0),
        lead(bill_fc_due) OVER entity / nullif(ENDE, 0)) AS bill_stock,
    if(residency_based, bill_nr_lc_due + bill_nr_fc_due / nullif(ENDA, 0),
        bill_fc_due / nullif(ENDA, 0)) AS bill_principal,
    if(residency_based, nr_fc_bills + nr_lc_bills / nullif(ENDA, 0), fc_bills) AS bill_issuance,
    coalesce(PPG_X_ST, 0) AS st_loan_stock,
    coalesce(loan_rate * lag(PPG_X_ST) OVER entity, 0) AS st_loan_interest,
    st_loan_stock + bill_stock AS st_stock,
    lag(st_loan_stock) OVER entity + bill_principal AS st_principal,
    st_loan_interest + bill_issuance AS st_interest
FROM due CROSS JOIN short_term_rate WINDOW entity AS (PARTITION BY entity_id ORDER BY fiscal_year)

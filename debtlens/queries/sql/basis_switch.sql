SELECT entity_id, fiscal_year,
    if(residency_based, D_dom_nr_lc / nullif(ENDE, 0), D_dom_fc) + D_dom_nr_fc AS foreign_exposure
FROM panel

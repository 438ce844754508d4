SELECT entity_id, fiscal_year, old_res_lc, old_res_fc, old_nr_lc, old_nr_fc,
    old_res_fc * ENDE AS old_res_fc_lcu, old_nr_fc * ENDE AS old_nr_fc_lcu,
    if(residency_based, old_nr_lc / nullif(ENDE, 0) + old_nr_fc, old_res_fc) AS old_local_ext
FROM panel JOIN runoff_stocks USING (entity_id, fiscal_year)

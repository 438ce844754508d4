-- The book over all projected years, with the totals that each loan counts in.
SELECT *, creditor_group IN ('NEW_MULTI', 'NEW_OB', 'NEW_COM') AS in_ext,
    in_ext OR creditor_group IN ('New_dom_nr_fc',
        if(residency_based, 'New_dom_nr_lc', 'New_dom_fc'))
        AS in_mlt
FROM horizon_years LEFT JOIN union_schedules USING (entity_id, fiscal_year)
WHERE NOT is_history

SELECT entity_id, fiscal_year, sum(if(in_mlt, disbursement, 0)) AS new_mlt,
    sum(if(in_mlt, interest, 0)) AS new_mlt_int, sum(if(in_mlt, principal, 0)) AS new_mlt_dp,
    sum(if(in_mlt, pv, 0)) AS new_mlt_pv, sum(if(in_mlt, stock, 0)) AS new_mlt_nom
FROM classified_book GROUP BY ALL

SELECT entity_id, fiscal_year, sum(if(in_ext, disbursement, 0)) AS new_ext,
    sum(if(in_ext, interest, 0)) AS new_ext_int, sum(if(in_ext, principal, 0)) AS new_ext_dp,
    sum(if(in_ext, pv, 0)) AS new_ext_pv, sum(if(in_ext, stock, 0)) AS new_ext_nom
FROM classified_book GROUP BY ALL

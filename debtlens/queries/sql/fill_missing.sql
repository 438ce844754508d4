SELECT entity_id, fiscal_year, coalesce(GCFP, 0) AS privatization,
    coalesce(G_CL, 0) AS called_guarantees, coalesce(GCDRNM, 0) AS debt_relief
FROM panel

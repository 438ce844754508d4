SELECT entity_id, fiscal_year, if(GE < GRG, 0, GE - GRG) AS deficit_to_finance,
    if(PPG_X_ST + P_X_ST + RES IS NULL, NULL, least(PPG_X_ST + P_X_ST, RES)) AS covered_st_debt
FROM panel

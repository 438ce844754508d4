SELECT entity_id, fiscal_year, if(is_history, X_PPG_AMT, OLD_TOTAL_P) AS principal_due,
    CASE WHEN fiscal_year != projection_year
        THEN principal_due - lag(principal_due) OVER (PARTITION BY entity_id ORDER BY fiscal_year)
        END AS principal_change
FROM panel

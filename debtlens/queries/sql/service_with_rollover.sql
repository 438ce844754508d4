SELECT entity_id, fiscal_year, planned_dom_interest + residual_interest AS rolled_interest,
    planned_dom_principal + lag(residual_stock) OVER (PARTITION BY entity_id ORDER BY fiscal_year)
        AS rolled_principal,
    rolled_interest + rolled_principal AS rolled_dom_service,
    rolled_dom_service + mlt_service AS rolled_service
FROM public_debt_service JOIN residual_financing USING (entity_id, fiscal_year)

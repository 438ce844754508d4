WITH classes AS (
    SELECT entity_id, fiscal_year,
        sum(if(creditor_class = 'multilateral', service, 0)) AS svc_multilateral,
        sum(if(creditor_class = 'other_multilateral', service, 0)) AS svc_other_multilateral,
        sum(if(creditor_class = 'club', service, 0)) AS svc_club,
        sum(if(creditor_class = 'non_club', service, 0)) AS svc_non_club,
        sum(if(creditor_class = 'commercial', service, 0)) AS svc_commercial
    FROM horizon_years
    LEFT JOIN old_debt_valuation USING (entity_id, fiscal_year)
    LEFT JOIN series_catalog ON series_code = creditor
    GROUP BY ALL)
SELECT classes.*, svc_club + svc_non_club AS svc_bilateral,
    svc_multilateral + svc_other_multilateral + svc_bilateral + svc_commercial AS svc_total,
    svc_total - coalesce(OLD_TOTAL_P, 0) AS svc_interest
FROM classes JOIN panel USING (entity_id, fiscal_year)

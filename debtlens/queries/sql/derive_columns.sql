WITH own AS (
    SELECT *, GRG - coalesce(GRGG, 0) AS own_revenue,
        100 * own_revenue / nullif(NGDPD * ENDA, 0) AS revenue_ratio
    FROM panel),
lagged AS (
    SELECT *, lag(revenue_ratio) OVER years AS ratio_before, lag(GE) OVER years AS spent_before,
        own_revenue / nullif(lag(own_revenue) OVER years, 0) - 1 AS growth
    FROM own WINDOW years AS (PARTITION BY entity_id ORDER BY fiscal_year)),
trend AS (
    SELECT entity_id, max(fiscal_year) AS anchor, arg_max(own_revenue, fiscal_year) AS base,
        list_avg((list(growth ORDER BY fiscal_year DESC) FILTER (growth IS NOT NULL))[1:5]) AS mean
    FROM lagged WHERE own_revenue IS NOT NULL GROUP BY 1)
SELECT entity_id, fiscal_year, own_revenue, revenue_ratio,
    revenue_ratio - ratio_before AS ratio_change,
    if(residency_based, coalesce(DS_dom_nr_lc, 0) / nullif(ENDA, 0), coalesce(DS_dom_fc, 0))
        AS foreign_coupons,
    if(is_history, X_PPG_AMT, OLD_TOTAL_P + if(residency_based, 0, coalesce(DS_p_dom_fc, 0)))
        AS principal_due,
    CASE WHEN is_history THEN GE - spent_before
        WHEN fiscal_year > projection_year THEN 100 * (GE / nullif(spent_before, 0) - 1)
        END AS spending_step,
    if(fiscal_year > anchor, base * pow(1 + mean, fiscal_year - anchor), own_revenue)
        AS revenue_extended
FROM lagged LEFT JOIN trend USING (entity_id)

WITH tested AS (
    SELECT entity_id, fiscal_year, unnest([
        {burden: 'pv_gdp', pct: pv_gdp, limit_pct: pv_gdp_limit},
        {burden: 'ppg_service_exports', pct: ppg_service_exports,
            limit_pct: service_exports_limit}],
        recursive := true)
    FROM debt_burden
    JOIN horizon_years USING (entity_id, fiscal_year)
    JOIN economies USING (economy_id)
    WHERE NOT is_history),
breaches AS (SELECT * FROM tested WHERE isfinite(limit_pct) AND round(pct, 4) > limit_pct),
starts AS (
    SELECT entity_id, burden, fiscal_year AS start_year FROM breaches
    EXCEPT SELECT entity_id, burden, fiscal_year + 1 FROM breaches)
SELECT b.entity_id, b.burden, start_year, max(fiscal_year) AS end_year, count(*)::INT AS year_count,
    limit_pct, max(pct) AS peak_pct
FROM breaches b
ASOF JOIN starts s ON b.entity_id = s.entity_id AND b.burden = s.burden
    AND fiscal_year >= start_year
GROUP BY ALL

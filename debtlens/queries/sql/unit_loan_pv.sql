WITH due AS (
    SELECT entity_id, instrument, rate, discount, fiscal_year - projection_year AS age,
        CASE WHEN profile_name IS NOT NULL
                THEN if(isfinite(pct_by_age[age + 1]), pct_by_age[age + 1], 0)
            WHEN age BETWEEN grace + 1 AND maturity THEN 100 / (maturity - grace)
            ELSE 0 END AS principal
    FROM instrument_terms
    JOIN horizon_years USING (entity_id)
    LEFT JOIN repayment_profiles USING (profile_name)
    WHERE currency = 'FC' AND NOT is_history),
flows AS (
    SELECT *, 100 - sum(principal) OVER (PARTITION BY entity_id, instrument ORDER BY age) AS stock,
        if(age = 0, 0, rate / 100 * (stock + principal)) AS interest
    FROM due)
SELECT f.entity_id, f.instrument, f.age, f.principal, f.stock, f.interest,
    sum(if(k.age > f.age, (k.principal + k.interest) / pow(f.discount, k.age - f.age), 0)) AS pv
FROM flows f JOIN flows k USING (entity_id, instrument)
GROUP BY ALL

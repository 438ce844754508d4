SELECT profile_name, age::INT AS age, if(isfinite(pct), pct, 0) AS pct
FROM (
    SELECT profile_name, generate_subscripts(pct_by_age, 1) - 1 AS age, unnest(pct_by_age) AS pct
    FROM repayment_profiles)

SELECT o.* EXCLUDE (memo) REPLACE (coalesce(fee_pct, 0) AS fee_pct), last_year, discount_rate,
    coalesce(o.profile_name, '') != '' AS has_profile, pct_by_age
FROM loan_offers o
JOIN entity_settings USING (entity_id)
LEFT JOIN repayment_profiles p ON p.profile_name = o.profile_name
WHERE draw_year BETWEEN projection_year AND last_year AND isfinite(amount) AND amount > 0
    AND rate BETWEEN 0 AND 100 AND coalesce(fee_pct, 0) BETWEEN 0 AND 50
    AND isfinite(rate + coalesce(fee_pct, 0))
    AND 0 <= grace AND grace < maturity AND maturity <= 100
    AND (NOT has_profile OR p.profile_name IS NOT NULL)

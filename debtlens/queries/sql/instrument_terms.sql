SELECT * FROM (
    SELECT entity_id, instrument, currency, is_external,
        CASE WHEN currency = 'FC' THEN if(is_external, rate, m.mean_rate) END AS rate,
        grace, maturity, nullif(profile_name, '') AS profile_name,
        nullif(sub_group, '') AS sub_group, nullif(creditor_group, '') AS creditor_group
    FROM entity_instruments LEFT JOIN mean_rate m USING (entity_id, instrument))
WHERE 0 <= grace AND grace < maturity AND (currency = 'LC' OR currency = 'FC' AND isfinite(rate)
    AND (profile_name IS NULL OR profile_name IN (SELECT profile_name FROM repayment_profiles)))

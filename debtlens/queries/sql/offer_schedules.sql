-- Principal, interest and balance of every valid offer per 100 drawn, age by age.
WITH RECURSIVE life AS (
    SELECT offer_id, 0 AS age, 0::DOUBLE AS repaid, 0::DOUBLE AS charged, 100::DOUBLE AS balance
    FROM valid_offers
    UNION ALL
    SELECT offer_id, age + 1, due, rate / 100 * balance, balance - due
    FROM (
        SELECT *, pct_by_age[age + 2] AS listed,
            CASE WHEN age + 1 = maturity THEN balance
                WHEN has_profile THEN least(if(isfinite(listed) AND listed > 0, listed, 0), balance)
                WHEN age >= grace THEN 100 / (maturity - grace) ELSE 0 END AS due
        FROM life JOIN valid_offers USING (offer_id) WHERE age < maturity))
SELECT * FROM life JOIN valid_offers USING (offer_id)

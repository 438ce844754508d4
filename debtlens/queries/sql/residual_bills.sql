-- The bills that close the financing gap, rolled over year by year.
WITH RECURSIVE steps AS (
    SELECT entity_id, fiscal_year, projection_year, financing_gap, rate AS bill_rate
    FROM horizon_years
    JOIN public_financing_gap USING (entity_id, fiscal_year)
    LEFT JOIN (SELECT * FROM rate_curve WHERE instrument = 'New_dom_tbill_lc')
        USING (entity_id, fiscal_year)),
rolled AS (
    SELECT entity_id, fiscal_year, 0::DOUBLE AS residual_stock, 0::DOUBLE AS coupon
    FROM steps WHERE fiscal_year = projection_year - 1
    UNION ALL
    SELECT s.entity_id, s.fiscal_year, residual_stock * (1 + coupon) + financing_gap,
        bill_rate / 100
    FROM rolled r JOIN steps s ON s.entity_id = r.entity_id AND s.fiscal_year = r.fiscal_year + 1)
SELECT entity_id, fiscal_year, bill_rate, residual_stock,
    coalesce(lag(residual_stock * coupon) OVER (PARTITION BY entity_id ORDER BY fiscal_year), 0)
        AS residual_interest
FROM steps LEFT JOIN rolled USING (entity_id, fiscal_year)

SELECT entity_id, coalesce(nullif(lower(trim(lender, ' ')), ''), 'unknown') AS lender_key,
    draw_year + age AS fiscal_year, count(*) AS loan_count,
    sum(if(age = 0, amount, 0)) AS disbursement, sum(repaid * amount / 100) AS principal,
    sum(charged * amount / 100) AS interest, sum(balance * amount / 100) AS stock
FROM offer_schedules WHERE is_signed AND fiscal_year <= last_year GROUP BY ALL

SELECT offer_id, entity_id, draw_year,
    sum((repaid + charged) / pow(1 + discount_rate / 100, age)) AS unit_pv,
    100 - unit_pv - fee_pct AS grant_element, amount * unit_pv / 100 AS pv
FROM offer_schedules GROUP BY offer_id, entity_id, draw_year, fee_pct, amount

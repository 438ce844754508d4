SELECT o.entity_id, o.draw_year,
    (row_number() OVER (PARTITION BY o.entity_id, o.draw_year
        ORDER BY round(grant_element, 6) DESC, amount DESC, offer_id))::INT AS place,
    offer_id, lender, amount, grant_element,
    count(*) OVER (PARTITION BY o.entity_id, o.draw_year) AS candidate_count
FROM loan_offers o JOIN offer_grant_element USING (offer_id)
WHERE is_signed IS NOT TRUE QUALIFY place <= 3

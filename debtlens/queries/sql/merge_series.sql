SELECT entity_id, fiscal_year, NGDPD, BX,
    sum(principal + interest) AS signed_service, sum(stock) AS signed_stock
FROM panel LEFT JOIN signed_loan_service USING (entity_id, fiscal_year)
GROUP BY ALL

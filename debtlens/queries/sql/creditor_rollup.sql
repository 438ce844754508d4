SELECT entity_id, fiscal_year, node_level, node,
    sum(COLUMNS(['disbursement', 'interest', 'principal', 'pv', 'stock']))
FROM (
    SELECT *, 'loan' AS node_level, instrument AS node FROM new_debt_book
    UNION ALL SELECT *, 'sub_group', sub_group FROM new_debt_book
    UNION ALL SELECT *, 'group', creditor_group FROM new_debt_book)
WHERE node IS NOT NULL GROUP BY ALL

SELECT entity_id, fiscal_year, sum(COLUMNS(['disbursement', 'principal', 'interest', 'stock',
    'pv']))
FROM fc_schedule GROUP BY ALL

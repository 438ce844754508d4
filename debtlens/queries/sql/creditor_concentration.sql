WITH claims AS (
    SELECT entity_id, creditor, pv, pv / sum(pv) OVER (PARTITION BY entity_id) AS part
    FROM old_debt_valuation JOIN entity_settings USING (entity_id)
    WHERE fiscal_year = projection_year - 1 AND pv > 0.000001)
SELECT entity_id, count(*)::INT AS creditor_count, sum(pv) AS total_pv, sum(part * part) AS hhi,
    first(creditor ORDER BY round(pv, 6) DESC, creditor) AS top_creditor,
    first(part ORDER BY round(pv, 6) DESC, creditor) AS top_share,
    list_sum(max(part, 3)) AS top3_share
FROM claims GROUP BY 1

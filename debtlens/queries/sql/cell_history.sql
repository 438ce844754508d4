SELECT revision_id, entity_id, series_code, fiscal_year, row_number() OVER cell AS version_no,
    amount, amount - lag(amount) OVER cell AS amount_change,
    reported_at AS valid_from, lead(reported_at) OVER cell AS valid_to, remark
FROM (
    SELECT DISTINCT * REPLACE (CASE WHEN isfinite(amount) THEN amount END AS amount)
    FROM series_cells WHERE series_code IS NOT NULL AND fiscal_year IS NOT NULL)
WINDOW cell AS (PARTITION BY entity_id, series_code, fiscal_year ORDER BY reported_at, revision_id)

SELECT entity_id, series_code, fiscal_year, CASE WHEN isfinite(amount) THEN amount END AS amount,
    revision_id, reported_at
FROM series_cells
WHERE series_code IS NOT NULL AND fiscal_year IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY entity_id, series_code, fiscal_year ORDER BY reported_at DESC, revision_id DESC)

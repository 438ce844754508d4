-- The cells that are not blank. The amount is null if a cell is not a number.
SELECT sheet_id, series_code, heading::INT AS fiscal_year,
    CASE WHEN regexp_full_match(cell, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
        AND isfinite(try_cast(cell AS DOUBLE)) THEN try_cast(cell AS DOUBLE) END AS amount
FROM (SELECT sheet_id, series_code, unnest(cells) AS cell, unnest(years) AS heading
    FROM sheet_lines)
WHERE cell != ''

SELECT sheet_id, fields[2:] AS years
FROM sheet_records
WHERE line_no = 1 AND len(years) > 0
    AND len(years) = list_unique(list_filter(years, lambda y: regexp_full_match(y, '[0-9]{4}')))

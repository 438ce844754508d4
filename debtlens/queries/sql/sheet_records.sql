-- The non-empty lines of every distinct sheet. Their fields are null if the quoting is broken.
WITH lines AS (
    SELECT sheet_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
    FROM (
        SELECT DISTINCT sheet_id, list_filter(
            regexp_split_to_array(regexp_replace(csv_text, '^\x{FEFF}', ''), '\r?\n|\r$'),
            lambda part: part != '') AS parts
        FROM input_sheets)),
pieces AS (SELECT *, regexp_extract_all(line || ',', '( *"(?:[^"]|"")*" *|[^",]*),', 1) AS raw
    FROM lines)
SELECT sheet_id, line_no,
    CASE WHEN array_to_string(raw, ',') = line THEN list_transform(raw, lambda piece:
        trim(replace(regexp_replace(piece, '^ *"(.*)" *$', '\1'), '""', '"'), ' ')) END AS fields
FROM pieces

"""Parsing of wide-format CSV documents with one line per series and one column per year.

Spark's CSV reader requires the same schema in every file, but these columns vary between files.
Each document is therefore read as whole text and parsed with built-in string functions.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from debtlens.functions.scalar import first_failed_check, is_finite, literal

YEAR_HEADER_PATTERN = "[0-9]{4}"

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
_LINE_BREAK_PATTERN = r"\r?\n|\r\z"
_FIELD_PATTERN = r'(?: *+"[^"]*+(?:""[^"]*+)*+" *+|[^",]*+)'
_RECORD_PATTERN = f"{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"
_DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_PLAIN_CELL_PATTERN = (
    r"(?:-?[0-9]{1,300}+(?:\.[0-9]*+)?+)?+"  # The digit limit prevents overflow.
)

_LINE_CHECKS = {
    "bad_header": "headings IS NOT NULL",
    "no_lines": "line IS NOT NULL",
    "broken_quoting": "fields IS NOT NULL",
    "empty_code": "fields[0] != ''",
    "too_many_fields": "size(fields) <= size(headings) + 1",
}


def _matches(text: str, pattern: str) -> str:
    return f"{text} RLIKE " + literal(rf"\A(?:{pattern})\z")


def _split_fields(line: str) -> str:
    """Return SQL that splits a line into trimmed fields, or yields null for malformed quoting."""
    unquoted_expr = """trim(IF(startswith(trim(field), '"'),
        replace(substr(trim(field), 2, length(trim(field)) - 2), '""', '"'), field))"""
    return f"""CASE
        WHEN NOT contains({line}, '"') AND NOT contains({line}, ' ') THEN split({line}, ',')
        WHEN {_matches(line, _RECORD_PATTERN)} THEN transform(
            regexp_extract_all({line} || ',', {literal(f"({_FIELD_PATTERN}),")}), field -> {unquoted_expr})
        END"""


def is_number(cell: str) -> str:
    """Return a SQL predicate matching a finite decimal with an optional sign and exponent."""
    return f"({_matches(cell, _DECIMAL_PATTERN)} AND {is_finite(f'try_cast({cell} AS DOUBLE)')})"


def all_blank_or_plain_decimal(cells: str) -> str:
    """Return a SQL predicate checking that all cells are blank or numbers without an exponent.

    This fast path validates a line with one regex match. Only other lines need `is_number` per cell.
    """
    joined_expr = rf"array_join({cells}, '\n')"
    return (
        "("
        + _matches(joined_expr, rf"{_PLAIN_CELL_PATTERN}(?:\n{_PLAIN_CELL_PATTERN})*+")
        + ")"
    )


def parse_lines(
    documents_df: DataFrame,
    document_key: str,
    header_pattern: str = YEAR_HEADER_PATTERN,
) -> DataFrame:
    """Parse each `csv_text`, identified by `document_key`, into one row per non-empty data line.

    Each row has its `code`, its `cells` and the document's `headings`. `reason` holds the rejection
    reason, or null for accepted lines. A document with an invalid header or no data lines produces
    a single rejected row.
    """
    passthrough_cols = [
        column for column in documents_df.columns if column != "csv_text"
    ]
    text_expr = (
        f"substr(csv_text, IF(startswith(csv_text, {literal(_BYTE_ORDER_MARK)}), 2, 1))"
    )
    lines_expr = f"array_remove(split({text_expr}, {literal(_LINE_BREAK_PATTERN)}), '')"
    is_valid_header = f"""size(header) > 0 AND size(array_distinct(header)) = size(header)
        AND forall(header, name -> {_matches("name", header_pattern)})"""
    body_expr = "IF(headings IS NULL, slice(lines, 1, 1), slice(lines, 2, size(lines)))"
    is_last = f"row_number() OVER (PARTITION BY {document_key}, code, fault ORDER BY line_no DESC) = 1"
    return (
        documents_df.selectExpr(*passthrough_cols, f"{lines_expr} AS lines")
        .selectExpr(
            "*",
            f"filter({_split_fields('get(lines, 0)')}, (name, n) -> n > 0) AS header",
        )
        .selectExpr(
            "*",
            f"IF({is_valid_header}, try_cast(header AS ARRAY<INT>), NULL) AS headings",
        )
        .selectExpr(
            *passthrough_cols,
            "headings",
            f"posexplode_outer({body_expr}) AS (position, line)",
        )
        .selectExpr("*", f"{_split_fields('line')} AS fields")
        .selectExpr(
            *passthrough_cols,
            "headings",
            "position + IF(headings IS NULL, 1, 2) AS line_no",
            "line",
            "fields[0] AS code",
            "slice(fields, 2, size(fields)) AS cells",
            f"{first_failed_check(_LINE_CHECKS)} AS fault",
        )
        .selectExpr(
            "* EXCEPT (fault)",
            f"nvl(fault, IF({is_last}, NULL, 'superseded')) AS reason",
        )
    )


def extract_numeric_cells(
    lines_df: DataFrame, passthrough_cols: Sequence[str]
) -> DataFrame:
    """Return `passthrough_cols`, `code`, `heading` and `amount` for each accepted numeric cell."""
    cells_df = _explode_non_empty_cells(lines_df).where(is_number("cell"))
    return cells_df.selectExpr(
        *passthrough_cols, "code", "heading", "double(cell) AS amount"
    )


def extract_rejects(lines_df: DataFrame, passthrough_cols: Sequence[str]) -> DataFrame:
    """Return malformed documents, rejected lines and non-numeric cells with `reason` and `text`."""
    bad_cells_expr = f"""array_compact(transform(cells, (cell, n) -> IF(cell = '' OR {is_number("cell")},
        NULL, named_struct('heading', headings[n], 'reason', 'not_a_number', 'text', cell))))"""
    bad_line_expr = (
        "array(named_struct('heading', int(NULL), 'reason', reason, 'text', line))"
    )
    rejects_expr = f"""inline(CASE WHEN reason IS NOT NULL THEN {bad_line_expr}
        WHEN NOT {all_blank_or_plain_decimal("cells")} THEN {bad_cells_expr} END)"""
    return lines_df.selectExpr(*passthrough_cols, "line_no", "code", rejects_expr)


def _explode_non_empty_cells(lines_df: DataFrame) -> DataFrame:
    return (
        lines_df.where("reason IS NULL")
        .selectExpr("*", "posexplode(cells) AS (position, cell)")
        .where("cell != ''")
        .selectExpr("*", "headings[position] AS heading")
    )

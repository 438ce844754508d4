"""Derive DataFrame columns from named Spark SQL expressions.

A formula can reference existing columns, earlier formulas, and these windows over its own series:

    OVER years     for lag and lead
    OVER to_date   up to and including the current year
    OVER earlier   all preceding years
    OVER later     all following years
    OVER from_end  like `later` but descending; allows a running sum at the cost of a sort
    OVER horizon   all years

Prefix a window with `period_` to partition historical and projected years separately.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from debtlens.functions.computed import Computed
from debtlens.functions.series import GrowthExtrapolation

Formula = str | GrowthExtrapolation | Computed
Formulas = Mapping[str, Formula]
_Steps = dict[str, str | Computed]

STRING_LITERAL_PATTERN = r"""'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*["]"""

_WINDOW_FRAMES = {
    "years": "",
    "to_date": "ROWS UNBOUNDED PRECEDING",
    "earlier": "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING",
    "later": "ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING",
    "from_end": "DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING",
    "horizon": "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING",
}
_NAMED_WINDOW = re.compile(
    rf"\bOVER\s+(period_)?({'|'.join(_WINDOW_FRAMES)})\b", re.IGNORECASE
)
_IDENTIFIER = re.compile(r"(?<![\w.])[a-z_]\w*\b(?!\()", re.IGNORECASE)
_NON_SERIES_TOKEN = re.compile(rf"{STRING_LITERAL_PATTERN}|\b(?:as|over)\s+\w+")
_LAMBDA_PARAMETERS = re.compile(r"(\w+|\([\w\s,]+\))\s*->")

# Above this count, output columns that no remaining formula references are packed into one array.
# Later steps then copy the array instead of generating code for each column.
_MAX_UNUSED_COLUMNS = 24


class FormulaError(ValueError):
    """Raised when a formula is malformed or references a series that is not yet defined."""


def get_analysis_keys(df: DataFrame) -> list[str]:
    """Return the key columns of an analysis: `entity_id`, plus `variant` in a what-if run."""
    return ["entity_id", "variant"] if "variant" in df.columns else ["entity_id"]


def get_referenced_names(formulas: Iterable[str | Computed]) -> set[str]:
    """Return the identifiers referenced by `formulas`, lowercased as Spark is case-insensitive."""
    names = set()
    for formula in formulas:
        text = _NON_SERIES_TOKEN.sub(" ", str(formula).lower())
        lambda_params = _IDENTIFIER.findall(" ".join(_LAMBDA_PARAMETERS.findall(text)))
        names |= set(_IDENTIFIER.findall(text)).difference(lambda_params)
    return names


def get_upstream_formulas(names: Iterable[str], formulas: Formulas) -> _Steps:
    """Return the formulas for `names` and their transitive dependencies, in definition order."""
    required = {name.lower() for name in names}
    upstream = []
    for name, formula in reversed(_expand_to_steps(formulas).items()):
        if name.lower() in required:
            upstream.insert(0, (name, formula))
            required |= get_referenced_names([formula])
    return dict(upstream)


def get_downstream_formulas(names: Iterable[str], formulas: Formulas) -> _Steps:
    """Return the formulas that depend on `names`, directly or transitively, in definition order."""
    affected = {name.lower() for name in names}
    downstream = {}
    for name, formula in _expand_to_steps(formulas).items():
        if get_referenced_names([formula]) & affected:
            downstream[name] = formula
            affected.add(name.lower())
    return downstream


def validate_formula_order(formulas: Formulas, columns: Sequence[str]) -> None:
    """Raise `FormulaError` on invalid names, collisions with `columns` or forward references."""
    _validate_names(_expand_to_steps(formulas), columns, ())


def derive_columns(
    df: DataFrame,
    formulas: Formulas,
    within: Sequence[str] = (),
    along: str = "fiscal_year",
    select: Sequence[str] | None = None,
) -> DataFrame:
    """Append one column per formula, and return all columns or only those in `select`.

    Windows are partitioned by the analysis keys and the `within` columns, and ordered by `along`.
    All windows share that partitioning, so together they need at most one shuffle.
    """
    pending, columns = _expand_to_steps(formulas), df.columns
    select = select or [*columns, *formulas]
    _validate_names(pending, columns, select)
    partition_keys = [*get_analysis_keys(df), *within]
    output_exprs = {name.lower(): f"`{name}`" for name in select}
    for step, names in enumerate(_batch_by_dependency(pending)):
        required = get_referenced_names(
            [*pending.values(), *partition_keys, along, "is_history"]
        )
        unused = [
            c
            for c in columns
            if c.lower() in output_exprs and c.lower() not in required
        ]
        if len(unused) > _MAX_UNUSED_COLUMNS:
            unused = [
                name
                for name, dtype in df.dtypes
                if dtype == "double" and name in unused
            ]
            array_args = ", ".join(f"`{column}`" for column in unused)
            df = df.selectExpr("*", f"array({array_args}) AS _idle_{step}")
            output_exprs |= {
                column.lower(): f"_idle_{step}[{i}]" for i, column in enumerate(unused)
            }
            df, columns = df.drop(*unused), [c for c in columns if c not in unused]
        df = _apply_batch(
            df, {name: pending.pop(name) for name in names}, partition_keys, along
        )
        columns = [*columns, *names]
    return df.selectExpr(
        *(f"{output_exprs[name.lower()]} AS `{name}`" for name in select)
    )


def _apply_batch(
    df: DataFrame, batch: _Steps, partition_keys: list[str], along: str
) -> DataFrame:
    def expand_window(match: re.Match) -> str:
        keys = ", ".join(
            [*partition_keys, "is_history"] if match[1] else partition_keys
        )
        return f"OVER (PARTITION BY {keys} ORDER BY {along} {_WINDOW_FRAMES[match[2].lower()]})"

    sql_steps = {name: step for name, step in batch.items() if isinstance(step, str)}
    python_steps = {name: step for name, step in batch.items() if name not in sql_steps}
    columns = [
        f"({_NAMED_WINDOW.sub(expand_window, sql)}) AS `{name}`"
        for name, sql in sql_steps.items()
    ]
    try:
        df = df.selectExpr("*", *columns)
        for name, step in python_steps.items():
            df = df.withColumn(name, step.column(partition_keys, along))
        return df
    except AnalysisException as error:
        message = error.getMessage().strip().splitlines()[0]
        raise FormulaError(f"Cannot compute {', '.join(batch)}: {message}") from error


def _expand_to_steps(formulas: Formulas) -> _Steps:
    expressions, seen = {}, set()
    for name, formula in formulas.items():
        if not isinstance(formula, Formula):
            raise FormulaError(
                f"{name} must be a SQL expression, an Extension or Computed"
            )
        steps = (
            formula.formulas(name)
            if isinstance(formula, GrowthExtrapolation)
            else {name: formula}
        )
        for step, expression in steps.items():
            if step.lower() in seen:
                raise FormulaError(f"{step} is defined twice")
            seen.add(step.lower())
            expressions[step] = expression
    return expressions


def _validate_names(
    expressions: _Steps, columns: Sequence[str], select: Sequence[str]
) -> None:
    existing = {column.lower() for column in columns}
    pending = {name.lower() for name in expressions}
    if unknown := {name.lower() for name in select} - existing - pending:
        raise FormulaError(f"Unknown series: {', '.join(sorted(unknown))}")
    for name, expression in expressions.items():
        if not _IDENTIFIER.fullmatch(name):
            raise FormulaError(f"{name!r} is not a valid series name")
        if name.lower() in existing:
            raise FormulaError(f"{name} already exists")
        if forward_refs := get_referenced_names([expression]) & pending:
            raise FormulaError(f"{name} uses {min(forward_refs)} before it is defined")
        pending.remove(name.lower())


def _batch_by_dependency(expressions: _Steps) -> list[list[str]]:
    """Batch formulas into successive selects, as a window cannot use an alias from its own select.

    Independent windows are grouped into the same select so that they share one pass over the data.
    """
    level_by_name, batches = {}, defaultdict(list)
    for name, expression in expressions.items():
        input_levels = [
            level_by_name[ref]
            for ref in get_referenced_names([expression])
            if ref in level_by_name
        ]
        window_passes, depth = max(input_levels, default=(0, 0))
        is_window = isinstance(expression, Computed) or _NAMED_WINDOW.search(expression)
        level = (window_passes + 1, 0) if is_window else (window_passes, depth + 1)
        level_by_name[name.lower()] = level
        batches[level].append(name)
    return [batches[level] for level in sorted(batches)]

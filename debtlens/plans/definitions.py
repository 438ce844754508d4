"""User-defined extensions and overrides for the built-in analysis."""

import hashlib
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from debtlens.functions.computed import Computed
from debtlens.functions.series import GrowthExtrapolation
from debtlens.indicators import INDICATORS
from debtlens.operators.formulas import (
    STRING_LITERAL_PATTERN,
    Formula,
    FormulaError,
    Formulas,
    validate_formula_order,
)

_STRING_OR_COMMENT = re.compile(
    rf"({STRING_LITERAL_PATTERN})|--[^\n]*|/\*.*?\*/", re.DOTALL
)
_INLINE_WINDOW_OR_SUBQUERY = re.compile(r"(?i)\bOVER\s*\(|\bSELECT\b")
# Matches a division operator and the start of its divisor: a number, name, parenthesis or call.
_DIVISION = re.compile(
    rf"(?i){STRING_LITERAL_PATTERN}|(?:[/%]|\bDIV\b)\s*(?P<divisor>[-+\s]*(?:[\d.]+e[-+]?)?[\w.`]*(?P<open>\s*\()?)"
)
_BRACKET = re.compile(rf"{STRING_LITERAL_PATTERN}|[()]")
_WINDOW = re.compile(r"(?i)(\s*OVER\s+\w+)?")


@dataclass(frozen=True)
class Definitions:
    """Custom formulas and options for an analysis.

    `formulas` are evaluated in order after the built-in indicators. A formula with a built-in's
    name shadows it in results and later formulas, but other built-ins still use the original.
    `replacing` overrides built-in indicators in place, so the change propagates to dependents.
    `extra_series` lists revision log codes to load in addition to the declared series.
    `short_term_rate` is the interest rate on short-term external loans, in percent.
    """

    formulas: Formulas = field(default_factory=dict)
    replacing: Mapping[str, str] = field(default_factory=dict)
    extra_series: Sequence[str] = ()
    short_term_rate: float = 10

    def all_formulas(self, input_names: Sequence[str]) -> dict[str, Formula]:
        """Return built-in and custom formulas in order, validating them without reading data."""
        if unknown := sorted(set(self.replacing) - set(INDICATORS)):
            raise FormulaError(f"There is no built-in indicator {', '.join(unknown)}")
        built_in = INDICATORS | {"_st_loan_rate": f"double('{self.short_term_rate}')"}
        built_in |= {
            name: _sanitize_formula(name, formula)
            for name, formula in self.replacing.items()
        }
        custom = {
            name: _sanitize_formula(name, formula)
            for name, formula in self.formulas.items()
        }
        if self.replacing:
            validate_formula_order(built_in, ())
        validate_formula_order(
            dict.fromkeys(self.extra_series, "0"), [*input_names, *built_in]
        )
        validate_formula_order(custom, [*input_names, *self.extra_series])
        for name in {name.lower() for name in custom} & set(built_in):
            built_in = _rename_series(built_in, name, f"_built_in_{name}")
        return built_in | custom

    def digest(self) -> str:
        """Return a short hash of the definitions for change detection."""
        parts = [
            (kind, name, formula.digest() if isinstance(formula, Computed) else formula)
            for kind, formulas in enumerate([self.formulas, self.replacing])
            for name, formula in formulas.items()
        ]
        serialized = repr([parts, list(self.extra_series), float(self.short_term_rate)])
        return hashlib.sha256(serialized.encode()).hexdigest()[:12]


def _sanitize_formula(name: str, formula: Formula) -> Formula:
    """Sanitize a custom formula so it returns one value per year and null on division by zero."""
    if isinstance(formula, GrowthExtrapolation):
        return replace(formula, series=_sanitize_formula(name, formula.series))
    if not isinstance(formula, str):
        return formula
    sql = _STRING_OR_COMMENT.sub(lambda match: match[1] or " ", formula)
    if _INLINE_WINDOW_OR_SUBQUERY.search(_STRING_OR_COMMENT.sub(" ", sql)):
        raise FormulaError(
            f"{name} may reach other rows only through the named windows"
        )
    # Wrapping in `coalesce` blocks generators such as `explode`, which Spark rejects when nested.
    return f"coalesce(({_with_safe_divisors(sql)}))"


def _with_safe_divisors(sql: str) -> str:
    division = next(
        (match for match in _DIVISION.finditer(sql) if match["divisor"]), None
    )
    if division is None:
        return sql
    start = division.start("divisor")
    end = division.end()
    depth = int(bool(division["open"]))
    while depth and (bracket := _BRACKET.search(sql, end)):
        end = bracket.end()
        depth = depth + {"(": 1, ")": -1}.get(bracket[0], 0)
    end = _WINDOW.match(sql, end).end()
    divisor = _with_safe_divisors(sql[start:end])
    rest = _with_safe_divisors(sql[end:])
    return f"{sql[:start]} nullif({divisor}, 0){rest}"


def _rename_series(
    formulas: dict[str, str], old_name: str, new_name: str
) -> dict[str, str]:
    pattern = re.compile(rf"(?i)(?<![\w.]){old_name}\b")
    return {
        new_name if name == old_name else name: pattern.sub(new_name, sql)
        for name, sql in formulas.items()
    }

"""Time series SQL expressions for use in `debtlens.operators.formulas.derive_columns`.

They expect one row per year without gaps, and the entity's settings as columns.
"""

import re
from dataclasses import dataclass

from debtlens.functions.scalar import finite_or_null, array_mean


def by_debt_basis(by_residency: str, by_currency: str) -> str:
    """Select the expression for the entity's external debt basis: residency or currency."""
    return f"IF(residency_based, {by_residency}, {by_currency})"


def splice(history: str, projection: str) -> str:
    """Combine historical and projection expressions, limiting each one's windows to its period."""
    expr = f"IF(is_history, {history}, {projection})"
    return re.sub(r"(?i)\bOVER\s+(?!period_)(?=\w)", "OVER period_", expr)


def fill_projection_with_zero(series: str) -> str:
    """Fill nulls with 0 in projection years only."""
    return f"nvl({series}, IF(fiscal_year < projection_year, NULL, 0D))"


def yoy_change(series: str) -> str:
    """Return the year-over-year difference."""
    return f"({series} - lag({series}) OVER years)"


def yoy_growth(series: str) -> str:
    """Return year-over-year growth as a fraction."""
    return f"(try_divide({series}, lag({series}) OVER years) - 1)"


def value_in_year(series: str, year: str) -> str:
    """Return the value of `series` in `year`, repeated across all years."""
    return f"max(IF(fiscal_year = {year}, {series}, NULL)) OVER horizon"


def last_observed_year(series: str, window: str = "horizon") -> str:
    """Return the latest year in the window where `series` is non-null."""
    return f"max(IF(({series}) IS NOT NULL, fiscal_year, NULL)) OVER {window}"


def forward_fill(series: str) -> str:
    """Fill nulls with the last non-null value. Leading nulls are left unfilled."""
    return f"last({series}, true) OVER to_date"


@dataclass(frozen=True)
class GrowthExtrapolation:
    """Extrapolates a series beyond an anchor year at its trailing mean growth rate.

    The anchor is a year expression and defaults to the last observed year. The mean uses the
    latest `periods` non-null growth rates, ending `offset` years before the anchor. Values after
    the anchor are overwritten; the anchor year and any earlier gaps are unchanged.
    """

    series: str
    anchor: str | int | None = None
    periods: int = 5
    offset: int = 0

    def __post_init__(self) -> None:
        if self.periods < 1 or self.offset < 0:
            raise ValueError(
                "An extension needs at least one period and an offset of 0 or more"
            )

    def trend(self, amounts_col: str) -> str:
        """Build a struct of the `anchor` year, its `amount` and the mean `growth`.

        `amounts_col` is a map column from year to non-null value, in ascending year order.
        """
        anchor = self.anchor or f"array_max(map_keys({amounts_col}))"
        growth_rates = f"""array_compact(transform(
            filter(reverse(map_keys({amounts_col})), year -> year <= {anchor} - {self.offset}),
            year -> try_divide({amounts_col}[year], {amounts_col}[year - 1]) - 1))"""
        mean = array_mean(f"slice({growth_rates}, 1, {self.periods})")
        return f"named_struct('anchor', {anchor}, 'amount', {amounts_col}[{anchor}], 'growth', {mean})"

    def value(self, trend_col: str) -> str:
        """Return the series value for `fiscal_year`, extrapolated from `trend_col` past the anchor."""
        projected = f"{trend_col}.amount * pow(1 + {trend_col}.growth, fiscal_year - {trend_col}.anchor)"
        return f"IF(fiscal_year > {trend_col}.anchor, {finite_or_null(projected)}, {self.series})"

    def formulas(self, name: str) -> dict[str, str]:
        """Build the formulas that extrapolate a series with one row per year into column `name`."""
        amounts_col = f"_{name}_amounts"
        trend_col = f"_{name}_trend"
        map_entry = f"IF(({self.series}) IS NULL, NULL, struct(fiscal_year, double({self.series})))"
        first_year_trend = (
            f"IF(fiscal_year = first_year, {self.trend(amounts_col)}, NULL)"
        )
        return {
            amounts_col: f"map_from_entries(collect_list({map_entry}) OVER horizon)",
            trend_col: forward_fill(first_year_trend),
            name: self.value(trend_col),
        }

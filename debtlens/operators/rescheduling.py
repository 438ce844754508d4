"""External debt rescheduling and its cost to each creditor, in US dollars."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from debtlens.functions.finance import discount_factor, remaining_pv
from debtlens.functions.scalar import is_in
from debtlens.operators.formulas import derive_columns
from debtlens.operators.joins import broadcast_if_small
from debtlens.operators.ledgers import creditors, net_by_year
from debtlens.operators.panel import pack_horizon_series, explode_series


@dataclass(frozen=True)
class DebtTreatment:
    """Terms for deferring the debt service owed to the given creditor `classes`.

    `years` holds zero-based offsets from the first projection year. `forgiven_pct` percent of the
    deferred service is cancelled. The rest becomes a loan at `rate` percent, with principal repaid
    in equal instalments after `grace` years and in full by `maturity`.
    """

    classes: Sequence[str]
    years: range
    forgiven_pct: float
    rate: float
    grace: int
    maturity: int

    def __post_init__(self) -> None:
        if not 0 <= self.grace < self.maturity:
            raise ValueError(
                "The grace period must be at least 0 and shorter than the maturity"
            )
        if not 0 <= self.forgiven_pct <= 100:
            raise ValueError("The forgiven share must be between 0 and 100 percent")

    def payments(self) -> list[float]:
        """Return the payments per unit of deferred service for years 1 through `maturity`."""
        principal = 1 - self.forgiven_pct / 100
        repayment_years = self.maturity - self.grace
        balances = [
            principal * min((self.maturity - age) / repayment_years, 1)
            for age in range(self.maturity + 1)
        ]
        return [
            opening * (1 + self.rate / 100) - closing
            for opening, closing in zip(balances, balances[1:])
        ]


def reschedule(
    payments: DataFrame,
    settings: DataFrame,
    catalog: DataFrame,
    treatment: DebtTreatment,
) -> DataFrame:
    """Compute each creditor's debt service and present value before and after rescheduling.

    Results start at the last actual year. New loans are valued over their full term, so payments
    deferred past the horizon are not treated as forgiven.
    """
    treated_years = f"cast(array({', '.join(map(str, treatment.years))}) AS ARRAY<INT>)"
    is_treated = is_in("creditor_class", treatment.classes)
    deferrals = f"""filter(map_entries(amounts), due -> {is_treated}
        AND due.value > 0 AND array_contains({treated_years}, due.key - projection_year))"""
    yearly_service = explode_series(
        pack_horizon_series(
            net_by_year(payments, "creditor"), settings, series="creditor"
        )
        .join(broadcast_if_small(creditors(catalog)), "creditor")
        .selectExpr("*", f"{deferrals} AS deferrals")
    )

    def sum_over_deferrals(per_unit_expr: str) -> str:
        return f"aggregate(deferrals, 0D, (total, due) -> total + due.value * {per_unit_expr})"

    unit_payments = (
        f"array({', '.join(f'{payment!r}D' for payment in treatment.payments())})"
    )
    remaining_payments = f"slice({unit_payments}, greatest(fiscal_year - due.key, 0) + 1, {treatment.maturity})"
    unit_pv = f"""{discount_factor("greatest(due.key - fiscal_year, 0)")} * aggregate(
        reverse({remaining_payments}), 0D, (rest, payment) -> (rest + payment) * {discount_factor("1")})"""
    formulas = {
        "service": "nvl(amount, 0)",
        "deferred": sum_over_deferrals("IF(fiscal_year = due.key, 1, 0)"),
        "service_after": "service - deferred + "
        + sum_over_deferrals(
            f"nvl(get({unit_payments}, fiscal_year - due.key - 1), 0)"
        ),
        "pv": remaining_pv("service"),
        "pv_after": f"{remaining_pv('service - deferred')} + {sum_over_deferrals(unit_pv)}",
        "pv_relief": "pv - pv_after",
    }
    key_columns = ["entity_id", "creditor", "fiscal_year"]
    yearly_service = yearly_service.where("fiscal_year >= projection_year - 1")
    return derive_columns(
        yearly_service, formulas, within=["creditor"], select=[*key_columns, *formulas]
    )

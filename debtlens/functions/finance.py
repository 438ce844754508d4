"""SQL expressions for discounting, run-off, rollover and yields. Rates are in percent."""

from debtlens.functions.scalar import let

YIELD_TOLERANCE = 1e-11
MAX_YIELD_STEPS = 60


def discount_factor(years_ahead: str) -> str:
    """Return the present value of 1 due in `years_ahead` years, at the entity's discount rate."""
    return f"pow(1 + discount_rate / 100, -({years_ahead}))"


def remaining_pv(
    payments: str, time: str = "fiscal_year - projection_year", window: str = "from_end"
) -> str:
    """Return the present value of payments in all later years, treating nulls as 0.

    When evaluated between other window functions over wide rows, `window="later"` avoids two sorts.
    """
    factor = discount_factor(time)
    return f"(nvl(sum(({payments}) * {factor}) OVER {window}, 0) / {factor})"


def runoff_balance(opening: str, payments: str) -> str:
    """Return the stock in the last actual year minus cumulative payments since then.

    The result is null before that year. It is not floored, so overpayment gives a negative stock.
    """
    return f"""(
        max(IF(fiscal_year = projection_year - 1, {opening}, NULL)) OVER to_date
        - sum(IF(is_history, 0, nvl({payments}, 0))) OVER to_date)"""


def rollover_balance(additions: str, carry_factor: str) -> str:
    """Compute `balance * carry_factor + additions` each year, from 0 in the last actual year.

    A null operand makes that year and all later years null. The recurrence uses a fold because a
    closed form with cumulative products would divide by zero at a rate of -100 percent.
    """
    return f"""IF(fiscal_year < projection_year - 1, NULL, aggregate(
        collect_list(IF(is_history, NULL, struct({carry_factor} AS factor, {additions} AS added)))
            OVER to_date,
        0D, (balance, step) -> balance * step.factor + step.added))"""


def annual_yield(payments: str, price: str) -> str:
    """Solve for the rate that discounts an array of payments, due in 1, 2, ... years, to `price`.

    Payments must be non-negative, and both their sum and the price must be positive. The log of
    their present value is then convex and increasing in the log of the discount factor, with the
    duration as its slope, so Newton's method converges from any initial guess. The result is null
    if it does not converge within `MAX_YIELD_STEPS`, for example when the present value overflows.
    """
    newton_step = f"""aggregate(
        last_first,
        struct(0D AS worth, 0D AS weighted),
        (rest, due) -> struct(
            (rest.worth + due) * guess.factor AS worth,
            (rest.weighted + rest.worth + due) * guess.factor AS weighted),
        total -> struct(
            guess.factor * pow(try_divide({price}, total.worth),
                               try_divide(total.worth, total.weighted)) AS factor,
            abs(try_divide(total.worth, {price}) - 1) AS miss))"""
    solution = f"""aggregate(
        sequence(1, {MAX_YIELD_STEPS}),
        struct(1D AS factor, 1D AS miss),
        (guess, attempt) -> IF(guess.miss > {YIELD_TOLERANCE}, {newton_step}, guess),
        guess -> IF(guess.miss <= {YIELD_TOLERANCE},
            100 * (try_divide(1, guess.factor) - 1), NULL))"""
    return let("last_first", f"reverse({payments})", solution)

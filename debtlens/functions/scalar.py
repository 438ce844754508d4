"""Scalar SQL expressions. Null is the only missing value; NaN and infinity are never valid data."""

from collections.abc import Iterable


def literal(text: str) -> str:
    """Quote and escape `text` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def is_in(value: str, choices: Iterable[str]) -> str:
    """Check whether `value` exactly matches one of the strings in `choices`."""
    in_list = ", ".join(map(literal, choices))
    return f"{value} IN ({in_list})" if in_list else "false"


def is_finite(value: str) -> str:
    """Check whether `value` is finite, propagating nulls. Spark orders NaN above infinity."""
    return f"(abs({value}) < double('inf'))"


def finite_or_null(value: str) -> str:
    """Replace NaN and infinite values with null."""
    return f"IF({is_finite(value)}, {value}, NULL)"


def floor_at_zero(value: str) -> str:
    """Clamp negative values to 0. Unlike `greatest`, this propagates nulls."""
    return f"IF(({value}) < 0, 0D, {value})"


def cap_at(value: str, ceiling: str) -> str:
    """Cap `value` at `ceiling`. Unlike `least`, this returns null if either is null."""
    return f"CASE ({value}) <= ({ceiling}) WHEN true THEN {value} WHEN false THEN {ceiling} END"


def round_to_six_decimals(value: str) -> str:
    """Round to six decimals, ties to even. Much faster than `bround`, and never returns -0."""
    return f"(rint(({value}) * 1e6) / 1e6 + 0D)"


def percent(numerator: str, denominator: str) -> str:
    """Return the ratio as a percentage, or null if `denominator` is null or 0."""
    return f"try_divide(100 * ({numerator}), {denominator})"


def let(name: str, value: str, body: str) -> str:
    """Evaluate `value` once and bind it to `name` within `body`.

    A separate column would not guarantee a single evaluation: Spark inlines a column that is
    referenced only once, even into a lambda that runs many times.
    """
    return f"transform(array({value}), {name} -> {body})[0]"


def array_mean(values: str) -> str:
    """Return the mean of an array of non-null values, or null if the array is empty."""
    return f"""aggregate(
        {values},
        struct(0D AS total, 0 AS seen),
        (so_far, value) -> struct(so_far.total + value AS total, so_far.seen + 1 AS seen),
        so_far -> try_divide(so_far.total, so_far.seen))"""


def utc_date(timestamp: str) -> str:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / 86400)))"


def first_failed_check(checks: dict[str, str]) -> str:
    """Return the name of the first check that is false or null, or null if all checks pass."""
    cases = (
        f"WHEN ({check}) IS NOT TRUE THEN {literal(name)}"
        for name, check in checks.items()
    )
    return f"CASE {' '.join(cases)} END"

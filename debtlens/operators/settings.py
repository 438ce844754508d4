"""Per-entity settings: analysis horizon, external debt definition and discount rate."""

from pyspark.sql import DataFrame

from debtlens.functions.scalar import first_failed_check

# Horizons must fall within this range, which limits every series to 301 values.
EARLIEST_YEAR, LATEST_YEAR = 1900, 2200
PLAUSIBLE_YEAR = f"fiscal_year BETWEEN {EARLIEST_YEAR} AND {LATEST_YEAR}"
IN_HORIZON = "fiscal_year BETWEEN first_year AND last_year"
IN_PROJECTION = "fiscal_year BETWEEN projection_year AND last_year"

# Default values for null settings.
DEFAULTS = {
    "first_year": 2006,
    "projection_year": 2018,
    "last_year": 2070,
    "residency_based": True,
    "discount_rate": 5,
}
SETTINGS = tuple(DEFAULTS)

_CHECKS = {
    "year_range": f"first_year >= {EARLIEST_YEAR} AND last_year <= {LATEST_YEAR}",
    "year_order": "first_year < projection_year AND projection_year <= last_year",
    "discount_rate": "discount_rate BETWEEN 0 AND 100",
}


def get_valid_settings(params: DataFrame) -> DataFrame:
    """Return one row per entity whose settings pass validation, with defaults applied."""
    return _with_defaults(params).where(" AND ".join(_CHECKS.values()))


def unusable_settings(params: DataFrame) -> DataFrame:
    """Return the rows that fail validation, with the first failed check as `reason`."""
    validated = _with_defaults(params).selectExpr(
        "*", f"{first_failed_check(_CHECKS)} AS reason"
    )
    return validated.where("reason IS NOT NULL")


def attach_settings(df: DataFrame, settings: DataFrame) -> DataFrame:
    """Join settings to rows already aggregated by year, dropping unknown entities."""
    return df.join(settings.select("entity_id", *SETTINGS), "entity_id")


def _with_defaults(params: DataFrame) -> DataFrame:
    # Avoid `fillna`, which would also replace a NaN discount rate with the default.
    return params.selectExpr(
        *(
            f"nvl({c}, {DEFAULTS[c]}) AS {c}" if c in DEFAULTS else c
            for c in params.columns
        )
    )

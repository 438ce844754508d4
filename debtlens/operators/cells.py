"""Operators on the revision log. A cell is identified by entity, series and fiscal year."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from debtlens.functions.scalar import finite_or_null, utc_date
from debtlens.operators.joins import broadcast_if_small, paged_cross_join
from debtlens.operators.settings import IN_HORIZON, attach_settings

CELL_KEY = ("entity_id", "series_code", "fiscal_year")
HAS_CELL_KEY = "series_code IS NOT NULL AND fiscal_year IS NOT NULL"
IS_ANNUAL_SERIES = "feed = 'series_cells'"


def get_latest_cells(revisions: DataFrame) -> DataFrame:
    """Return the latest revision of each cell. A null or non-finite amount retracts the value.

    Uses an aggregation instead of a ranking window so that it also works on streams. Partial
    aggregation reduces a heavily resent cell to one row per task before the shuffle.
    """
    return (
        revisions.where(HAS_CELL_KEY)
        .groupBy(*CELL_KEY)
        .agg(F.expr("max(struct(reported_at, revision_id, amount)) AS latest"))
        .selectExpr(
            *CELL_KEY,
            f"{finite_or_null('latest.amount')} AS amount",
            "latest.revision_id",
            "latest.reported_at",
        )
    )


def filter_by_catalog(df: DataFrame, catalog: DataFrame, condition: str) -> DataFrame:
    """Keep rows whose series has a catalog entry matching `condition`."""
    return df.join(
        broadcast_if_small(catalog.where(condition)), "series_code", "left_semi"
    )


def observations(cells: DataFrame, settings: DataFrame) -> DataFrame:
    """Return the non-null current cells within each entity's horizon, joined to its settings."""
    non_null_cells = cells.where("amount IS NOT NULL").select(*CELL_KEY, "amount")
    return attach_settings(non_null_cells, settings).where(IN_HORIZON)


def collect_submitted_series(revisions: DataFrame, catalog: DataFrame) -> DataFrame:
    """Collect the required series each entity submitted, even empty ones, into the `sent` array."""
    return (
        filter_by_catalog(revisions, catalog, IS_ANNUAL_SERIES)
        .select("entity_id", "series_code")
        .distinct()
        .groupBy("entity_id")
        .agg(F.expr("collect_list(series_code) AS sent"))
    )


def missing_inputs(entities: DataFrame, catalog: DataFrame) -> DataFrame:
    """Find the required series missing from each entity's `sent` array."""
    required = catalog.where(IS_ANNUAL_SERIES).select("series_code", "topic")
    count_expr = "count(*) OVER (PARTITION BY entity_id) AS missing_count"
    return (
        paged_cross_join(entities.select("entity_id", "sent"), required, "entity_id")
        .where("array_contains(sent, series_code) IS NOT TRUE")
        .selectExpr("entity_id", "series_code", "topic", count_expr)
    )


def label_series(cells: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add catalog metadata for each series: caption, units, scale and first source workbook row."""
    return cells.join(broadcast_if_small(catalog), "series_code", "left").selectExpr(
        *CELL_KEY,
        "amount",
        "feed IS NOT NULL AS is_declared",
        "caption",
        "units",
        "unit_scale",
        "nvl(array_size(lineage), 0) AS source_count",
        "get(lineage, 0).sheet_name AS source_sheet",
        "get(lineage, 0).row_no AS source_row",
    )


def estimate_revision_coverage(revisions: DataFrame, precision: int = 13) -> DataFrame:
    """Estimate distinct entity and cell counts per series, by UTC report year and overall ('all').

    The HyperLogLog sketches have 2 ** `precision` registers, giving about 1% error by default.
    Yearly sketches are merged to produce 'all', so the log is scanned only once.
    """
    sketches = (
        revisions.where(HAS_CELL_KEY)
        .groupBy(
            "series_code",
            F.expr(f"string(year({utc_date('reported_at')})) AS report_year"),
        )
        .agg(
            F.expr(f"hll_sketch_agg(entity_id, {precision}) AS entities"),
            F.expr(
                f"hll_sketch_agg(xxhash64(entity_id, fiscal_year), {precision}) AS cells"
            ),
        )
    )
    return (
        sketches.selectExpr("*", "explode(array(report_year, 'all')) AS report_period")
        .groupBy("series_code", "report_period")
        .agg(
            F.expr("hll_sketch_estimate(hll_union_agg(entities)) AS entity_estimate"),
            F.expr("hll_sketch_estimate(hll_union_agg(cells)) AS cell_estimate"),
        )
    )

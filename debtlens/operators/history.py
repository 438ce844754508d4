"""Version history (SCD Type 2) for each cell: ordered revisions with their validity intervals.

Assigning version numbers requires a sort, and automated resends can skew much of the log onto one
cell. These hot cells are range-partitioned into slices, sorted independently and then recombined.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from debtlens.functions.scalar import finite_or_null
from debtlens.operators.cells import CELL_KEY, HAS_CELL_KEY
from debtlens.operators.joins import balanced_join
from debtlens.session import materialize

HOT_CELL_MIN_ROWS = 20_000

_SAMPLES_PER_HOT_CELL = 10
_CELL_KEY_SQL = ", ".join(CELL_KEY)


def cell_history(
    revisions: DataFrame, hot_cell_rows: int = HOT_CELL_MIN_ROWS
) -> DataFrame:
    """Deduplicate revisions and add the version number, amount change and validity interval."""
    cleaned = revisions.where(HAS_CELL_KEY).withColumn(
        "amount", F.expr(finite_or_null("amount"))
    )
    hot_cells = _find_hot_cells(cleaned, hot_cell_rows)
    if hot_cells.isEmpty():
        versions = _assign_versions_by_cell(cleaned)
    else:
        regular_versions = _assign_versions_by_cell(
            balanced_join(cleaned, hot_cells, CELL_KEY, "revision_id", "left_anti")
        )
        hot_versions = _assign_versions_by_slice(
            balanced_join(cleaned, hot_cells, CELL_KEY, "revision_id", "left_semi")
        )
        versions = regular_versions.unionByName(hot_versions)
    return versions.selectExpr(
        "revision_id",
        *CELL_KEY,
        "version_no",
        "amount",
        "amount - amount_before AS amount_change",
        "reported_at AS valid_from",
        "valid_to",
        "remark",
    )


def _find_hot_cells(revisions: DataFrame, min_rows: int) -> DataFrame:
    """Return the keys of cells with an estimated row count of at least `min_rows`.

    Sampling avoids shuffling the full log. The estimate only selects between two exact versioning
    strategies, and the result is materialized so that retried tasks see the same hot cells.
    """
    fraction = min(_SAMPLES_PER_HOT_CELL / min_rows, 1.0)
    counts = (
        revisions.select(*CELL_KEY).sample(fraction, seed=0).groupBy(*CELL_KEY).count()
    )
    return materialize(
        counts.where(f"count >= {fraction * min_rows}").drop("count"), "hot-cells"
    )


def _add_version_columns(revisions: DataFrame, partition_by: str) -> DataFrame:
    window = f"OVER (PARTITION BY {partition_by} ORDER BY reported_at, revision_id)"
    return revisions.selectExpr(
        "*",
        f"bigint(row_number() {window}) AS version_no",
        f"lag(amount) {window} AS amount_before",
        f"lead(reported_at) {window} AS valid_to",
    )


def _assign_versions_by_cell(revisions: DataFrame) -> DataFrame:
    return _add_version_columns(
        revisions.repartition(*CELL_KEY).distinct(), _CELL_KEY_SQL
    )


def _assign_versions_by_slice(revisions: DataFrame) -> DataFrame:
    partitioned = revisions.distinct().repartitionByRange(
        *CELL_KEY, "reported_at", "revision_id"
    )
    sliced = materialize(
        partitioned.withColumn("slice", F.spark_partition_id()), "hot-revisions"
    )
    window = f"OVER (PARTITION BY {_CELL_KEY_SQL} ORDER BY slice)"
    boundaries = (
        sliced.groupBy(*CELL_KEY, "slice")
        .agg(
            F.expr("count(*) AS versions"),
            F.expr("min(reported_at) AS opens_at"),
            F.expr(
                "max(struct(reported_at, revision_id, amount)).amount AS closes_with"
            ),
        )
        .selectExpr(
            *CELL_KEY,
            "slice",
            f"sum(versions) {window} - versions AS versions_before",
            f"lag(closes_with) {window} AS opens_with",
            f"lead(opens_at) {window} AS closes_at",
        )
    )
    boundaries = materialize(boundaries, "slice-links")
    # Range-partition again: hashing would assign several slices to one task and leave others idle.
    versioned = _add_version_columns(
        sliced.repartitionByRange("slice"), f"{_CELL_KEY_SQL}, slice"
    )
    return balanced_join(
        versioned, boundaries, [*CELL_KEY, "slice"], "revision_id"
    ).selectExpr(
        *revisions.columns,
        "versions_before + version_no AS version_no",
        "IF(version_no = 1, opens_with, amount_before) AS amount_before",
        "nvl(valid_to, closes_at) AS valid_to",
    )

"""What-if analysis: evaluate multiple variants per entity in a single query plan."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

# Each variant maps column names to the SQL expressions that override them.
Variants = Sequence[Mapping[str, str]]


def spread_variants(table: DataFrame, variants: Variants) -> DataFrame:
    """Replicate each row per variant and apply its overrides. No-op if `variants` is empty."""
    return (
        apply_variants(expand_variants(table, variants), variants)
        if variants
        else table
    )


def expand_variants(table: DataFrame, variants: Variants) -> DataFrame:
    """Replicate each row per variant, adding a zero-based `variant` index column."""
    return table.selectExpr(
        "*", f"explode(sequence(0, {len(variants) - 1})) AS variant"
    )


def apply_variants(table: DataFrame, variants: Variants) -> DataFrame:
    """Apply the overrides for each row's `variant`, skipping columns that are not in `table`."""
    if not variants:
        return table
    select_exprs = []
    for column in table.columns:
        when_clauses = [
            f"WHEN {n} THEN {v[column]}" for n, v in enumerate(variants) if column in v
        ]
        case_expr = (
            f"CASE variant {' '.join(when_clauses)} ELSE `{column}` END AS `{column}`"
        )
        select_exprs.append(case_expr if when_clauses else f"`{column}`")
    return table.selectExpr(*select_exprs)


def restrict_variants_to_columns(
    variants: Variants, columns: Sequence[str]
) -> Variants:
    """Return the variants with only their overrides for `columns`."""
    return [
        {name: variant[name] for name in columns if name in variant}
        for variant in variants
    ]

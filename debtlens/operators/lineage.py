"""Lineage of copied analyses, traced back to the root analysis."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from debtlens.operators.joins import balanced_join
from debtlens.session import materialize


def analysis_lineage(params: DataFrame) -> DataFrame:
    """Resolve each analysis's `root_id`, its `depth` below that root and the root's `family_size`.

    An analysis is a root if it has no known parent or is its own parent. All three columns are null
    if its parent chain leads into a cycle. Each iteration replaces a row's ancestor with that
    ancestor's ancestor (pointer jumping), so a chain of n copies takes about log2(n) iterations.
    All joins handle skew from frequently copied ancestors.
    """
    parents = params.selectExpr("entity_id AS parent_id", "true AS parent_exists")
    is_copy = "parent_exists AND parent_id != entity_id"
    pointers, unresolved_count = _checkpoint_pointers(
        balanced_join(params, parents, ["parent_id"], "entity_id", "left").selectExpr(
            "entity_id",
            f"IF({is_copy}, parent_id, entity_id) AS ancestor",
            f"IF({is_copy}, 1L, 0L) AS depth",
            f"({is_copy}) IS NOT TRUE AS at_root",
        )
    )
    while unresolved_count:
        previous_count = unresolved_count
        pointers, unresolved_count = _checkpoint_pointers(_jump_pointers(pointers))
        if (
            unresolved_count == previous_count
        ):  # No progress: all remaining chains lead to cycles.
            break
    family_sizes = (
        pointers.where("at_root")
        .groupBy("ancestor")
        .agg(F.expr("count(*) AS family_size"))
    )
    family_sizes = materialize(family_sizes, "families")
    return balanced_join(
        pointers, family_sizes, ["ancestor"], "entity_id", "left"
    ).selectExpr(
        "entity_id",
        "IF(at_root, ancestor, NULL) AS root_id",
        "IF(at_root, int(depth), NULL) AS depth",
        "family_size",
    )


def _jump_pointers(pointers: DataFrame) -> DataFrame:
    ancestors = pointers.selectExpr("entity_id AS ancestor", "struct(*) AS next")
    unresolved = pointers.where("NOT at_root")
    updated = balanced_join(
        unresolved, ancestors, ["ancestor"], "entity_id"
    ).selectExpr(
        "entity_id", "next.ancestor", "depth + next.depth AS depth", "next.at_root"
    )
    return updated.unionByName(pointers.where("at_root"))


def _checkpoint_pointers(pointers: DataFrame) -> tuple[DataFrame, int]:
    """Materialize the pointers and return them with the number that have not reached a root."""
    observation = Observation()
    observed = pointers.observe(
        observation, F.expr("count_if(NOT at_root) AS unsettled")
    )
    return materialize(observed, "lineage"), observation.get["unsettled"]

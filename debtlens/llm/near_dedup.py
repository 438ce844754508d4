"""Group near-duplicate documents by the weighted Jaccard similarity of their word shingles.

1. Texts with the same multiset of shingles become one node, identified by a 64-bit fingerprint.
2. BagMinHash signatures are banded to assign nodes to locality-sensitive hashing (LSH) buckets.
3. Each bucket member is verified against the bucket's most central node, its pivot. This resolves
   a cluster of near duplicates in a few comparisons per node, regardless of cluster size.
4. If a bucket still spans several components, members may match each other but not the pivot. An
   exact prefix filter finds those pairs, so buckets are never capped or expanded into all pairs.
5. Duplicate classes are the connected components of the verified edges.

Every edge is verified on the full texts. With the default bands, the probability that a pair
shares no bucket is 6 in 100,000 at a similarity of 0.8, and 3 in 10 million at 0.85.

Case and whitespace are ignored. A text shorter than a shingle only matches texts with the same
words; null and empty texts form one class. Ids may be null or duplicated: each class keeps its
lowest id, nulls last, and ties are broken by a hash of the text.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from debtlens.llm.arrays import parent_indices
from debtlens.llm.bag_minhash import Bags, compute_band_keys, compute_signatures
from debtlens.llm.batches import Columns, batch_to_columns, map_slices
from debtlens.llm.components import connected_components
from debtlens.llm.corpus import (
    ROW_KEY,
    join_on_row_key,
    row_key_columns,
    materialise,
    select_texts,
    deduplicate_rows,
)
from debtlens.operators.joins import skew_join

_SIGNATURES_SCHEMA = (
    "doc_id BIGINT, id_key BIGINT, row_hash BIGINT, node BIGINT, buckets ARRAY<BIGINT>"
)


@dataclass(frozen=True)
class NearDedupConfig:
    """Shingle size, similarity threshold and LSH banding for near-duplicate detection."""

    shingle_words: int = 5
    min_similarity: float = 0.8
    bands: int = 32
    band_slots: int = 6

    def __post_init__(self) -> None:
        if not 0 < self.min_similarity <= 1:
            raise ValueError("min_similarity must be above 0 and at most 1")


def find_duplicate_classes(
    docs: DataFrame, search: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Return each row's `doc_id`, `class_id` (lowest member id), `class_size` and `is_duplicate`."""
    return _assign_duplicate_classes(docs, search).select(
        "doc_id", "class_id", "class_size", "is_duplicate"
    )


def drop_near_duplicates(
    docs: DataFrame, search: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Deduplicate `docs`, keeping exactly one row per duplicate class."""
    duplicates = (
        _assign_duplicate_classes(docs, search)
        .where("is_duplicate")
        .select(*ROW_KEY)
        .distinct()
    )
    duplicates = materialise(duplicates, "duplicates")
    return join_on_row_key(deduplicate_rows(docs), duplicates, "anti").select("row.*")


def _assign_duplicate_classes(docs: DataFrame, search: NearDedupConfig) -> DataFrame:
    signatures = map_slices(
        select_texts(docs, *row_key_columns()),
        partial(_compute_lsh_buckets, search),
        _SIGNATURES_SCHEMA,
    )
    signatures = materialise(signatures, "signatures")
    roots = _find_component_roots(docs, signatures, search)

    sort_key = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "row_hash")
    nodes = signatures.groupBy("node").agg(
        F.min(sort_key).alias("first"), F.count("*").alias("rows")
    )
    nodes = nodes.join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    nodes = materialise(nodes, "nodes")
    classes = nodes.groupBy("root").agg(
        F.min("first").alias("first"), F.sum("rows").alias("rows")
    )
    node_classes = skew_join(
        nodes.select("node", "root"), classes.where("rows > 1"), "root"
    )
    return skew_join(
        signatures.drop("buckets"), node_classes, "node", "left"
    ).selectExpr(
        "doc_id",
        *ROW_KEY,
        "nvl(first.doc_id, doc_id) AS class_id",
        "nvl(rows, 1) AS class_size",
        "nvl(first.row_hash != row_hash, false) AS is_duplicate",
    )


def _find_component_roots(
    docs: DataFrame, signatures: DataFrame, search: NearDedupConfig
) -> DataFrame:
    """Connect similar nodes that share a bucket and return each `node` and its component `root`."""
    members = _get_bucket_members(signatures)
    node_texts = _get_node_texts(docs, signatures, members.select("node").distinct())
    non_pivots = members.where("node != other")
    pivot_edges = _verify(
        non_pivots.select("node", "other").distinct(), node_texts, search
    )
    components = connected_components(pivot_edges)

    # Nodes in the same component (`star`) are already connected, so only check pairs across them.
    non_pivots = non_pivots.join(components, "node", "left").selectExpr(
        "bucket", "node", "nvl(root, node) AS star"
    )
    non_pivots = materialise(non_pivots, "stars")
    bucket_flags = non_pivots.groupBy("bucket").agg(
        F.expr("min(star) != max(star) AS is_divided")
    )
    unresolved = skew_join(
        non_pivots, bucket_flags.where("is_divided"), "bucket"
    ).select("node", "star")
    unresolved = node_texts.join(unresolved.distinct(), "node")
    cross_edges = _verify(_prefix_filter_pairs(unresolved, search), node_texts, search)
    return (
        components
        if cross_edges.isEmpty()
        else connected_components(cross_edges.union(components))
    )


def _get_bucket_members(signatures: DataFrame) -> DataFrame:
    """Return `bucket`, `node` and the pivot (`other`) for buckets with at least two nodes.

    A node's centrality is the total size of its buckets. It is highest for the original text that
    a cluster of near duplicates derives from.
    """
    nodes = signatures.select("node", "buckets").dropDuplicates(["node"])
    node_buckets = materialise(
        nodes.select("node", F.explode("buckets").alias("bucket")), "bands"
    )
    bucket_sizes = node_buckets.groupBy("bucket").count().where("count > 1")
    centrality = F.sum("count").over(Window.partitionBy("node")).alias("centrality")
    members = skew_join(node_buckets, bucket_sizes, "bucket").select(
        "bucket", "node", centrality
    )
    members = materialise(members, "members")
    pivots = members.groupBy("bucket").agg(
        F.expr("max(struct(centrality, node)).node AS other")
    )
    return materialise(
        skew_join(members.drop("centrality"), pivots, "bucket"), "pivots"
    )


def _get_node_texts(
    docs: DataFrame, signatures: DataFrame, nodes: DataFrame
) -> DataFrame:
    """Return one representative `text` for each `node`."""
    representatives = signatures.groupBy("node").agg(
        F.min(F.struct(*ROW_KEY)).alias("key")
    )
    representatives = materialise(
        representatives.join(nodes, "node").select("node", "key.*"), "examples"
    )
    return materialise(
        join_on_row_key(select_texts(docs), representatives, "inner").select(
            "node", "row.text"
        ),
        "texts",
    )


def _verify(
    pairs: DataFrame, node_texts: DataFrame, search: NearDedupConfig
) -> DataFrame:
    """Return the `pairs` (node, other) whose weighted Jaccard similarity meets the threshold."""

    def filter_similar_pairs(batch: pa.RecordBatch) -> Columns:
        left, right = (
            Bags.of_texts(batch[name], search.shingle_words)
            for name in ("text", "twin")
        )
        return batch_to_columns(
            batch.filter(left.similarity(right) >= search.min_similarity)
        )

    pairs = materialise(pairs, "pairs")
    if pairs.isEmpty():
        return pairs
    with_left_text = materialise(skew_join(pairs, node_texts, "node"), "pair-texts")
    with_both_texts = skew_join(
        with_left_text, node_texts.toDF("other", "twin"), "other"
    )
    return materialise(
        map_slices(with_both_texts, filter_similar_pairs, pairs.schema.toDDL()), "links"
    )


def _prefix_filter_pairs(nodes: DataFrame, search: NearDedupConfig) -> DataFrame:
    """Return all cross-component pairs of `nodes` (node, star, text) that could meet the threshold.

    Shingles are ordered by ascending frequency. The overlap of two nodes is at most either node's
    `suffix_length` from their first common shingle, which bounds the size of a matching node
    (`room`) at each shingle. Only a node's rarest shingles give a bound large enough to allow a
    match (Xiao et al., 2008).
    """
    schema = "node BIGINT, star BIGINT, size BIGINT, unit BIGINT"
    shingles = materialise(
        map_slices(nodes, partial(_explode_shingle_units, search), schema), "units"
    )
    shingle_stats = shingles.groupBy("unit").agg(
        F.count("*").alias("holders"), F.expr("min(star) != max(star) AS is_shared")
    )
    frequency_window = Window.partitionBy("node").orderBy(F.desc("holders"), "unit")
    suffix_length = F.row_number().over(frequency_window)
    prefixes = (
        skew_join(shingles, shingle_stats.where("is_shared"), "unit")
        .withColumn(
            "room",
            suffix_length * (1 + 1 / search.min_similarity) - F.col("size") + 1e-6,
        )
        .where(F.col("room") >= F.col("size") * search.min_similarity)
    )
    prefixes = materialise(
        prefixes.select("unit", "node", "star", "size", "room"), "prefixes"
    )

    # Exclude each shingle's most frequent component from the probe side so it never self-joins.
    component_stats = prefixes.groupBy("unit", "star").agg(
        F.count("*").alias("holders"), F.min("size").alias("size")
    )
    top_components = component_stats.groupBy("unit").agg(
        F.expr("max(struct(holders, star)).star AS lead"),
        F.min("size").alias("smallest"),
    )
    probes = skew_join(prefixes, top_components, "unit").where(
        "star != lead AND room >= smallest"
    )
    probes = probes.select(
        "unit", F.struct("node", "star", "size", "room").alias("seeker")
    )
    return (
        skew_join(prefixes, probes, "unit")
        .where("star != seeker.star AND size <= seeker.room AND seeker.size <= room")
        .selectExpr(
            "least(node, seeker.node) AS node", "greatest(node, seeker.node) AS other"
        )
        .distinct()
    )


def _compute_lsh_buckets(search: NearDedupConfig, batch: pa.RecordBatch) -> Columns:
    bags = Bags.of_texts(batch["text"], search.shingle_words)
    band_keys = compute_band_keys(
        compute_signatures(bags, search.bands * search.band_slots), search.bands
    )
    offsets = np.arange(batch.num_rows + 1) * search.bands
    return batch_to_columns(batch) | {
        "node": bags.fingerprints().view(np.int64),
        "buckets": pa.ListArray.from_arrays(offsets, band_keys.view(np.int64).ravel()),
    }


def _explode_shingle_units(search: NearDedupConfig, batch: pa.RecordBatch) -> Columns:
    bags = Bags.of_texts(batch["text"], search.shingle_words)
    row_indices = parent_indices(bags.sizes)
    return batch_to_columns(batch.select(["node", "star"]).take(row_indices)) | {
        "size": bags.sizes[row_indices],
        "unit": bags.units().view(np.int64),
    }

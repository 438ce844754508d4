"""Cluster entities into peer groups by creditor mix."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from debtlens.operators.joins import broadcast_if_small
from debtlens.operators.old_debt import CLASS_SHARES
from debtlens.session import materialize
from debtlens.sources.results import ResultTable


def cluster_creditor_mix(
    mix_df: DataFrame, output: str, clusters: int = 4, seed: int = 1
) -> DataFrame:
    """Cluster the rows of `creditor_mix` by k-means, and publish `<output>/cluster_means`.

    Each entity gets its `cluster_no` and its `distance` to the mean of that cluster.
    """
    clustered_df = _assign_clusters(materialize(mix_df, "creditor-mix"), clusters, seed)
    centroids_df = clustered_df.groupBy("cluster_no").agg(
        F.expr("count(*) AS entity_count"),
        *(F.expr(f"avg({share}) AS mean_{share}") for share in CLASS_SHARES),
    )
    centroids_df = ResultTable(mix_df.sparkSession, f"{output}/cluster_means").publish(
        centroids_df
    )
    squared_distance = " + ".join(
        f"pow({share} - mean_{share}, 2)" for share in CLASS_SHARES
    )
    return clustered_df.join(broadcast_if_small(centroids_df), "cluster_no").selectExpr(
        *mix_df.columns, "cluster_no", f"sqrt({squared_distance}) AS distance"
    )


def _assign_clusters(mix_df: DataFrame, clusters: int, seed: int) -> DataFrame:
    if (
        len(mix_df.select(*CLASS_SHARES).distinct().take(2)) < 2
    ):  # Too few points for k-means.
        return mix_df.withColumn("cluster_no", F.lit(0))
    features_df = mix_df.withColumn("features", array_to_vector(F.array(*CLASS_SHARES)))
    kmeans = KMeans(
        k=clusters, seed=seed, maxIter=100, tol=1e-5, predictionCol="cluster_no"
    )
    return kmeans.fit(features_df).transform(features_df).drop("features")

"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count
never increases, and the number of iterations is logarithmic in the length of the longest path.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starhouse.operators.joins import skew_join
from starhouse.sources.parquet import read_parquet, write_parquet
from starhouse.sources.scratch import materialize, temporary_folder


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to ``root``, the smallest node in its component.

    Roots themselves are omitted. Every node is first contracted into its smallest neighbour. This
    resolves all pairs and stars, however large, and leaves only longer paths for the iterations.
    """
    normalised_edges = materialize(_normalise_edges(edges), "links")
    contracted_edges = _replace_with_min_neighbour(
        _replace_with_min_neighbour(normalised_edges, "high", normalised_edges),
        "low",
        normalised_edges,
        keys_like=normalised_edges,
    )
    star_edges = _contract_to_stars(_normalise_edges(contracted_edges))
    expanded_edges = _replace_with_min_neighbour(
        _get_min_neighbours(normalised_edges), "least", star_edges
    ).select("high", "least")
    return star_edges.union(expanded_edges).distinct().toDF("node", "root")


def _normalise_edges(edges: DataFrame) -> DataFrame:
    endpoints = F.greatest(*edges.columns).alias("high"), F.least(*edges.columns).alias(
        "low"
    )
    return edges.select(*endpoints).where("high <> low").distinct()


def _contract_to_stars(edges: DataFrame) -> DataFrame:
    """Repeat both steps until convergence, when each component is a star centred on its root.

    Every iteration is checkpointed to shared storage, so the query plan stays short and losing an
    executor means recomputing only part of one iteration.
    """
    spark = edges.sparkSession
    with temporary_folder(spark, "components") as checkpoint_dir:
        num_changed = write_parquet(edges, f"{checkpoint_dir}/0")["rows"]
        for iteration in count():
            edges = read_parquet(spark, [f"{checkpoint_dir}/{iteration}"], edges.schema)
            if not num_changed:
                return materialize(edges, "stars")
            output_path = f"{checkpoint_dir}/{iteration + 1}"
            num_changed = write_parquet(
                _run_star_iteration(edges), output_path, moved=F.count_if("moved")
            )["moved"]


def _run_star_iteration(edges: DataFrame) -> DataFrame:
    large_star = _replace_with_min_neighbour(
        edges.withColumn("was", F.col("low")), "low", edges
    )
    small_star = skew_join(
        large_star, _get_min_neighbours(large_star), "high", keys_like=edges
    )
    return (
        small_star.selectExpr(
            "if(low = least, high, low) AS high",
            "least AS low",
            "was <> least AS moved",
        )
        .groupBy("high", "low")
        .agg(F.bool_or("moved").alias("moved"))
    )


def _replace_with_min_neighbour(
    df: DataFrame, node_col: str, edges: DataFrame, keys_like: DataFrame | None = None
) -> DataFrame:
    """Replace each node in ``node_col`` with its minimum neighbour in ``edges``, if smaller."""
    neighbours_df = _get_min_neighbours(edges).toDF(node_col, "neighbour")
    joined_df = skew_join(df, neighbours_df, node_col, keys_like=keys_like)
    return joined_df.withColumn(node_col, F.coalesce("neighbour", node_col)).drop(
        "neighbour"
    )


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))

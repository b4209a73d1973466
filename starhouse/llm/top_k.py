"""Exact top-k search by inner product, with cover trees over both the queries and the data.

Both sides are hash-partitioned by id into fixed-size blocks, and each block is indexed once. Every
(query tree, data tree) pair is then searched in a task, and Spark keeps each query's overall top k.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starhouse.llm import ragged
from starhouse.llm.cover_tree import CoverTree, DualTreeSearch, build_tree
from starhouse.operators.numbering import top_per_group

BLOCK_ROWS = 8192

_TREE_SCHEMA = ", ".join(
    f"`{name}` ARRAY<{'DOUBLE' if name == 'radius' else 'BIGINT'}>"
    for name in CoverTree._fields
)


def quantize(vector: Column | str, scale: int) -> Column:
    """Map each component to ``floor(scale * x)``. Return null if any is null, infinite or NaN."""
    values = F.transform(vector, lambda x: x.cast("double"))
    all_finite = F.forall(
        values, lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
    )
    return F.when(all_finite, F.transform(values, lambda x: F.floor(x * scale)))


def top_inner_products(
    queries_df: DataFrame, data_df: DataFrame, k: int, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return each query's top ``k`` matches as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need a ``vec_id`` and an integer ``vector``; other columns are ignored. A query
    never matches its own id. Ties go to the smaller id, and with fewer than ``k`` candidates all
    are returned. Rows with a null id, vector or component are dropped. Shorter vectors are
    zero-padded, and scores saturate at the 64-bit limits. Duplicate data rows are separate
    candidates. Queries are deduplicated by id, keeping the smallest vector.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    unique_queries_df = (
        _filter_valid_vectors(queries_df)
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
    )
    num_query_blocks, num_data_blocks = (
        max(1, math.ceil(df.count() / block_rows)) for df in (queries_df, data_df)
    )
    join_keys = ["query_block", "data_block"]
    num_partitions = int(data_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def build_trees(
        rows: DataFrame, side: str, num_blocks: int, other_side: str, num_replicas: int
    ) -> DataFrame:
        blocked_df = rows.withColumn("block", F.pmod(F.xxhash64("vec_id"), num_blocks))
        indexed_df = blocked_df.groupBy("block").applyInArrow(
            _index_block, f"block BIGINT, {_TREE_SCHEMA}"
        )
        return indexed_df.select(
            F.col("block").alias(f"{side}_block"),
            F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1).cast("long"))).alias(
                f"{other_side}_block"
            ),
            F.struct(*CoverTree._fields).alias(side),
        ).repartition(num_partitions, *join_keys)

    def search_tree_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for query_tree, data_tree in zip(batch["query"], batch["data"]):
                matches = DualTreeSearch(
                    _row_to_tree(query_tree), _row_to_tree(data_tree), k
                ).run()
                yield pa.record_batch(list(matches), ["query_id", "vec_id", "score"])

    # Never broadcast the trees: each is one huge row, which Spark's size estimate does not reflect.
    query_trees_df = build_trees(
        unique_queries_df, "query", num_query_blocks, "data", num_data_blocks
    ).hint("merge")
    data_trees_df = build_trees(
        _filter_valid_vectors(data_df),
        "data",
        num_data_blocks,
        "query",
        num_query_blocks,
    )
    pairs_df = query_trees_df.join(data_trees_df, join_keys).select("query", "data")
    candidates_df = pairs_df.mapInArrow(
        search_tree_pairs, "query_id BIGINT, vec_id BIGINT, score BIGINT"
    )
    top_k_df = top_per_group(
        candidates_df, "rank", ["query_id"], [F.desc("score"), "vec_id"], k
    )
    return top_k_df.select("query_id", "rank", "vec_id", "score")


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    typed_df = rows.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    )
    return typed_df.where(F.col("vec_id").isNotNull() & F.forall("vector", F.isnotnull))


def _index_block(key: tuple, rows: pa.Table) -> pa.Table:
    values, offsets = ragged.list_values(rows["vector"].combine_chunks())
    points = np.zeros((len(rows), np.diff(offsets).max()), np.int64)
    points[ragged.segment_ids(offsets), ragged.concat_ranges(0, np.diff(offsets))] = (
        values.to_numpy()
    )
    tree = build_tree(rows["vec_id"].to_numpy(), points)
    columns = {name: [array.ravel()] for name, array in tree._asdict().items()}
    return pa.table({"block": [key[0].as_py()], **columns})


def _row_to_tree(row: pa.StructScalar) -> CoverTree:
    tree = CoverTree(*(row[name].values.to_numpy() for name in CoverTree._fields))
    return tree._replace(points=tree.points.reshape(len(tree.ids), -1))

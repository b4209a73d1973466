"""Exact Jaccard similarity self-join on word shingles, using count-vector R-trees.

A corpus does not fit in one tree, so documents are first assigned to *cells* (blocking keys) such
that any two similar documents share a cell. Each cell is partitioned into *tiles* of bounded size.
For each pair of tiles, one task indexes the count vectors of one in an R-tree, probes it with the
other, and verifies the candidate pairs. Instead of every matching pair (*link*), the task emits
only a spanning star per component and the link counts.
"""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starhouse.llm.cells import LINKED_SETS_SCHEMA, CELL_ASSIGNMENT_SCHEMA, CellSearch
from starhouse.llm.shards import SHARD_BYTES, ShardedCorpus
from starhouse.operators.components import connected_components
from starhouse.operators.frames import union_all, unique_column_name
from starhouse.operators.joins import skew_join
from starhouse.sources.scratch import materialize


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose ``width``-word shingle sets have a similarity of at least ``percent``.

    Words are split on ASCII whitespace, and A-Z is lowercased. A text with fewer than ``width``
    words is one shingle. Rows with a null id, null text or no words never match. Rows that share an
    id share a component. Texts are never truncated. The remaining fields tune the count-vector
    dimensions and task sizes, and never change the result.
    """

    width: int = 5
    percent: int = 80
    groups: int = 256
    tile_sets: int = 1000
    tile_shingles: int = 500_000
    shard_bytes: int = SHARD_BYTES

    def __post_init__(self):
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError("width must be at least 1, and percent from 1 to 100")

    def components(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each input row.

        ``component_id`` is the smallest id in the connected component, or null for a null id.
        ``n_links`` counts the other rows that a row matches, including duplicates. Other input
        columns are ignored.

        Identical sets are compared once. Counting links among *distinct* near-duplicates requires
        comparing all of them, tile by tile; :meth:`keep_first` needs no counts and avoids that.
        """
        assigned = self._place(docs)
        members = self._members(assigned)
        links = materialize(
            self._compare(members.withColumn("leading", F.col("tiles"))), "links"
        )
        linked = _linked_sets(assigned, links)
        roots = connected_components(_build_edges(links, assigned, linked)).toDF(
            "doc_id", "root"
        )
        rows = assigned.select("doc_id", "n_shingles", "digest")
        with_counts = skew_join(
            rows.where("digest IS NOT NULL"), linked.drop("root"), "digest"
        )
        rows = with_counts.unionByName(
            rows.where("digest IS NULL"), allowMissingColumns=True
        )
        return skew_join(rows, roots, "doc_id", keys_like=assigned).select(
            "doc_id",
            "n_shingles",
            F.coalesce("root", "doc_id").alias("component_id"),
            F.zeroifnull("n_links").alias("n_links"),
        )

    def keep_first(self, docs: DataFrame) -> DataFrame:
        """Deduplicate ``docs``, keeping the smallest id in each component and all columns.

        Rows with the same id and text are reduced to one. In a multi-tile cell, all tiles are first
        compared with the first tile. Sets that thereby join the cell's largest component need not
        be compared with each other, so the cost of a huge near-duplicate cluster is its size times
        the number of outliers.
        """
        assigned = self._place(docs)
        members = self._members(assigned)
        links = self._compare(members.withColumn("leading", F.lit(1)))
        roots = connected_components(
            _build_edges(links, assigned, _linked_sets(assigned))
        )
        roots = materialize(roots.toDF("doc_id", "root"), "roots")
        large_cell_members = materialize(members.where("tiles > 1"), "crowded")
        if not large_cell_members.isEmpty():
            links = self._compare(self._outliers_first(large_cell_members, roots))
            roots = connected_components(roots.union(links.select("doc_id", "root")))
            roots = materialize(roots.toDF("doc_id", "root"), "roots")
        retained = _salted_anti_join(docs, roots)
        # dropDuplicates shuffles every text, so first check whether any ids are duplicated.
        duplicate_ids = assigned.groupBy("doc_id").count().where("count > 1")
        return (
            retained
            if duplicate_ids.isEmpty()
            else retained.dropDuplicates(["doc_id", "text"])
        )

    def _place(self, docs: DataFrame) -> DataFrame:
        corpus = ShardedCorpus(docs, self.shard_bytes)
        search = self._search()
        frequencies = corpus.tally(search.shingles_with_homes)
        return materialize(
            corpus.apply(search.choose_cells, CELL_ASSIGNMENT_SCHEMA, frequencies),
            "placed",
        )

    def _search(self) -> CellSearch:
        return CellSearch(self.width, self.percent, self.groups)

    def _members(self, assigned: DataFrame) -> DataFrame:
        """Return one row per distinct set and cell, with its ``tile`` and the cell's tile count."""
        members = (
            assigned.where("digest IS NOT NULL")
            .groupBy("digest", "n_shingles", "cells")
            .agg(
                F.min("doc_id").alias("doc_id"),
                F.count("*").alias("copies"),
                F.min("text").alias("text"),
            )
            .withColumn("cell", F.explode("cells"))
        )
        cell_sizes = members.groupBy("cell").agg(
            F.ceil(F.sum(self._tile_share())).alias("tiles")
        )
        large_cells = materialize(cell_sizes.where("tiles > 1"), "cells")
        return (
            skew_join(members, large_cells, "cell", salt_by=["digest"])
            .withColumn("tiles", F.coalesce("tiles", F.lit(1)))
            .withColumn("tile", F.pmod(F.xxhash64("digest"), F.col("tiles")))
        )

    def _tile_share(self) -> Column:
        return F.greatest(
            F.col("n_shingles") / self.tile_shingles, F.lit(1 / self.tile_sets)
        )

    def _outliers_first(self, members: DataFrame, roots: DataFrame) -> DataFrame:
        """Reassign tiles, putting sets outside a cell's largest component in the leading tiles."""
        with_roots = members.join(roots, "doc_id", "left").withColumn(
            "root", F.coalesce("root", "doc_id")
        )
        largest = (
            with_roots.groupBy("cell", "root")
            .agg(F.sum(self._tile_share()).alias("share"))
            .groupBy("cell")
            .agg(
                F.max_by("root", F.struct("share", "root")).alias("main"),
                F.ceil(F.sum("share") - F.max("share")).alias("leading"),
                F.ceil(F.max("share")).alias("trailing"),
            )
        )
        largest = materialize(largest.where("leading > 0"), "cells")
        tile = F.expr(
            "if(root = main, `leading` + pmod(xxhash64(digest), `trailing`),"
            " pmod(xxhash64(digest), `leading`))"
        )
        joined = skew_join(
            with_roots, largest, "cell", "inner", keys_like=members, salt_by=["digest"]
        )
        return joined.withColumns(
            {"tile": tile, "tiles": F.col("leading") + F.col("trailing")}
        )

    def _compare(self, members: DataFrame) -> DataFrame:
        """Join each of a cell's ``leading`` tiles with itself and with all tiles after it."""
        tile = F.col("tile")
        n_pairs = F.when(tile < F.col("leading"), F.col("tiles")).otherwise(
            F.col("leading")
        )
        tasks = members.withColumn(
            "partner", F.explode(F.sequence(F.lit(0), n_pairs - 1))
        ).select(
            F.least(tile, "partner").alias("indexed"),
            F.greatest(tile, "partner").alias("probing"),
            *("cell", "tile", "digest", "doc_id", "copies", "cells", "text"),
        )
        search = self._search()

        def join_tiles(key: tuple, rows: pa.Table) -> pa.Table:
            return search.join_tiles(*(part.as_py() for part in key), rows)

        return tasks.groupBy("cell", "indexed", "probing").applyInArrow(
            join_tiles, LINKED_SETS_SCHEMA
        )


def _linked_sets(assigned: DataFrame, *links: DataFrame) -> DataFrame:
    """Return the smallest id and per-row ``n_links`` of each set with duplicates or ``links``.

    The result is materialized so that Spark can split a join skewed by a heavily duplicated set.
    """
    row_counts = [assigned.select("digest", "doc_id", F.lit(1).alias("n_links"))]
    sets = (
        union_all(row_counts + [df.select("digest", "n_links") for df in links])
        .where("digest IS NOT NULL")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("root"), (F.sum("n_links") - 1).alias("n_links"))
    )
    return materialize(sets.where("n_links > 0"), "sets")


def _build_edges(links: DataFrame, assigned: DataFrame, linked: DataFrame) -> DataFrame:
    """Union the star edges between distinct sets with edges from rows to their set's root id."""
    rows = assigned.select("doc_id", "digest").where("digest IS NOT NULL")
    duplicate_edges = skew_join(rows, linked, "digest", "inner")
    return links.select("doc_id", "root").union(
        duplicate_edges.select("doc_id", "root")
    )


def _salted_anti_join(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the ``docs`` whose id is not in ``excluded``, salting hot and null ids."""
    key = unique_column_name("id", docs)
    doc_id = F.col("doc_id").cast("long")
    ids = excluded.select(doc_id.alias(key))
    return skew_join(
        docs.withColumn(key, doc_id), ids, key, "left_anti", salt_by=["text"]
    ).drop(key)

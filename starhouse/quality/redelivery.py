"""Detect order files redelivered under a new name, which the file ledger cannot catch."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starhouse.operators.frames import alias_columns, clean_columns
from starhouse.operators.joins import skew_join
from starhouse.schemas import ORDER_FIELDS
from starhouse.sources.scratch import materialize


def find_redelivered_files(raw_orders: DataFrame, min_share: float = 0.5) -> DataFrame:
    """Find file pairs that share at least ``min_share`` of the smaller file's distinct records.

    Records are compared as cleaned text, ignoring row order, padding and duplicates. ``relation``
    classifies the later file as 'same', 'part' (subset), 'extended' (superset) or 'overlap'.

    Records that occur in the same set of files form one group. Candidate pairs come from prefix
    filtering: two files can only meet the threshold if they share one of the smaller file's rarest
    groups. This stops a record common to every file from generating all possible pairs.
    """
    if not 0 < min_share <= 1:
        raise ValueError("min_share must be above 0 and at most 1")
    threshold = F.lit(Decimal(str(min_share)))
    file_groups = materialize(_group_records_by_file(raw_orders), "file-records")
    arrival_order = (
        raw_orders.groupBy("source_file").agg(F.min("row_no")).toDF("file", "at")
    )
    file_stats = (
        file_groups.groupBy("file")
        .agg(F.sum("records").alias("size"))
        .join(arrival_order, "file")
    )

    partner_groups = file_groups.select("group", F.col("file").alias("partner"))
    prefix_groups = skew_join(
        file_groups,
        _get_prefix_filter_frequencies(file_groups, threshold),
        ["file", "spread"],
        "left_semi",
    )
    candidate_pairs = (
        prefix_groups.join(partner_groups, "group")
        .where("file <> partner")
        .select(
            *alias_columns(
                file=F.least("file", "partner"), partner=F.greatest("file", "partner")
            )
        )
        .distinct()
    )
    overlap_counts = (
        skew_join(file_groups, candidate_pairs, "file", "inner")
        .join(partner_groups, ["group", "partner"], "left_semi")
        .groupBy("file", "partner")
        .agg(F.sum("records").alias("shared_records"))
    )

    file_metadata = file_stats.select("file", F.struct("at", "file", "size"))
    later = F.greatest("one", "other")
    earlier = F.least("one", "other")
    relation = F.expr(
        """CASE WHEN shared_records = greatest(records, earlier_records) THEN 'same'
                WHEN shared_records = records THEN 'part'
                WHEN shared_records = earlier_records THEN 'extended' ELSE 'overlap' END"""
    )
    return (
        overlap_counts.join(file_metadata.toDF("file", "one"), "file")
        .join(file_metadata.toDF("partner", "other"), "partner")
        .select(
            *alias_columns(source_file=later["file"], earlier_file=earlier["file"]),
            *alias_columns(records=later["size"], earlier_records=earlier["size"]),
            "shared_records",
        )
        .where(
            F.col("shared_records") >= threshold * F.least("records", "earlier_records")
        )
        .withColumn("relation", relation)
    )


def _group_records_by_file(raw_orders: DataFrame) -> DataFrame:
    """Return one row per ``file`` and record ``group``.

    ``records`` is the group's distinct record count; ``spread`` is the number of files it is in.
    """
    return (
        clean_columns(raw_orders, ORDER_FIELDS.names)
        .select("source_file", *ORDER_FIELDS.names)
        .groupBy(*ORDER_FIELDS.names)
        .agg(F.sort_array(F.collect_set("source_file")).alias("files"))
        .groupBy("files")
        .agg(F.count("*").alias("records"))
        .withColumns(
            {
                "group": F.unhex(F.sha2(F.to_json("files"), 256)),
                "spread": F.size("files"),
            }
        )
        .select(F.explode("files").alias("file"), "group", "spread", "records")
    )


def _get_prefix_filter_frequencies(
    file_groups: DataFrame, threshold: Column
) -> DataFrame:
    """Return the frequencies (``spread``) above 1 in each file's rarest-first prefix.

    A frequency is in the prefix if the records at least that frequent make up ``threshold`` or
    more of the file. Records outside the prefix are too few to meet the threshold on their own.
    """
    file_window = Window.partitionBy("file")
    cumulative_records = F.sum("records").over(file_window.orderBy(F.desc("spread")))
    return (
        file_groups.groupBy("file", "spread")
        .agg(F.sum("records").alias("records"))
        .withColumn(
            "enough",
            cumulative_records >= threshold * F.sum("records").over(file_window),
        )
        .where("enough AND spread > 1")
        .select("file", "spread")
    )

"""Ordered validation rules that label rows instead of dropping them.

Rows need a unique ``row_no`` that gives their arrival order. Each rule validates only the rows that
passed the preceding rules, so a rejected row has exactly one ``reason`` and a valid row has none.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starhouse.operators.frames import is_small
from starhouse.operators.joins import detect_hot_keys, is_hot_key, skew_join

_MATCHED = "_matched"


class Rule:
    """Base class for the rules run by :func:`apply_rules`."""

    def shuffle_keys(self) -> Sequence[str]:
        """Return the potentially skewed columns that this rule shuffles on, if any."""
        return ()

    def apply(self, df: DataFrame, hot: Sequence[int]) -> DataFrame:
        """Label the failing rows. ``hot`` identifies the skewed values of the shuffle keys."""
        raise NotImplementedError


@dataclass(frozen=True)
class Require(Rule):
    """Reject rows for which ``condition`` is false or null."""

    reason: str
    condition: Column

    def apply(self, df: DataFrame, hot: Sequence[int]) -> DataFrame:
        return _reject_unless(df, self.condition, self.reason)


@dataclass(frozen=True)
class Derive(Rule):
    """Add ``value`` as the column ``name``, and reject the rows for which it is null."""

    reason: str
    name: str
    value: Column

    def apply(self, df: DataFrame, hot: Sequence[int]) -> DataFrame:
        derived = df.withColumn(self.name, self.value)
        return _reject_unless(derived, F.isnotnull(self.name), self.reason)


@dataclass(frozen=True)
class Attach(Rule):
    """Left join the lookup ``table``, which must be unique on ``key``. Never rejects rows."""

    key: str
    table: DataFrame

    def shuffle_keys(self) -> Sequence[str]:
        return () if is_small(self.table) else [self.key]

    def apply(self, df: DataFrame, hot: Sequence[int]) -> DataFrame:
        return skew_join(df, self.table, self.key, hot=hot)


@dataclass(frozen=True)
class KeepRows(Rule):
    """Reject every row whose ``row_no`` is not in ``chosen``."""

    reason: str
    chosen: DataFrame

    def apply(self, df: DataFrame, hot: Sequence[int]) -> DataFrame:
        match_flags = self.chosen.select("row_no", F.lit(True).alias(_MATCHED))
        joined = df.join(match_flags, "row_no", "left")
        return _reject_unless(joined, F.col(_MATCHED), self.reason).drop(_MATCHED)


@dataclass(frozen=True)
class KeepFirst(Rule):
    """Deduplicate on ``keys`` by rejecting all but the earliest valid row; nulls compare equal.

    Non-skewed keys use a single window. That would sort all rows of a hot key in one task, so the
    few hot keys find their earliest row by partial aggregation, and their rows are salted.
    """

    reason: str
    keys: Sequence[str]

    def shuffle_keys(self) -> Sequence[str]:
        return self.keys

    def apply(self, df: DataFrame, hot: Sequence[int]) -> DataFrame:
        is_hot = is_hot_key(self.keys, hot)
        partition_by = [*self.keys]
        first_row_nos = []
        if hot:
            earliest = (
                filter_accepted(df)
                .where(is_hot)
                .groupBy(*self.keys)
                .agg(F.min("row_no"))
            )
            first_row_nos = [row[-1] for row in earliest.collect()]
            partition_by.append(F.when(is_hot, F.col("row_no")))
        dedup_window = Window.partitionBy(*partition_by).orderBy(
            F.isnotnull("reason"), "row_no"
        )
        is_first = F.when(is_hot, F.col("row_no").isin(first_row_nos)).otherwise(
            F.row_number().over(dedup_window) == 1
        )
        return _reject_unless(df, is_first, self.reason)


def apply_rules(df: DataFrame, rules: Iterable[Rule]) -> DataFrame:
    """Label each row with the ``reason`` of the first rule it fails, or null if it passes all.

    Hot keys for all rules are detected in a single pass over a sample.
    """
    steps = [(rule, tuple(rule.shuffle_keys())) for rule in rules]
    key_sets = [keys for _, keys in steps if keys]
    hot = (
        dict(zip(key_sets, detect_hot_keys(df, *key_sets), strict=True))
        if key_sets
        else {}
    )
    labelled = df.withColumn("reason", F.lit(None).cast("string"))
    for rule, keys in steps:
        labelled = rule.apply(labelled, hot.get(keys, []))
    return labelled


def filter_accepted(df: DataFrame) -> DataFrame:
    """Return the rows that passed every rule."""
    return df.where(F.col("reason").isNull()).drop("reason")


def rejected(df: DataFrame) -> DataFrame:
    """Return the rows that failed a rule, with their ``reason``."""
    return df.where(F.col("reason").isNotNull())


def _reject_unless(df: DataFrame, condition: Column, reason: str) -> DataFrame:
    reject_reason = F.when(condition, F.lit(None)).otherwise(reason)
    return df.withColumn("reason", F.coalesce("reason", reject_reason))

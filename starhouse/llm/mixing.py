"""Mix sources to target weights using Pareto order sampling, implemented in pure Spark SQL.

A source with a sampling rate of 2.4 contributes two full copies of every document, plus a sample
for the remaining 0.4. The sample follows Rosén, "On sampling with probability proportional
to size" (1997): documents are ranked by the odds of a uniform draw divided by the odds of their
inclusion probability, and a predetermined number of them is selected.

A fixed document count only yields a fixed word count when documents are similar in size, so each
source is stratified into narrow size bands.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starhouse.operators.frames import alias_columns, unique_column_name
from starhouse.operators.joins import skew_join
from starhouse.sources.scratch import materialize

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_BANDS_PER_DOUBLING = 6
_ROWS_PER_BUCKET = 256
_SOURCE_PLAN_COLUMNS = ("source_size", "target", "whole", "fraction", "mean_preference")


def fixed_weights(weights: Mapping[str, float], default: float = 0.0) -> Column:
    """Look up weights by source name, using ``default`` for unlisted and null sources."""
    weight_map = F.create_map(
        *(F.lit(item) for pair in weights.items() for item in pair)
    )
    return F.coalesce(F.try_element_at(weight_map, F.col("source")), F.lit(default))


def cycling_weights(*weights: float) -> Column:
    """Assign weights round-robin to sources sorted in code point order, nulls last."""
    position = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    return F.get(F.array(*map(F.lit, weights)), position % len(weights))


def plan_mix(
    docs: DataFrame,
    weight: Column,
    *,
    volume: float = 1.0,
    max_copies: int = 3,
    preference: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Add ``copies`` and the word counts ``size``, ``source_size``, ``target`` and ``taken``.

    A budget of ``volume`` times the total word count is split across sources by ``weight``, an
    expression over a table with one row per ``source``. Each target is capped at ``max_copies``
    times the source size, and the excess is redistributed to the other sources. ``preference`` is
    a per-document value from 0 to 1 that biases its inclusion probability in the fractional sample.
    It defaults to the document's ratio of distinct words.

    Null text has size 0, and a null source is treated as a regular source. Sources with no words or
    no positive weight contribute nothing. Sampling hashes the seed, id and text, so it is
    deterministic and supports null ids. Rows with the same id and text tie and are selected or
    skipped together. Input columns are preserved unless they share a name with an output column.
    """
    words_col, doc_col, stratum_col, plan_col = (
        unique_column_name(n, docs) for n in ("words", "doc", "stratum", "plan")
    )
    size = F.size(words_col).cast("long")
    if preference is None:
        preference = F.try_divide(F.size(F.array_distinct(words_col)), size)
    band = F.ceil(F.log2(size + 1) * _BANDS_PER_DOUBLING)
    hash_bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 12)
    stat_columns = alias_columns(
        size=size,
        band=band,
        preference=_clamp(
            F.zeroifnull(preference).cast("double"), F.lit(0.0), F.lit(1.0)
        ),
        draw=(hash_bits + 0.5) / 2**52,
    )
    words = F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(_WORD_PATTERN), 0)
    docs_with_stats = docs.withColumn(words_col, words).withColumns(
        {
            doc_col: F.struct(*stat_columns),
            stratum_col: F.concat_ws(":", band, "source"),
        }
    )

    doc_stats = docs_with_stats.select(
        "source", F.col(stratum_col).alias("stratum"), f"{doc_col}.*"
    )
    doc_stats = materialize(doc_stats, "sizes")
    strata = materialize(
        _build_strata(
            _allocate_targets(_aggregate_sources(doc_stats), weight, volume, max_copies)
        ),
        "strata",
    )
    cutoffs = strata.join(_compute_rank_cutoffs(doc_stats, strata), "stratum", "left")
    cutoffs = cutoffs.select(
        "stratum", F.struct(*_SOURCE_PLAN_COLUMNS, "last_rank")
    ).toDF(stratum_col, plan_col)
    cutoffs = materialize(cutoffs.hint("rebalance"), "cuts")

    join_keys = doc_stats.select(F.col("stratum").alias(stratum_col))
    joined = skew_join(
        docs_with_stats.drop(words_col),
        cutoffs,
        stratum_col,
        keys_like=join_keys,
        salt_by=[doc_col],
    )
    doc, plan = F.col(doc_col), F.col(plan_col)
    is_sampled = F.coalesce(_pareto_rank(doc, plan) <= plan["last_rank"], F.lit(False))
    copies = plan["whole"] + is_sampled.cast("int")
    output_columns = {
        "size": doc["size"],
        "source_size": plan["source_size"],
        "target": plan["target"],
        "copies": copies,
        "taken": copies * doc["size"],
    }
    return joined.withColumns(output_columns).drop(doc_col, stratum_col, plan_col)


def mix_sources(docs: DataFrame, weight: Column, **options) -> DataFrame:
    """Explode the output of :func:`plan_mix` into one row per copy, numbered by ``copy_no``."""
    planned = plan_mix(docs, weight, **options)
    copy_numbers = F.when(F.col("copies") > 0, F.sequence(F.lit(1), "copies"))
    return planned.withColumn("copy_no", F.explode(copy_numbers))


def _clamp(value: Column, lower: Column, upper: Column) -> Column:
    return F.least(F.greatest(value, lower), upper)


def _odds(probability: Column) -> Column:
    clamped = _clamp(probability, F.lit(2.0**-53), F.lit(1 - 2.0**-53))
    return clamped / (1 - clamped)


def _inclusion_probability(preference: Column, source: Column) -> Column:
    """Return a probability that increases with preference; its size-weighted mean is ``fraction``."""
    fraction = source["fraction"]
    return fraction + F.least(fraction, 1 - fraction) * (
        preference - source["mean_preference"]
    )


def _pareto_rank(doc: Column, source: Column) -> Column:
    """Return the Pareto ranking variable (draw odds / inclusion odds). Low values are selected."""
    return _odds(doc["draw"]) / _odds(_inclusion_probability(doc["preference"], source))


def _aggregate_sources(doc_stats: DataFrame) -> DataFrame:
    """Aggregate to one row per source, with its size bands (under 200) in descending order."""
    bands = doc_stats.groupBy("source", "band", "stratum").agg(
        *alias_columns(docs=F.count("*"), words=F.sum("size")),
        # Decimal sums are order-independent, which keeps reruns bit-for-bit identical.
        F.sum(F.expr("CAST(size * preference AS DECIMAL(18, 6))")).alias("preferred"),
    )
    preference = F.zeroifnull(F.try_divide(F.col("preferred").cast("double"), "words"))
    band = F.struct("band", "stratum", "docs", "words", preference.alias("preference"))
    mean_preference = F.try_divide(F.sum("preferred").cast("double"), F.sum("words"))
    return bands.groupBy("source").agg(
        *alias_columns(
            source_size=F.sum("words"), mean_preference=F.zeroifnull(mean_preference)
        ),
        F.sort_array(F.collect_list(band), asc=False).alias("bands"),
    )


def _allocate_targets(
    sources: DataFrame, weight: Column, volume: float, max_copies: int
) -> DataFrame:
    """Add each source's ``target`` and split its sampling rate into ``whole`` and ``fraction``.

    Uses water-filling: sources reach their caps in order of cap / weight. Assuming that only a
    prefix of them is capped gives a candidate level (words per unit of weight) for the rest, and
    the maximum candidate is the solution. The windows run over one row per source, not per document.
    """
    weighted = sources.withColumn(
        "weight", F.greatest(weight.cast("double"), F.lit(0.0))
    )
    cap = F.when(F.col("weight") > 0, F.col("source_size") * max_copies).otherwise(0)
    cap_order = Window.orderBy(F.try_divide(cap, "weight"), "source")
    full_window = cap_order.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    preceding_window = cap_order.rowsBetween(Window.unboundedPreceding, -1)
    word_budget = F.sum("source_size").over(full_window) * volume
    remaining_words = word_budget - F.zeroifnull(F.sum(cap).over(preceding_window))
    remaining_weight = F.sum("weight").over(full_window) - F.zeroifnull(
        F.sum("weight").over(preceding_window)
    )
    level = F.when(F.col("weight") > 0, F.try_divide(remaining_words, remaining_weight))
    rate = F.zeroifnull(F.try_divide("target", "source_size"))
    return (
        weighted.withColumn("level", level)
        .withColumn(
            "target", F.least(cap, F.max("level").over(full_window) * F.col("weight"))
        )
        .withColumns({"whole": F.floor(rate), "fraction": rate - F.floor(rate)})
    )


def _build_strata(sources: DataFrame) -> DataFrame:
    """Return one row per source and band, with a ``sample_size`` independent of the random draws.

    A band's sample size is the sum of its inclusion probabilities. The rounding error is carried
    over to the next band, which has shorter documents.
    """
    source = F.struct("fraction", "mean_preference")

    def make_state(
        budget: Column, unprocessed_words: Column, carry: Column, sample_sizes: Column
    ) -> Column:
        return F.struct(
            *alias_columns(
                left=budget, unseen=unprocessed_words, carried=carry, sizes=sample_sizes
            )
        )

    def allocate_band(acc: Column, band: Column) -> Column:
        mean_size = band["words"] / band["docs"]
        budget = acc["left"]
        unprocessed_words = acc["unseen"] - band["words"]
        target_words = (
            acc["carried"]
            + _inclusion_probability(band["preference"], source) * band["words"]
        )
        min_count = F.ceil((budget - unprocessed_words) / mean_size)
        max_count = F.floor(budget / mean_size)
        count = (
            F.when(band["words"] == 0, F.round(F.col("fraction") * band["docs"]))
            .when(
                min_count <= max_count,
                _clamp(F.round(target_words / mean_size), min_count, max_count),
            )
            .otherwise(F.round((budget - unprocessed_words / 2) / mean_size))
        )
        count = _clamp(count.cast("long"), F.lit(0), band["docs"])
        allocated = count * mean_size
        return make_state(
            budget - allocated,
            unprocessed_words,
            target_words - allocated,
            F.array_append(acc["sizes"], count),
        )

    source_size = F.col("source_size")
    initial_state = make_state(
        F.col("fraction") * source_size,
        source_size,
        F.lit(0.0),
        F.array().cast("array<long>"),
    )
    return (
        sources.withColumn(
            "sizes", F.aggregate("bands", initial_state, allocate_band)["sizes"]
        )
        .select("*", F.posexplode("bands").alias("at", "band"))
        .selectExpr(
            "band.stratum",
            "band.docs",
            "sizes[at] AS sample_size",
            *_SOURCE_PLAN_COLUMNS,
        )
    )


def _compute_rank_cutoffs(doc_stats: DataFrame, strata: DataFrame) -> DataFrame:
    """Return the rank value of the last sampled document in each stratum.

    Rank values are split into buckets of a few hundred documents. Cumulative counts identify the
    bucket containing the cutoff, and only that bucket is sorted, so a skewed source never ends up
    in a single task.
    """
    candidates = skew_join(
        doc_stats, strata.where("sample_size > 0"), "stratum", "inner", salt_by=["draw"]
    )
    rank = _pareto_rank(
        F.struct("draw", "preference"), F.struct("fraction", "mean_preference")
    )
    approx_quantile = 1 - 1 / (1 + F.col("rank") * _odds(F.col("fraction")))
    ranked = candidates.withColumn("rank", rank).withColumn(
        "slot", F.floor(approx_quantile * F.ceil(F.col("docs") / _ROWS_PER_BUCKET))
    )
    cumulative_count = F.sum("count").over(
        Window.partitionBy("stratum").orderBy("slot")
    )
    cutoff_buckets = (
        ranked.groupBy("stratum", "slot", "sample_size")
        .count()
        .withColumn(
            "last_place", F.col("sample_size") - cumulative_count + F.col("count")
        )
        .where("last_place BETWEEN 1 AND count")
    )
    position_in_bucket = F.row_number().over(
        Window.partitionBy("stratum", "slot").orderBy("rank")
    )
    return (
        ranked.select("stratum", "slot", "rank")
        .join(cutoff_buckets, ["stratum", "slot"])
        .withColumn("place", position_in_bucket)
        .where("place = last_place")
        .select("stratum", F.col("rank").alias("last_rank"))
    )

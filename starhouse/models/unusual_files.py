"""Detect anomalous order files by comparing their metrics against a baseline.

The baseline is the median over all files, so it is robust to a few corrupt ones. Deviations are
scored in standard deviations, using the larger of the between-file variation and the sampling
error for a file of that size. Scoring is two-sided: a drop in missing amounts may mean they were
filled with zeros.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starhouse.cleaning import entities
from starhouse.cleaning.labelled import LabelledSources
from starhouse.functions.dates import DATE_FORMATS, date_format_name
from starhouse.functions.numbers import parse_money
from starhouse.functions.text import clean_text_column
from starhouse.operators.frames import alias_columns, clean_columns, union_all
from starhouse.operators.rules import KeepRows
from starhouse.quality.order_files import daily_file_date
from starhouse.schemas import ORDER_FIELDS
from starhouse.sources.scratch import materialize

VOLUME = "row count"

_REJECT_REASONS = (
    entities.DUPLICATE_ORDER,
    entities.INVALID_QUANTITY,
    entities.UNKNOWN_CUSTOMER,
    entities.UNKNOWN_PRODUCT,
    entities.UNKNOWN_STATUS,
    entities.MISSING_AMOUNT,
)
# The median absolute deviation (MAD) of a normal distribution, in standard deviations.
_MAD_SCALE_FACTOR = 0.6745


def score_files(sources: LabelledSources, threshold: float = 6.0) -> DataFrame:
    """Return one row per order file with its most anomalous ``metric`` and an ``unusual`` flag.

    ``observed`` and ``expected`` are that metric's values, ``score`` is its absolute robust
    z-score and ``direction`` is 'high' or 'low'. ``findings`` lists every metric that scores
    above ``threshold``, with its direction.
    """
    metrics_df = materialize(_compute_file_metrics(sources), "file-metrics")
    deviations_df = materialize(
        union_all(
            [
                _compute_rate_deviations(metrics_df),
                _compute_volume_deviations(metrics_df),
            ]
        ),
        "file-departures",
    )
    stddev = F.greatest(F.col("typical") / _MAD_SCALE_FACTOR, "chance")
    scored_df = _with_median(
        deviations_df, "typical", F.abs("departure"), "metric"
    ).withColumn("score", F.abs("departure") / stddev)
    direction = (
        F.when(F.col("departure") < 0, "low").otherwise("high").alias("direction")
    )
    worst_metric = F.max(F.struct("score", "metric", direction, "observed", "expected"))
    finding = F.when(F.col("score") > threshold, F.concat_ws(": ", "metric", direction))
    findings = F.sort_array(F.collect_list(finding))
    return (
        scored_df.groupBy("source_file", "row_count")
        .agg(
            *alias_columns(
                worst=worst_metric,
                findings=F.nullif(F.array_join(findings, "; "), F.lit("")),
            )
        )
        .withColumn("unusual", F.isnotnull("findings"))
        .select("source_file", "row_count", "unusual", "worst.*", "findings")
    )


def _compute_file_metrics(sources: LabelledSources) -> DataFrame:
    """Compute each file's ``row_count`` and one count column per data quality metric."""
    amount = F.col("amount")
    date_format = F.col("date_format")
    raw_conditions = {
        **{f"missing {name}": F.isnull(name) for name in ORDER_FIELDS.names},
        **{f"{fmt.name} dates": date_format == fmt.name for fmt in DATE_FORMATS},
        "unreadable dates": F.isnotnull("order_date") & date_format.isNull(),
        "dollar amounts": amount.contains("$"),
        "unreadable amounts": amount.isNotNull() & parse_money(amount).isNull(),
    }
    reject_conditions = {
        f"rejected for {reason}": F.col("reason") == reason
        for reason in _REJECT_REASONS
    }

    def count_by_file(df: DataFrame, conditions: dict[str, Column]) -> DataFrame:
        return df.groupBy("source_file").agg(
            *(F.count_if(c).alias(n) for n, c in conditions.items())
        )

    cleaned_df = clean_columns(sources.raw.orders, ORDER_FIELDS.names).withColumn(
        "date_format", date_format_name(F.col("order_date"))
    )
    return count_by_file(cleaned_df, {"row_count": F.lit(True), **raw_conditions}).join(
        count_by_file(_relabel_in_filename_order(sources), reject_conditions),
        "source_file",
    )


def _relabel_in_filename_order(sources: LabelledSources) -> DataFrame:
    """Relabel orders, deduplicating in filename order so late-arriving files are not penalised."""
    first_rows_df = sources.raw.orders.groupBy(clean_text_column("order_id")).agg(
        F.min(F.struct("source_file", "row_no"))["row_no"].alias("row_no")
    )
    dedup_rule = KeepRows(entities.DUPLICATE_ORDER, first_rows_df)
    return sources.orders_against(*sources.dimensions, dedup_rule)


def _compute_rate_deviations(metrics_df: DataFrame) -> DataFrame:
    """Compare rates on the arcsine scale, where sampling error depends only on the row count."""
    rates_df = metrics_df.unpivot(
        ["source_file", "row_count"], None, "metric", "rows"
    ).withColumn("observed", F.col("rows") / F.col("row_count"))
    deviation = _anscombe_transform("observed") - _anscombe_transform("expected")
    return _select_deviations(
        _with_median(rates_df, "expected", F.col("observed"), "metric"), deviation
    )


def _anscombe_transform(rate_col: str) -> Column:
    """Apply Anscombe's arcsine transform, which stabilises variance even for counts near zero."""
    row_count = F.col("row_count")
    return 2 * F.asin(
        F.sqrt((F.col(rate_col) * row_count + 3 / 8) / (row_count + 3 / 4))
    )


def _compute_volume_deviations(metrics_df: DataFrame) -> DataFrame:
    """Compare row counts against a constant growth trend with a level for each weekday.

    Growth is the median change between consecutive files for the same weekday. Files without a
    date in their name are compared with each other.
    """
    volume_df = metrics_df.select(
        "source_file",
        "row_count",
        *alias_columns(
            metric=F.lit(VOLUME),
            observed=F.col("row_count").cast("double"),
            size=F.log("row_count"),
            day=F.unix_date(daily_file_date(F.col("source_file"))),
        ),
    ).withColumn("weekday", F.coalesce(F.pmod("day", F.lit(7)), F.lit(-1)))
    weekday_window = Window.partitionBy("weekday").orderBy("day")
    size_delta, day_delta = (
        F.col(name) - F.lag(name).over(weekday_window) for name in ("size", "day")
    )
    slopes_df = volume_df.where(F.isnotnull("day")).select(
        (size_delta / day_delta).alias("change")
    )
    trend = F.zeroifnull(
        slopes_df.agg(_median(F.col("change"))).scalar() * F.col("day")
    )

    trend_df = volume_df.withColumn("growth", trend)
    baseline_df = _with_median(
        trend_df, "level", F.col("size") - F.col("growth"), "weekday"
    )
    expected_df = baseline_df.withColumn(
        "expected", F.exp(F.col("level") + F.col("growth"))
    )
    return _select_deviations(expected_df, F.col("size") - F.log("expected"))


def _select_deviations(df: DataFrame, deviation: Column) -> DataFrame:
    return df.select(
        *("source_file", "row_count", "metric", "observed", "expected"),
        *alias_columns(departure=deviation, chance=1 / F.sqrt("row_count")),
    )


def _with_median(
    df: DataFrame, output_col: str, value: Column, group_col: str
) -> DataFrame:
    return df.join(
        df.groupBy(group_col).agg(_median(value).alias(output_col)), group_col
    )


def _median(value: Column) -> Column:
    return F.percentile_approx(value, 0.5)

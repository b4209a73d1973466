"""Order file audits: load results for delivered files and pre-delivery validation of new ones."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starhouse.cleaning.entities import DUPLICATE_ORDER, label_orders
from starhouse.functions.dates import ISO, utc_date
from starhouse.functions.numbers import sum_counts, sum_money
from starhouse.operators.frames import alias_columns, union_all
from starhouse.operators.rules import KeepFirst

_DAILY_FILE_PATTERN = r"^orders_(\d{4}-\d\d-\d\d)\.csv\z"


def daily_file_date(file_name: Column) -> Column:
    """Parse the date from a file name matching ``orders_YYYY-MM-DD.csv`` exactly, else null."""
    return ISO.read(F.regexp_extract(file_name, _DAILY_FILE_PATTERN, 1))


def validate_order_files(
    raw_orders: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Validate each ``source_file`` independently, checking for errors that would fail a run.

    Cleaning does not catch these errors: a null date fails the load, and a null id or a
    non-positive amount fails a quality gate.
    """
    dedup_within_file = KeepFirst(DUPLICATE_ORDER, ["source_file", "order_id"])
    labelled = label_orders(
        raw_orders, customers, products, uniqueness=dedup_within_file
    )
    is_clean = F.col("reason").isNull()
    counts = alias_columns(
        row_count=F.count("*"),
        clean_rows=F.count_if(is_clean),
        null_dates=F.count_if(is_clean & F.col("order_date").isNull()),
        null_ids=F.count_if(is_clean & F.col("order_id").isNull()),
        non_positive_amounts=F.count_if(is_clean & (F.col("amount") <= 0)),
    )
    verdict = (
        F.when(F.col("clean_rows") == 0, "empty")
        .when(F.col("null_dates") > 0, "fails_load")
        .when(F.col("null_ids") + F.col("non_positive_amounts") > 0, "fails_gate")
        .otherwise("ok")
    )
    return labelled.groupBy("source_file").agg(*counts).withColumn("verdict", verdict)


def build_file_scorecard(labelled_orders: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return load time, row counts, revenue and top reject reason per staged or loaded file."""
    per_reason = labelled_orders.groupBy("source_file", "reason").agg(
        *alias_columns(
            rows=F.count("*"), imputed=F.count_if("imputed"), amount=F.sum("amount")
        )
    )
    load_times = ledger.select(F.col("filename").alias("source_file"), "loaded_at")
    is_clean = F.col("reason").isNull()
    most_frequent_first = F.struct(-F.col("rows"), "reason")
    metrics = alias_columns(
        loaded_at=F.max("loaded_at"),
        row_count=sum_counts("rows"),
        clean_rows=sum_counts(F.when(is_clean, F.col("rows"))),
        rejected_rows=sum_counts(F.when(~is_clean, F.col("rows"))),
        imputed_rows=sum_counts("imputed"),
        revenue=sum_money(F.when(is_clean, F.col("amount"))),
        top_reason=F.min_by("reason", F.when(~is_clean, most_frequent_first)),
    )
    return union_all([per_reason, load_times]).groupBy("source_file").agg(*metrics)


def build_delivery_calendar(
    raw_orders: DataFrame, ledger: DataFrame, due_days: int = 1
) -> DataFrame:
    """Return the delivery status for every date from the first daily file to the last.

    The ``state`` is 'missing', 'waiting' (delivered but not in the ledger), 'empty' (loaded
    without rows), 'late' (loaded more than ``due_days`` after the file date) or 'on_time'.
    """
    row_counts = raw_orders.groupBy(F.col("source_file").alias("filename")).count()
    files = row_counts.join(ledger, "filename", "full").withColumn(
        "file_date", daily_file_date(F.col("filename"))
    )
    date_range = files.agg(
        F.sequence(F.min("file_date"), F.max("file_date")).alias("days")
    )
    days_to_load = F.datediff(utc_date(F.col("loaded_at")), "file_date")
    state = (
        F.when(F.isnull("filename"), "missing")
        .when(F.isnull("loaded_at"), "waiting")
        .when(F.isnull("count"), "empty")
        .when(days_to_load > due_days, "late")
        .otherwise("on_time")
    )
    metrics = alias_columns(
        row_count=F.zeroifnull("count"), days_to_load=days_to_load, state=state
    )
    return (
        date_range.select(F.explode("days").alias("file_date"))
        .join(files, "file_date", "left")
        .select("file_date", "loaded_at", *metrics)
    )

"""Format profiles: spelling variants, date and number formats, and character patterns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starhouse.config import Synonyms
from starhouse.functions.dates import (
    DAY_FIRST,
    MONTH_FIRST,
    date_format_name,
    read_date,
)
from starhouse.functions.numbers import sum_counts, parse_money, parse_number
from starhouse.functions.text import (
    canonical,
    null_if_missing,
    shape,
    clean_text_column,
    trim,
)
from starhouse.operators.frames import alias_columns, clean_columns, union_all
from starhouse.schemas import NUMBER_TOTAL, ORDER_FIELDS
from starhouse.sources.tables import ShopTables


def count_value_variants(raw: ShopTables, synonyms: Synonyms = Synonyms()) -> DataFrame:
    """Count each spelling of country, category and status; ``canonical`` is null if unmapped."""
    categorical_columns = [
        (raw.customers, "country", synonyms.countries),
        (raw.products, "category", synonyms.categories),
        (raw.orders, "status", synonyms.statuses),
    ]
    return union_all(
        df.groupBy(null_if_missing(column).alias("variant"))
        .agg(F.count("*").alias("row_count"))
        .select(
            F.lit(column).alias("column_name"),
            "variant",
            canonical(trim(F.col("variant")), synonym_map).alias("canonical"),
            "row_count",
            (F.col("row_count") / df.groupBy().count().scalar()).alias("share"),
        )
        for df, column, synonym_map in categorical_columns
    )


def summarise_date_formats(raw: ShopTables) -> DataFrame:
    """Return the row count and date range for each date column and format.

    A month-first date is ambiguous if parsing it as day-first gives a different valid date.
    """
    value_counts = union_all(
        [_texts(raw.customers, "signup_date"), _texts(raw.orders, "order_date")]
    )
    text = F.col("text")
    date_format = F.when(text.isNull(), "missing").otherwise(
        F.coalesce(date_format_name(text), F.lit("unreadable"))
    )
    is_ambiguous = MONTH_FIRST.read(text) != DAY_FIRST.read(text)
    return value_counts.groupBy("column_name", date_format.alias("date_format")).agg(
        *alias_columns(
            row_count=F.sum("rows"),
            ambiguous_count=sum_counts(F.when(is_ambiguous, F.col("rows"))),
            first_date=F.min(read_date(text)),
            last_date=F.max(read_date(text)),
        )
    )


def summarise_number_formats(raw: ShopTables) -> DataFrame:
    """Return row counts and value ranges of prices, amounts and quantities by number format."""
    text, value = F.col("text"), F.col("value")
    parsed_df = union_all(
        [
            _texts(raw.products, "price").withColumn("value", parse_money(text)),
            _texts(raw.orders, "amount").withColumn("value", parse_money(text)),
            _texts(raw.orders, "quantity").withColumn("value", parse_number(text)),
        ]
    )
    number_format = (
        F.when(text.isNull(), "missing")
        .when(value.isNull(), "unreadable")
        .when(text.contains("$"), "dollar")
        .otherwise("plain")
    )
    return parsed_df.groupBy("column_name", number_format.alias("number_format")).agg(
        *alias_columns(
            row_count=F.sum("rows"),
            non_positive_count=sum_counts(F.when(value <= 0, F.col("rows"))),
            min_value=F.min(value),
            max_value=F.max(value),
            total=F.sum(value * F.col("rows")).cast(NUMBER_TOTAL),
        )
    )


def count_value_patterns(feed: DataFrame, backfill: DataFrame) -> DataFrame:
    """Count the character patterns of each order field in the daily feed and the backfill."""
    orders = union_all(
        [
            feed.withColumn("in_feed", F.lit(True)),
            backfill.withColumn("in_feed", F.lit(False)),
        ]
    )
    metrics = alias_columns(
        feed_rows=sum_counts(F.when(F.col("in_feed"), F.col("count"))),
        backfill_rows=sum_counts(F.when(~F.col("in_feed"), F.col("count"))),
        example=F.min("value"),
    )
    return (
        clean_columns(orders, ORDER_FIELDS.names)
        .unpivot("in_feed", ORDER_FIELDS.names, "column_name", "value")
        .groupBy("in_feed", "column_name", "value")
        .count()
        .groupBy("column_name", shape(F.col("value")).alias("shape"))
        .agg(*metrics)
    )


def _texts(df: DataFrame, column: str) -> DataFrame:
    """Return each distinct raw value as cleaned ``text``, with its count in ``rows``.

    Aggregating first means each value is parsed only once.
    """
    return (
        df.groupBy(column)
        .agg(F.count("*").alias("rows"))
        .select(
            "rows",
            *alias_columns(column_name=F.lit(column), text=clean_text_column(column))
        )
    )

"""Audits of values that pass cleaning but may still be wrong."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starhouse.cleaning.labelled import LabelledSources
from starhouse.functions.dates import DAY_FIRST, MONTH_FIRST
from starhouse.functions.numbers import line_total, sum_money
from starhouse.operators.frames import alias_columns, clean_columns
from starhouse.operators.joins import skew_join
from starhouse.quality.order_files import daily_file_date
from starhouse.schemas import MONEY, MONEY_TOTAL


def find_implausible_amounts(
    clean_orders: DataFrame, factor: float | Decimal = 2
) -> DataFrame:
    """Find orders whose supplied amount is over ``factor`` times above or below price * quantity."""
    max_ratio = F.lit(Decimal(str(factor)))
    amount = F.col("amount")
    expected = F.col("expected_amount")
    supplied_amounts = clean_orders.where(~F.col("imputed")).select(
        "row_no",
        "order_id",
        "product_id",
        amount.cast(MONEY),
        line_total(F.col("price"), F.col("exact_quantity")).alias("expected_amount"),
    )
    return supplied_amounts.where(
        (amount > expected * max_ratio) | (amount * max_ratio < expected)
    ).withColumns(
        {
            "expected_amount": expected.cast(MONEY_TOTAL),
            "difference": (amount - expected).cast(MONEY_TOTAL),
        }
    )


def restate_revenue(labelled: LabelledSources, old_products: DataFrame) -> DataFrame:
    """Sum each repriced product's imputed amounts at the old and the new price."""
    imputed = labelled.orders.where("imputed").select(
        "row_no", "product_id", F.col("price").alias("new_price"), "exact_quantity"
    )
    old_prices = old_products.select("product_id", F.col("price").alias("old_price"))
    totals = alias_columns(
        order_count=F.count("*"),
        old_revenue=sum_money(line_total(F.col("old_price"), F.col("exact_quantity"))),
        new_revenue=sum_money(line_total(F.col("new_price"), F.col("exact_quantity"))),
    )
    return (
        skew_join(
            imputed, old_prices, "product_id", "inner", keys_like=labelled.order_keys
        )
        .where(F.col("old_price") != F.col("new_price"))
        .groupBy("product_id", "old_price", "new_price")
        .agg(*totals)
        .withColumn("difference", F.expr("new_revenue - old_revenue").cast(MONEY_TOTAL))
    )


def find_misread_dates(raw_orders: DataFrame) -> DataFrame:
    """Find orders whose slash-separated date is closer to the file date when parsed day-first."""

    def days_from_file_date(date_column: str) -> Column:
        return F.abs(F.datediff(date_column, "file_date"))

    slash_date_orders = raw_orders.where(F.col("order_date").contains("/"))
    parsed_dates = alias_columns(
        file_date=daily_file_date(F.col("source_file")),
        read_date=MONTH_FIRST.read(F.col("order_date")),
        suggested_date=DAY_FIRST.read(F.col("order_date")),
    )
    return (
        clean_columns(slash_date_orders, ["order_id", "order_date"])
        .select("row_no", "order_id", *parsed_dates)
        .where(days_from_file_date("suggested_date") < days_from_file_date("read_date"))
    )

"""Forecast daily orders per category, giving an expected volume to validate loads against."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starhouse.functions.numbers import sum_counts
from starhouse.operators.frames import alias_columns
from starhouse.operators.joins import skew_join
from starhouse.sources.scratch import materialize

HORIZON_DAYS = 14
LEVEL_DAYS = 28

# Order count at which category and shop-wide growth and seasonality get equal weight.
_PRIOR_ORDERS = 2_000
_MAX_GROWTH = 2.0


def backtest_forecast(
    orders: DataFrame, products: DataFrame, level_days: int = LEVEL_DAYS
) -> DataFrame:
    """Forecast the last two weeks from earlier data and return the forecasts with the actuals.

    The baseline is the category's daily mean over the preceding ``level_days``, ideally whole
    weeks. The forecast extrapolates it using growth since the previous period of equal length,
    then applies weekday seasonality from both periods. For small categories, growth and
    seasonality are shrunk towards the shop-wide estimates.
    """
    categories = products.select("product_id", "category")
    joined_df = skew_join(
        orders.select("product_id", "order_date"), categories, "product_id", "inner"
    )
    daily_df = materialize(
        joined_df.groupBy("category", "order_date").count(), "daily-orders"
    )
    forecast_start = F.date_sub(
        daily_df.agg(F.max("order_date")).scalar(), HORIZON_DAYS - 1
    )
    series_df = daily_df.withColumn("day", F.datediff("order_date", forecast_start))

    day = F.col("day")
    in_history = day.between(-2 * level_days, -1)
    history_stats = F.struct(
        *alias_columns(
            recent=_count_orders(day.between(-level_days, -1)),
            former=_count_orders(day.between(-2 * level_days, -level_days - 1)),
            weekdays=F.array(
                *(_count_orders(in_history & (F.pmod(day, 7) == d)) for d in range(7))
            ),
            complete=F.min(day) <= -2 * level_days,
        )
    )
    actuals = F.array(*(_count_orders(day == offset) for offset in range(HORIZON_DAYS)))
    baseline = F.col("own.recent") / level_days
    forecast = baseline * _growth_factor(day, level_days) * _weekday_factor(day)
    return (
        series_df.groupBy("category")
        .agg(
            *alias_columns(
                own=history_stats, actuals=actuals, has_history=F.min(day) < 0
            )
        )
        .where("has_history")
        .withColumn("shop", series_df.agg(history_stats).scalar())
        .select("*", F.posexplode("actuals").alias("day", "actual_orders"))
        .select(
            "category",
            F.date_add(forecast_start, day).alias("order_date"),
            "actual_orders",
            baseline.alias("baseline_orders"),
            forecast.alias("forecast_orders"),
        )
    )


def _count_orders(day_filter: Column) -> Column:
    return sum_counts(F.when(day_filter, F.col("count")))


def _growth_factor(day: Column, level_days: int) -> Column:
    """Compute growth from the baseline midpoint to the midpoint of the week containing ``day``."""
    shop_growth = F.when(
        F.col("shop.complete"), F.try_divide("shop.recent", "shop.former")
    )
    shop_growth = F.coalesce(shop_growth, F.lit(1.0))
    category_growth = (F.col("own.recent") + _PRIOR_ORDERS * shop_growth) / (
        F.col("own.former") + _PRIOR_ORDERS
    )
    growth = F.when(F.col("own.complete"), category_growth).otherwise(shop_growth)
    clipped_growth = F.least(
        F.greatest(growth, F.lit(1 / _MAX_GROWTH)), F.lit(_MAX_GROWTH)
    )
    elapsed_days = F.floor(day / 7) * 7 + (7 + level_days) / 2
    return F.pow(clipped_growth, elapsed_days / level_days)


def _weekday_factor(day: Column) -> Column:
    shop_share = (F.get("shop.weekdays", day % 7) + 1) / F.expr(
        "shop.recent + shop.former + 7"
    )
    smoothed_count = F.get("own.weekdays", day % 7) + _PRIOR_ORDERS * shop_share
    return 7 * smoothed_count / (F.expr("own.recent + own.former") + _PRIOR_ORDERS)

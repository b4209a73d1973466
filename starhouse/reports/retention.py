"""Monthly cohort retention and web conversion funnel reports."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starhouse.functions.numbers import sum_money
from starhouse.operators.frames import alias_columns
from starhouse.operators.joins import skew_join
from starhouse.operators.sessions import SESSION_GAP, number_sessions, time_slot
from starhouse.schemas import MONEY_TOTAL

FUNNEL_STEPS = VIEW, ADD_TO_CART, CHECKOUT, PURCHASE = (
    "view",
    "add_to_cart",
    "checkout",
    "purchase",
)


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Return each cohort's retention and revenue for its first-order month and every later month.

    Orders are pre-aggregated by customer and month, so even a hot customer key has few rows.
    """
    cohort_month = F.min("month").over(Window.partitionBy("customer_id"))
    cohort_activity = (
        orders.groupBy("customer_id", F.trunc("order_date", "month").alias("month"))
        .agg(*alias_columns(orders=F.count("*"), revenue=sum_money("amount")))
        .withColumn("cohort_month", cohort_month)
        .groupBy("cohort_month", _months_since_cohort(F.col("month")).alias("month_no"))
        .agg(
            *alias_columns(
                buyers=F.count("*"),
                orders=F.sum("orders"),
                revenue=sum_money("revenue"),
            )
        )
    )
    month_entry = F.struct("month_no", F.struct("buyers", "orders", "revenue"))
    last_month = orders.agg(F.trunc(F.max("order_date"), "month")).scalar()
    month_metrics = F.try_element_at("months", F.col("month_no"))
    cohort_size = F.try_element_at("months", F.lit(0))["buyers"]
    buyers = F.zeroifnull(month_metrics["buyers"])
    revenue = F.zeroifnull(month_metrics["revenue"]).cast(MONEY_TOTAL)
    cumulative_window = Window.partitionBy("cohort_month").orderBy("month_no")
    return (
        cohort_activity.groupBy("cohort_month")
        .agg(F.map_from_entries(F.collect_list(month_entry)).alias("months"))
        .withColumn("last_month_no", _months_since_cohort(last_month))
        .withColumn("month_no", F.explode(F.sequence(F.lit(0), "last_month_no")))
        .select(
            "cohort_month",
            "month_no",
            *alias_columns(
                cohort_size=cohort_size,
                active_customers=buyers,
                orders=F.zeroifnull(month_metrics["orders"]),
                revenue=revenue,
                retention=buyers / cohort_size,
                cumulative_revenue=F.sum(revenue).over(cumulative_window),
            ),
        )
    )


def conversion_funnel(events: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Count the sessions and users that reach each of the ``FUNNEL_STEPS`` in order, per UTC day.

    Min/max aggregates avoid sorting each session's events. A session reaches the cart step if an
    add-to-cart follows its first view, the checkout step if a checkout follows the first such
    add-to-cart, and the purchase step if such a checkout precedes its last purchase.
    """
    # Pack (timestamp, id) into one order-preserving decimal, a type that hash aggregation supports.
    sort_key = F.unix_micros("event_ts").cast("decimal(18, 0)") * F.expr(
        f"{2**64}BD"
    ) + F.col("id")
    slotted_events = events.withColumns(
        {"slot": time_slot("event_ts", gap), "moment": sort_key}
    )

    def get_step_key(step: str, condition: str = "true") -> Column:
        return F.when((F.col("event") == step) & F.expr(condition), F.col("moment"))

    slot_bounds = slotted_events.groupBy("user_id", "slot").agg(
        *alias_columns(session_start=F.min("event_ts"), session_end=F.max("event_ts")),
        *alias_columns(
            view=F.min(get_step_key(VIEW)), purchase=F.max(get_step_key(PURCHASE))
        ),
    )
    session_window = Window.partitionBy("user_id", "session_no")
    utc_date = F.date_from_unix_date(
        time_slot("session_start", timedelta(days=1)).cast("int")
    )
    session_lookup = number_sessions(slot_bounds, gap).select(
        *("user_id", "slot", "session_no"),
        F.min(utc_date).over(session_window).alias("session_date"),
        *alias_columns(
            view=F.min("view").over(session_window),
            purchase=F.max("purchase").over(session_window),
        ),
    )

    first_cart_add = F.min(get_step_key(ADD_TO_CART, "moment > view"))
    steps_completed = (
        F.when(first_cart_add < F.max(get_step_key(CHECKOUT, "moment < purchase")), 4)
        .when(first_cart_add < F.max(get_step_key(CHECKOUT)), 3)
        .when(first_cart_add.isNotNull(), 2)
        .otherwise(F.min("view").isNotNull().cast("int"))
    )
    step_numbers = range(len(FUNNEL_STEPS) + 1)
    step_metrics = (
        F.struct(
            *alias_columns(
                step_no=F.lit(step_no),
                step=F.lit(step),
                sessions=F.sum(f"reached_{step_no}"),
            ),
            F.count_if(F.col(f"reached_{step_no}") > 0).alias("users"),
            F.expr(
                f"try_divide(sum(reached_{step_no}), sum(reached_{step_no - 1})) AS conversion"
            ),
        )
        for step_no, step in enumerate(FUNNEL_STEPS, 1)
    )
    return (
        skew_join(
            slotted_events,
            session_lookup,
            ["user_id", "slot"],
            "inner",
            salt_by=["moment"],
        )
        .groupBy("session_date", "user_id", "session_no")
        .agg(steps_completed.alias("taken"))
        .groupBy("session_date", "user_id")
        .agg(
            *(
                F.count_if(F.col("taken") >= n).alias(f"reached_{n}")
                for n in step_numbers
            )
        )
        .groupBy("session_date")
        .agg(F.array(*step_metrics).alias("steps"))
        .select("session_date", F.inline("steps"))
    )


def _months_since_cohort(month: Column) -> Column:
    return (
        (F.year(month) - F.year("cohort_month")) * 12
        + F.month(month)
        - F.month("cohort_month")
    )

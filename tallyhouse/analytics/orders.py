"""Order analytics: order values, status history, transition durations and backlog."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    date_add,
    explode,
    greatest,
    inline,
    lag,
    lead,
    least,
    lit,
    row_number,
    struct,
    to_date,
    when,
)

from tallyhouse.functions.amounts import (
    MONEY_TYPE,
    line_amount,
    money_sum,
    zero_if_null,
    safe_divide,
)
from tallyhouse.functions.dates import seconds_between
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ordered import SlicedOrder
from tallyhouse.operators.versions import latest_per_key
from tallyhouse.schemas import LOADED_AT, STATUSES
from tallyhouse.warehouse.calendar import Calendar
from tallyhouse.warehouse.staging import ORDER_PRECEDENCE, filter_valid_orders

OPEN_STATUSES = ("pending", "confirmed", "shipped")


def compute_order_values(
    orders: DataFrame, items: DataFrame, products: DataFrame
) -> DataFrame:
    """Return totals per order, including orders with no items. Shipping is counted once."""
    lines = lookup_join(
        items, products.select("product_id", "seller_id"), "product_id", how="left"
    )
    item_totals = lines.groupBy("order_id").agg(
        count("*").alias("line_count"),
        F.sum("quantity").alias("units"),
        count_distinct("seller_id").alias("seller_count"),
        money_sum(line_amount()).alias("goods_amount"),
    )
    fee = zero_if_null("shipping_fee").cast(orders.schema["shipping_fee"].dataType)
    return orders.join(item_totals, "order_id", "left").select(
        "order_id",
        "user_id",
        "status",
        "created_at",
        *(zero_if_null(name).alias(name) for name in item_totals.columns[1:]),
        fee.alias("shipping_fee"),
        (zero_if_null("goods_amount") + fee).cast(MONEY_TYPE).alias("order_amount"),
    )


def build_status_periods(order_log: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of order status, with validity periods based on load time.

    Each load is first deduplicated to one row per order, so window partition size is bounded
    by the number of loads.
    """
    precedence_columns = ["updated_at", "user_id", "status"]
    versions = filter_valid_orders(order_log).select(
        "order_id", LOADED_AT, *precedence_columns
    )
    latest_per_load = latest_per_key(
        versions, ["order_id", LOADED_AT], precedence_columns
    )
    order_window = Window.partitionBy("order_id")
    history_window = order_window.orderBy(LOADED_AT)
    load_no = col("load_no")
    period_starts = latest_per_load.withColumns(
        {
            "load_no": row_number().over(history_window),
            "end_no": count("*").over(order_window) + 1,
            "status_before": lag("status").over(history_window),
        }
    ).filter((load_no == 1) | ~col("status").eqNullSafe(col("status_before")))
    valid_to = lead(LOADED_AT).over(history_window)
    return period_starts.select(
        "order_id",
        row_number().over(history_window).alias("period_no"),
        "status",
        col(LOADED_AT).alias("valid_from"),
        valid_to.alias("valid_to"),
        valid_to.isNull().alias("is_current"),
        (coalesce(lead(load_no).over(history_window), "end_no") - load_no).alias(
            "load_count"
        ),
    )


def get_status_transitions(order_log: DataFrame) -> DataFrame:
    """Return ``from_status``, ``to_status`` and ``seconds`` per transition, using event time."""
    status_events = (
        order_log.filter(col("status").isin(*STATUSES))
        .select("order_id", "updated_at", "status")
        .dropna()
        .distinct()
    )
    sort_keys = ["updated_at", "status"]
    lagged = SlicedOrder.of(status_events, ["order_id"], sort_keys).previous(
        "before", struct(*sort_keys)
    )
    transitions = lagged.rows().filter(col("before.status") != col("status"))
    return transitions.select(
        col("before.status").alias("from_status"),
        col("status").alias("to_status"),
        seconds_between(col("before.updated_at"), col("updated_at")).alias("seconds"),
    )


def summarize_transition_durations(transitions: DataFrame) -> DataFrame:
    """Compute frequency and duration statistics per transition type, with exact percentiles."""
    group_keys = ["from_status", "to_status"]
    histogram = SlicedOrder.of(
        transitions.groupBy(*group_keys, "seconds").count(), group_keys, ["seconds"]
    )
    totals = (
        histogram.source().groupBy(*group_keys).agg(F.sum("count").alias("move_count"))
    )
    cumulative = lookup_join(
        histogram.running_sum("so_far", "count").rows(), totals, *group_keys
    )

    def percentile(percent: int) -> Column:
        meets_percentile = col("so_far") * 100 >= col("move_count") * percent
        return F.min(when(meets_percentile, col("seconds"))).alias(
            f"p{percent}_seconds"
        )

    total_seconds = F.sum(col("seconds").cast("decimal(19,0)") * col("count"))
    durations = cumulative.groupBy(*group_keys, "move_count").agg(
        safe_divide(total_seconds, "move_count").alias("mean_seconds"),
        percentile(50),
        percentile(95),
        F.max("seconds").alias("max_seconds"),
    )
    outgoing_count = F.sum("move_count").over(Window.partitionBy("from_status"))
    share = safe_divide("move_count", outgoing_count).alias("share")
    return durations.select(*durations.columns[:3], share, *durations.columns[3:])


def compute_daily_backlog(
    order_log: DataFrame, calendar: Calendar, aged_after_days: int = 7
) -> DataFrame:
    """Count open and aged orders per open status at the end of each day, based on load time.

    Each version emits a +1 delta on the day it is loaded and a -1 on the day it is superseded.
    A running sum of the deltas gives the counts without exploding versions into one row per day.
    """
    versions = filter_valid_orders(order_log).withColumn(
        "since", greatest(to_date(LOADED_AT), lit(calendar.first))
    )
    versions = versions.filter(col("since") <= calendar.last)
    latest_per_day = latest_per_key(versions, ["order_id", "since"], ORDER_PRECEDENCE)
    next_version_date = lead("since").over(
        Window.partitionBy("order_id").orderBy("since")
    )
    valid_to = coalesce(next_version_date, date_add(lit(calendar.last), 1))
    open_periods = latest_per_day.withColumn("until", valid_to).filter(
        col("status").isin(*OPEN_STATUSES)
    )

    def build_delta(day: Column, open_delta: int, aged_delta: int) -> Column:
        return struct(
            day.alias("full_date"),
            lit(open_delta).alias("opened"),
            lit(aged_delta).alias("aged"),
        )

    threshold_date = coalesce(
        date_add(to_date("created_at"), aged_after_days + 1), "until"
    )
    aged_from = least(greatest("since", threshold_date), "until")
    delta_array = array(
        build_delta(col("since"), 1, 0),
        build_delta(aged_from, 0, 1),
        build_delta(col("until"), -1, -1),
    )
    deltas = open_periods.select("status", inline(delta_array)).filter(
        calendar.contains(col("full_date"))
    )
    date_spine = calendar.days(order_log.sparkSession).select(
        explode(lit(list(OPEN_STATUSES))), "full_date", lit(0), lit(0)
    )
    daily_deltas = deltas.union(date_spine).groupBy("full_date", "status")
    running_window = Window.partitionBy("status").orderBy("full_date")
    return daily_deltas.agg(
        F.sum(F.sum("opened")).over(running_window).alias("open_orders"),
        F.sum(F.sum("aged")).over(running_window).alias("aged_orders"),
    )

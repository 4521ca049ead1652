"""Reconcile the warehouse against the source database, the CSV history and its earlier state."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    count,
    count_if,
    every,
    inline,
    isnull,
    lit,
    some,
    struct,
    to_date,
    when,
)

from tallyhouse.functions.amounts import money_sum, zero_if_null
from tallyhouse.functions.dates import date_key, timestamp_ntz_lit
from tallyhouse.ingest.extract import changed_since
from tallyhouse.ingest.history import filter_valid_records
from tallyhouse.operators.joins import semi_join, lookup_join
from tallyhouse.operators.versions import compare
from tallyhouse.schemas import LOADED_AT, SOURCE_SCHEMAS
from tallyhouse.warehouse.sales import delivered, with_item_totals
from tallyhouse.warehouse.staging import (
    CURRENT_VERSION_RESOLVERS,
    clean_users,
    current_items,
    current_orders,
)

# Reasons each report may exclude a current item, in order of precedence.
_UNSOLD_REASONS = ("no_order", "no_status", "cancelled", "unknown_product")
_EXCLUSION_REASONS = {
    "rpt_daily_revenue": (*_UNSOLD_REASONS, "outside_calendar"),
    "rpt_product_performance": _UNSOLD_REASONS,
    "rpt_seller_ranking": ("no_order", "unknown_product", "unknown_seller"),
}


def find_mismatches(
    table: str,
    source_df: DataFrame,
    log_df: DataFrame,
    source_orders: DataFrame,
    cutoff: date,
) -> DataFrame:
    """Find orders or items that differ from the source, flagging those in the next extract."""
    key, *columns = SOURCE_SCHEMAS[table].names
    change = col("change")
    diff = compare(
        CURRENT_VERSION_RESOLVERS[table](log_df), source_df, key, columns
    ).filter(change != "unchanged")
    mismatch_type = (
        when(change == "inserted", "missing_in_warehouse")
        .when(change == "deleted", "missing_in_source")
        .otherwise("differs")
    )
    mismatches = diff.select(
        lit(table).alias("table_name"),
        col(key).alias("row_id"),
        mismatch_type.alias("finding"),
        when(change == "updated", array_join("differing", ",")).alias(
            "differing_columns"
        ),
        col("new.order_id").alias("order_id"),
    )
    next_extract = source_orders.filter(changed_since(cutoff))
    next_extract = next_extract.select("order_id", lit(True).alias("in_next_extract"))
    flagged = lookup_join(mismatches, next_extract, "order_id", how="left")
    return flagged.fillna({"in_next_extract": False}).drop("order_id")


def find_backfill_overlap(
    table: str, history_df: DataFrame, staged_df: DataFrame
) -> DataFrame:
    """Return the IDs that a backfill would reload and its effect on each.

    Users would be duplicated. An order or item would stay the same, revert to an older state or
    otherwise differ, since the backfill's load timestamp makes its version the current one.
    """
    key, *columns = SOURCE_SCHEMAS[table].names
    valid_df = filter_valid_records(table, history_df)
    record_count = count("*").alias("record_count")
    if table == "users":
        existing_users = semi_join(
            valid_df.groupBy(key).agg(record_count), clean_users(staged_df), key
        )
        effects = existing_users.withColumn("effect", lit("duplicate"))
    else:
        current_df = CURRENT_VERSION_RESOLVERS[table](staged_df).select(
            key, struct(*columns).alias("current")
        )
        effect = when(every(struct(*columns) == col("current")), "same")
        if table == "orders":
            effect = effect.when(
                some(col("updated_at") < col("current.updated_at")), "older"
            )
        grouped = lookup_join(valid_df, current_df, key).groupBy(key)
        effects = grouped.agg(record_count, effect.otherwise("differs").alias("effect"))
    return effects.select(
        lit(table).alias("table_name"),
        col(key).alias("row_id"),
        "record_count",
        "effect",
    )


def compute_restatement(
    order_log: DataFrame, item_log: DataFrame, close_date: date
) -> DataFrame:
    """Compare delivered revenue as of ``close_date`` with its current value, per earlier day."""

    def compute_order_revenue(
        orders: DataFrame, items: DataFrame, amount_col: str
    ) -> DataFrame:
        period_orders = delivered(current_orders(orders)).filter(
            col("created_at") < timestamp_ntz_lit(close_date)
        )
        sales = with_item_totals(period_orders, current_items(items)).filter(
            col("line_count") > 0
        )
        order_date = to_date("created_at").alias("full_date")
        return sales.select(
            "order_id", order_date, col("goods_amount").alias(amount_col)
        )

    loaded_before_close = col(LOADED_AT) < timestamp_ntz_lit(close_date)
    at_close = compute_order_revenue(
        order_log.filter(loaded_before_close),
        item_log.filter(loaded_before_close),
        "then",
    )
    orders = at_close.join(
        compute_order_revenue(order_log, item_log, "now"),
        ["order_id", "full_date"],
        "full",
    )
    close_revenue = zero_if_null("then")
    current_revenue = zero_if_null("now")
    return orders.groupBy("full_date").agg(
        money_sum(close_revenue).alias("revenue_then"),
        money_sum(current_revenue).alias("revenue_now"),
        money_sum(current_revenue - close_revenue).alias("difference"),
        count_if(isnull("then")).alias("orders_added"),
        count_if(isnull("now")).alias("orders_removed"),
    )


def build_revenue_bridge(models: Mapping[str, DataFrame]) -> DataFrame:
    """Total the current items each report includes or excludes, by first matching reason.

    The reports use different filters and joins, so their totals differ. Each report's amounts sum
    to the total of all current items, and its ``reported`` row is the report's own total.
    """
    orders = models["stg_orders"].select(
        "order_id",
        "user_id",
        "status",
        date_key(to_date("created_at")).alias("date_key"),
    )
    lines = lookup_join(models["stg_order_items"], orders, "order_id", how="left")
    for model, join_key, match_col in (
        ("dim_products", "product_id", "seller_id"),
        ("dim_sellers", "seller_id", "seller_key"),
        ("dim_date", "date_key", "full_date"),
    ):
        lines = lookup_join(
            lines, models[model].select(join_key, match_col), join_key, how="left"
        )
    exclusions = {
        "no_order": isnull("user_id"),
        "no_status": isnull("status"),
        "cancelled": col("status") == "cancelled",
        "unknown_product": isnull("seller_id"),
        "unknown_seller": isnull("seller_key"),
        "outside_calendar": isnull("full_date"),
    }
    subtotals = lines.groupBy(
        *(condition.alias(name) for name, condition in exclusions.items())
    ).agg(count("*").alias("line_count"), money_sum("line_total").alias("amount"))

    def build_outcome(report: str) -> Column:
        reasons = [when(col(name), name) for name in _EXCLUSION_REASONS[report]]
        outcome = coalesce(*reasons, lit("reported"))
        return struct(lit(report).alias("report"), outcome.alias("outcome"))

    outcomes = subtotals.select(
        inline(array(*map(build_outcome, _EXCLUSION_REASONS))), "line_count", "amount"
    )
    return outcomes.groupBy("report", "outcome").agg(
        F.sum("line_count").alias("line_count"), money_sum("amount").alias("amount")
    )

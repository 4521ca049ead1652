"""Streaming jobs that join the order log to the item log.

Either side may be updated at any time, and a stream-stream join cannot retract its output. Row
versions are therefore stored in state tables, and each batch recomputes only the affected lines.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.amounts import money_sum
from tallyhouse.maintenance.fact_refresh import (
    FACT_KEY,
    get_affected_items,
    get_fact_keys,
    get_orders_for_items,
    find_affected_item_ids,
)
from tallyhouse.operators.joins import union_all
from tallyhouse.schemas import PRIMARY_KEYS
from tallyhouse.sources.tables import StoredTable
from tallyhouse.streaming.job import Batch, StreamJob
from tallyhouse.warehouse.calendar import DEFAULT_CALENDAR, Calendar
from tallyhouse.warehouse.marts import build_order_fact, build_order_lines
from tallyhouse.warehouse.sales import build_category_sales
from tallyhouse.warehouse.staging import CURRENT_VERSION_RESOLVERS


def _stream_line_changes(
    job: StreamJob,
    order_log: DataFrame,
    item_log: DataFrame,
    apply_changes: Callable[[Batch, DataFrame, DataFrame], None],
) -> StreamingQuery:
    """Call ``apply_changes`` with each batch, the affected existing fact keys and recomputed lines.

    Each log's new rows are deduplicated together with the affected previous versions in a single
    shuffle. The result is written once and serves as both the stored state and the join input.
    """
    combined_log = order_log.select(struct("*").alias("orders")).unionByName(
        item_log.select(struct("*").alias("order_items")), allowMissingColumns=True
    )
    logs = {"orders": order_log, "order_items": item_log}
    state = {
        table: job.own_table(table, PRIMARY_KEYS[table], log.schema)
        for table, log in logs.items()
    }

    def process_batch(batch: Batch) -> None:
        def save_versions(table: str, df: DataFrame) -> DataFrame:
            state_table = state[table]
            state_table.append(df, batch.name)
            if state_table.is_fragmented():
                state_table.replace(
                    CURRENT_VERSION_RESOLVERS[table](state_table.read())
                )
            return state_table.read_batch(batch.name)

        new_orders, new_items = (batch.rows.select(f"{table}.*") for table in logs)
        previous_orders, previous_items = (
            state[table].read(before=batch.name) for table in logs
        )
        affected_ids = batch.scratch.materialize(
            find_affected_item_ids(previous_items, new_orders, new_items)
        )
        items = save_versions(
            "order_items", get_affected_items(previous_items, affected_ids, new_items)
        )
        orders = save_versions(
            "orders", get_orders_for_items(items, previous_orders, new_orders)
        )
        apply_changes(
            batch, get_fact_keys(affected_ids), build_order_lines(orders, items)
        )

    return job.start(combined_log, process_batch, store=False)


def maintain_fact(
    job: StreamJob,
    order_log: DataFrame,
    item_log: DataFrame,
    products: DataFrame,
    fact: StoredTable,
) -> StreamingQuery:
    """Incrementally update ``fact`` to match a full rebuild, regardless of arrival order."""

    def upsert_fact(batch: Batch, affected_keys: DataFrame, lines: DataFrame) -> None:
        fact.upsert(
            build_order_fact(lines, products),
            [FACT_KEY],
            batch.name,
            removed=affected_keys,
        )

    return _stream_line_changes(job, order_log, item_log, upsert_fact)


def _signed_revenue_delta(sales: DataFrame, sign: int) -> DataFrame:
    amount = col("total_amount") if sign > 0 else -col("total_amount")
    return sales.select(
        "full_date",
        "category_name",
        lit(sign).alias("line_count"),
        (col("quantity") * sign).alias("units"),
        amount.alias("revenue"),
        when(col("status") == "returned", amount)
        .otherwise(0)
        .alias("returned_revenue"),
    )


def maintain_daily_revenue(
    job: StreamJob,
    order_log: DataFrame,
    item_log: DataFrame,
    clean_products: DataFrame,
    totals: StoredTable,
    calendar: Calendar = DEFAULT_CALENDAR,
) -> StreamingQuery:
    """Incrementally update revenue per day and category in ``totals``.

    Each line's contribution is stored so it can be retracted when the line or its order changes.
    Groups with no remaining lines are removed.
    """
    contributions = job.own_table("counted")

    def update_totals(batch: Batch, affected_keys: DataFrame, lines: DataFrame) -> None:
        sales = build_category_sales(lines, clean_products, calendar).select(
            FACT_KEY, "full_date", "category_name", "quantity", "total_amount", "status"
        )
        contributions.upsert(sales, [FACT_KEY], batch.name, removed=affected_keys)
        dfs = [_signed_revenue_delta(contributions.read_batch(batch.name), +1)]
        if contributions.version() > 1:
            dfs += [
                totals.read(),
                _signed_revenue_delta(
                    contributions.read(affected_keys, before=batch.name), -1
                ),
            ]
        new_totals = union_all(dfs).groupBy("full_date", "category_name")
        new_totals = new_totals.agg(
            F.sum("line_count").alias("line_count"),
            F.sum("units").alias("units"),
            money_sum("revenue").alias("revenue"),
            money_sum("returned_revenue").alias("returned_revenue"),
        )
        totals.replace(new_totals.filter(col("line_count") > 0), batch.name)

    return _stream_line_changes(job, order_log, item_log, update_totals)

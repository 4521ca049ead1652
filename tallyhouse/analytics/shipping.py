"""Allocate shipping fees to order lines so they can be summed by any dimension."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, desc, lit, when

from tallyhouse.functions.amounts import zero_if_null
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ordered import SlicedOrder
from tallyhouse.sources.scratch import Scratch

_PASSTHROUGH_COLUMNS = (
    "order_item_key",
    "order_id",
    "product_key",
    "seller_key",
    "total_amount",
)


def allocate_fees(fact: DataFrame) -> DataFrame:
    """Prorate each order's fee by line amount so that ``allocated_fee`` sums to the exact fee.

    Uses the largest remainder method: shares are truncated to whole cents, and the remaining cents
    go to the lines with the largest remainders, with ties broken by lowest ``order_item_key``.
    Null fees are treated as 0. All arithmetic uses whole cents, and the lines of very large orders
    are ranked in slices to handle skew.
    """
    fee = zero_if_null("shipping_fee")
    with Scratch(fact.sparkSession) as scratch:
        line_cents = (col("total_amount").cast("decimal(24,2)") * 100).cast(
            "decimal(24,0)"
        )
        lines = scratch.materialize(
            fact.select(
                *_PASSTHROUGH_COLUMNS, "shipping_fee", line_cents.alias("cents")
            )
        )
        order_totals = lines.groupBy("order_id").agg(
            F.sum("cents").alias("order_cents")
        )
        numerator = (F.abs(fee) * 100).cast("decimal(10,0)") * col("cents")
        base_shares = lookup_join(lines, order_totals, "order_id").withColumns(
            {
                "share": call_function("div", numerator, col("order_cents")),
                "lost": numerator % col("order_cents"),
            }
        )
        by_remainder = SlicedOrder.of(
            base_shares, ["order_id"], [desc("lost"), "order_item_key"]
        )
    residual_cents = call_function("div", F.sum("lost"), F.max("order_cents")).alias(
        "left_over"
    )
    order_residuals = (
        by_remainder.source().filter("lost > 0").groupBy("order_id").agg(residual_cents)
    )
    ranked = lookup_join(
        by_remainder.running_sum("place", lit(1)).rows(),
        order_residuals,
        "order_id",
        how="left",
    )
    allocated_cents = col("share") + (col("place") <= zero_if_null("left_over")).cast(
        "long"
    )
    allocated_fee = (
        when(fee < 0, -allocated_cents).otherwise(allocated_cents).cast("decimal(12,0)")
        / 100
    )
    return ranked.select(
        *_PASSTHROUGH_COLUMNS,
        allocated_fee.cast("decimal(10,2)").alias("allocated_fee")
    )

"""Customer analytics: RFM scoring, cohort retention and duplicate account detection."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    datediff,
    desc,
    first,
    isnotnull,
    lit,
    lower,
    months_between,
    regexp_replace,
    to_date,
    trim,
    when,
)

from tallyhouse.functions.amounts import MONEY_TYPE, money_sum, safe_divide
from tallyhouse.functions.dates import timestamp_ntz_lit, month_start
from tallyhouse.operators.components import find_component_roots
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ordered import SlicedOrder
from tallyhouse.sources.scratch import materialize_counted
from tallyhouse.warehouse.sales import exclude_cancelled, with_item_totals


def buyer_profiles(orders: DataFrame, items: DataFrame, as_of: date) -> DataFrame:
    """Return each buyer's ``recency_days``, ``order_count`` and ``spend`` before ``as_of``."""
    prior_orders = exclude_cancelled(orders).filter(
        col("created_at") < timestamp_ntz_lit(as_of)
    )
    return (
        with_item_totals(prior_orders, items)
        .groupBy("user_id")
        .agg(
            datediff(lit(as_of), to_date(F.max("created_at"))).alias("recency_days"),
            count("*").alias("order_count"),
            money_sum("goods_amount").alias("spend"),
        )
    )


def compute_rfm_scores(profiles: DataFrame, num_buckets: int = 5) -> DataFrame:
    """Score each RFM metric from 1 to ``num_buckets`` by the share of buyers ranked strictly lower.

    Only distinct values are ranked, to find the minimum value for each score. Buyers are then
    compared with those thresholds, so ties get the same score and buyer rows are not shuffled.
    """
    profiles, buyer_count = materialize_counted(profiles)
    metrics = {
        "recency_score": (-col("recency_days")).cast(MONEY_TYPE),
        "frequency_score": col("order_count").cast(MONEY_TYPE),
        "spend_score": col("spend"),
    }
    values = profiles.withColumns(metrics).unpivot(
        [], list(metrics), "measure", "merit"
    )
    histogram = SlicedOrder.of(
        values.groupBy("measure", "merit").count(), ["measure"], ["merit"]
    )
    count_below = col("so_far") - col("count")
    score = (
        call_function("div", count_below * num_buckets, lit(max(buyer_count, 1))).cast(
            "int"
        )
        + 1
    )
    thresholds = (
        histogram.running_sum("so_far", "count")
        .rows()
        .groupBy("measure", score.alias("score"))
        .agg(F.min("merit").alias("merit"))
        .orderBy(desc("score"))
        .take(num_buckets * len(metrics))
    )

    def score_metric(metric: str) -> Column:
        metric_thresholds = [row for row in thresholds if row.measure == metric]
        return coalesce(
            *(
                when(metrics[metric] >= row.merit, row.score)
                for row in metric_thresholds
            ),
            lit(1)
        )

    return profiles.withColumns({metric: score_metric(metric) for metric in metrics})


def compute_cohort_retention(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Compute retention and revenue by first-purchase month and months since that purchase.

    Orders are pre-aggregated to one row per buyer and month to bound window partition sizes.
    """
    dated_orders = exclude_cancelled(orders).filter(isnotnull("created_at"))
    buyer_months = (
        with_item_totals(dated_orders, items)
        .groupBy("user_id", month_start("created_at").alias("month"))
        .agg(money_sum("goods_amount").alias("revenue"))
        .withColumn("cohort_month", F.min("month").over(Window.partitionBy("user_id")))
    )
    months_since = (
        months_between("month", "cohort_month").cast("int").alias("months_since")
    )
    activity = buyer_months.groupBy("cohort_month", months_since).agg(
        count("*").alias("active_users"), money_sum("revenue").alias("revenue")
    )
    cohort_window = Window.partitionBy("cohort_month").orderBy("months_since")
    cohort_size = first("active_users").over(cohort_window)
    return activity.select(
        "cohort_month",
        "months_since",
        cohort_size.alias("cohort_size"),
        "active_users",
        safe_divide("active_users", cohort_size).alias("retention"),
        "revenue",
        safe_divide(F.sum("revenue").over(cohort_window), cohort_size).alias(
            "cumulative_revenue_per_user"
        ),
    )


def cluster_accounts(users: DataFrame) -> DataFrame:
    """Cluster accounts into connected components by shared email or phone number.

    The cluster id is the lowest ``user_id``. Email case and phone formatting are normalized;
    blank emails and all-zero phones are ignored. Each account is linked only to the lowest id
    with the same contact, which avoids generating all pairs.
    """
    email = lower(trim("email"))
    phone_digits = regexp_replace("phone", "[^0-9]", "")
    contacts = users.select(
        "user_id",
        when(email != "", email).alias("email"),
        when(phone_digits.rlike("[1-9]"), phone_digits).alias("phone"),
    )
    contacts = contacts.unpivot("user_id", None, "channel", "contact").dropna()
    shared_contacts = (
        contacts.groupBy("channel", "contact")
        .agg(F.min("user_id").alias("first_user"), count("*").alias("accounts"))
        .filter(col("accounts") > 1)
    )
    edges = lookup_join(contacts, shared_contacts, "channel", "contact").select(
        "user_id", "first_user"
    )
    roots = find_component_roots(edges).toDF("user_id", "cluster_id")
    cluster_sizes = roots.groupBy("cluster_id").agg(
        (count("*") + 1).alias("cluster_size")
    )
    clustered = users.join(roots, "user_id", "left").select(
        "user_id", coalesce("cluster_id", "user_id").alias("cluster_id")
    )
    return lookup_join(clustered, cluster_sizes, "cluster_id", how="left").fillna(
        {"cluster_size": 1}
    )

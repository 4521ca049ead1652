"""Product recommendations for each buyer.

A product's score is the probability that it is the buyer's next purchase: the buyer's category
affinity times the product's share of recent demand in that category. All buyers therefore share
the same ranking within a category, and follow the global ranking in categories they have not
bought from. A buyer's top N unpurchased products must be within the top N + (products already
purchased) of those rankings, so results are exact without scoring every buyer-product pair.
"""

from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    datediff,
    desc,
    explode,
    floor,
    inline,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    to_date,
    when,
    xxhash64,
)

from tallyhouse.functions.amounts import zero_if_null
from tallyhouse.functions.dates import timestamp_ntz_lit
from tallyhouse.operators.joins import semi_join, anti_join, lookup_join
from tallyhouse.operators.ordered import SlicedOrder
from tallyhouse.sources.scratch import materialize

NUM_RECOMMENDATIONS = 10

# Category affinity is smoothed towards the global distribution by a prior of this many purchases.
_PRIOR_PURCHASES = 4.0

# A purchase counts half as much towards demand after this many days.
_HALF_LIFE_DAYS = 120

# Rankings are split into pages of this many products, so deep lookups spread over many tasks.
_PAGE_SIZE = 16

# Each request row expands to many candidates, so tasks are sized by candidate count, not bytes.
_CANDIDATES_PER_TASK = 500_000


class HitRateReport(NamedTuple):
    """Hit counts and product coverage for the recommendations and the most-popular baseline."""

    test_users: int
    hits: int
    baseline_hits: int
    products_offered: int
    baseline_products_offered: int


def get_purchases(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Return the user, product, category and timestamp of each dated sale of an active product."""
    active_products = products.filter("is_active").select("product_id", "category_id")
    lines = lookup_join(
        sales.filter(isnotnull("created_at")), active_products, "product_id"
    )
    return lines.select("user_id", "product_id", "category_id", "created_at")


def build_purchase_history(purchases: DataFrame, split: date) -> DataFrame:
    """Return each buyer's distinct products before ``split``, with a time-decayed ``weight``.

    Weights are integers so that their sums, and therefore ties, are deterministic.
    """
    age_days = datediff(lit(split), to_date(F.max("created_at")))
    past_purchases = purchases.filter(col("created_at") < timestamp_ntz_lit(split))
    return past_purchases.groupBy("user_id", "product_id", "category_id").agg(
        (floor(1000 * F.pow(0.5, age_days / _HALF_LIFE_DAYS)) + 1).alias("weight")
    )


def _estimate_num_partitions(readers: DataFrame) -> int:
    """Estimate the partition count from the number of candidates, with at least one per core."""
    (num_candidates,) = readers.agg(zero_if_null(F.sum("depth"))).first()
    num_cores = readers.sparkSession.sparkContext.defaultParallelism
    return max(num_candidates // _CANDIDATES_PER_TASK + 1, num_cores)


def _salted_join_pages(
    page_requests: DataFrame, pages: DataFrame, tasks: int
) -> DataFrame:
    """Join page requests to ranking pages, salting the skewed keys.

    Every buyer requests the top pages, so those are replicated and their requests split by salt.
    """
    page_keys = ["shelf", "page"]
    requests_per_salt = _CANDIDATES_PER_TASK / _PAGE_SIZE
    salt_counts = page_requests.groupBy(*page_keys).agg(
        ceil(count("*") / requests_per_salt).alias("copies")
    )
    # Safe to broadcast: the number of hot pages is roughly bounded by the number of tasks.
    hot_pages = broadcast(salt_counts.filter(col("copies") > 1))
    num_salts = coalesce("copies", lit(1))

    def salt_and_repartition(df: DataFrame, salt: Column) -> DataFrame:
        salted = (
            df.join(hot_pages, page_keys, "left")
            .withColumn("copy", salt)
            .drop("copies")
        )
        return salted.repartition(tasks, *page_keys, "copy")

    salted_requests = salt_and_repartition(
        page_requests, pmod(xxhash64("user_id"), num_salts)
    )
    replicated_pages = salt_and_repartition(
        pages, explode(sequence(lit(0), num_salts - 1))
    )
    return salted_requests.join(replicated_pages.hint("merge"), [*page_keys, "copy"])


def _browse(readers: DataFrame, shelves: DataFrame, tasks: int) -> DataFrame:
    """Expand each request to the top ``depth`` products of its ``shelf``, ranked by ``appeal``.

    ``readers`` holds the materialized requests. ``shelf`` identifies a category or global ranking.
    """
    ranked = SlicedOrder.of(shelves, ["shelf"], [desc("appeal"), "product_id"])
    pages = (
        ranked.running_sum("place", lit(1))
        .rows()
        .groupBy("shelf", ceil(col("place") / _PAGE_SIZE).alias("page"))
        .agg(collect_list(struct("place", "product_id", "appeal")).alias("entries"))
    )
    page = explode(sequence(lit(1), ceil(col("depth") / _PAGE_SIZE)))
    joined = _salted_join_pages(
        readers.withColumn("page", page), materialize(pages), tasks
    )
    candidates = joined.select(*readers.columns, inline("entries"))
    return candidates.filter(col("place") <= col("depth"))


def _select_top_candidates(
    readers: DataFrame, shelves: DataFrame, owned: DataFrame, length: int
) -> DataFrame:
    """Return each buyer's top unpurchased products, scored as ``scale`` times ``appeal``."""
    readers = materialize(readers)
    pair_keys = ["user_id", "product_id"]
    num_partitions = _estimate_num_partitions(readers)
    score = (col("scale") * col("appeal")).alias("score")
    scored = _browse(readers, shelves, num_partitions).select(
        *pair_keys, score, lit(False).alias("is_owned")
    )
    owned_flags = owned.select(*pair_keys, lit(True).alias("is_owned")).dropna()
    combined = scored.unionByName(owned_flags, allowMissingColumns=True).repartition(
        num_partitions, *pair_keys
    )
    # A product in both rankings gets its category score, which is never below its global score.
    deduplicated = combined.groupBy(*pair_keys).agg(
        *(F.max(name).alias(name) for name in ("score", "is_owned"))
    )
    rank_window = Window.partitionBy("user_id").orderBy(desc("score"), "product_id")
    position = row_number().over(rank_window).alias("list_position")
    ranked = deduplicated.filter(~col("is_owned")).select(
        "user_id", position, "product_id", "score"
    )
    return ranked.filter(col("list_position") <= length)


def recommend(owned: DataFrame, length: int = NUM_RECOMMENDATIONS) -> DataFrame:
    """Recommend each buyer the top products bought only by others. ``owned`` must be materialized."""
    ranking_key = explode(array(col("category_id").cast("string"), lit("all")))
    keyed_history = owned.select(
        "user_id", "product_id", "weight", ranking_key.alias("shelf")
    )
    demand = keyed_history.groupBy("shelf", "product_id").agg(
        F.sum("weight").alias("weight")
    )
    demand = materialize(demand)
    ranking_totals = demand.groupBy("shelf").agg(F.sum("weight").alias("shelf_weight"))
    total_weight = demand.filter(col("shelf") == "all").agg(F.sum("weight")).scalar()

    is_global = col("shelf") == "all"
    purchase_counts = materialize(
        keyed_history.groupBy("user_id", "shelf").agg(count("*").alias("bought"))
    )
    user_totals = purchase_counts.filter(is_global).select(
        "user_id", col("bought").alias("bought_in_all")
    )
    category_purchases = when(is_global, 0).otherwise(col("bought"))
    prior = _PRIOR_PURCHASES * col("shelf_weight") / total_weight
    affinity = (category_purchases + prior) / (col("bought_in_all") + _PRIOR_PURCHASES)
    requests = lookup_join(
        lookup_join(purchase_counts, user_totals, "user_id"), ranking_totals, "shelf"
    ).select(
        "user_id",
        "shelf",
        (col("bought") + length).alias("depth"),
        (affinity / col("shelf_weight")).alias("scale"),
    )
    return _select_top_candidates(
        requests, demand.withColumnRenamed("weight", "appeal"), owned, length
    )


def recommend_most_popular(
    owned: DataFrame, length: int = NUM_RECOMMENDATIONS
) -> DataFrame:
    """Recommend each buyer the unpurchased products with the most buyers, as a baseline."""
    keyed_history = owned.withColumn("shelf", lit("all"))
    requests = keyed_history.groupBy("user_id", "shelf").agg(
        (count("*") + length).alias("depth")
    )
    popularity = keyed_history.groupBy("product_id", "shelf").agg(
        count("*").alias("appeal")
    )
    return _select_top_candidates(
        requests.withColumn("scale", lit(1.0)), popularity, owned, length
    )


def evaluate_hit_rate(
    recommendations: DataFrame, owned: DataFrame, purchases: DataFrame, split: date
) -> HitRateReport:
    """Count the eligible buyers who purchased a recommended product on or after ``split``."""
    pair_keys = ["user_id", "product_id"]
    later_purchases = (
        purchases.filter(col("created_at") >= timestamp_ntz_lit(split))
        .select(*pair_keys)
        .distinct()
    )
    test_pairs = anti_join(later_purchases, owned, *pair_keys)
    test_pairs = materialize(
        semi_join(semi_join(test_pairs, owned, "user_id"), owned, "product_id")
    )

    def count_hits_and_coverage(recommended: DataFrame) -> tuple[int, int]:
        with_hits = recommended.join(
            test_pairs.withColumn("hit", col("user_id")), pair_keys, "left"
        )
        return with_hits.agg(
            count_distinct("hit"), count_distinct("product_id")
        ).first()

    hits, coverage = count_hits_and_coverage(recommendations)
    baseline_hits, baseline_coverage = count_hits_and_coverage(
        recommend_most_popular(owned)
    )
    test_users = test_pairs.select("user_id").distinct().count()
    return HitRateReport(test_users, hits, baseline_hits, coverage, baseline_coverage)

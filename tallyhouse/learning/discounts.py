"""Estimate how order line quantity responds to discounts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, covar_pop, var_pop, when

from tallyhouse.functions.amounts import safe_divide
from tallyhouse.operators.joins import lookup_join

# Below this range, the discount is treated as constant and no slope can be estimated.
_MIN_DISCOUNT_RANGE = 0.000001


def fit_discount_regressions(sales_df: DataFrame, products_df: DataFrame) -> DataFrame:
    """Fit a least-squares regression of quantity on discount per category in one aggregation."""
    list_prices_df = products_df.select(
        "product_id", "category_id", "base_price"
    ).filter("base_price > 0")
    lines_df = lookup_join(
        sales_df.filter("unit_price > 0"), list_prices_df, "product_id"
    )
    lines_df = lines_df.withColumn(
        "discount", 1 - safe_divide("unit_price", "base_price")
    )
    covariance = covar_pop("discount", "quantity")
    discount_varies = F.max("discount") - F.min("discount") >= _MIN_DISCOUNT_RANGE
    slope = when(discount_varies, safe_divide(covariance, var_pop("discount")))
    r_squared = safe_divide(slope * covariance, var_pop("quantity"))
    return lines_df.groupBy("category_id").agg(
        count("*").alias("line_count"),
        avg("discount").alias("mean_discount"),
        avg("quantity").alias("mean_quantity"),
        slope.alias("slope"),
        (avg("quantity") - slope * avg("discount")).alias("intercept"),
        when(F.max("quantity") > F.min("quantity"), r_squared).alias("r_squared"),
    )

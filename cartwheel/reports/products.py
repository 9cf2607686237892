"""What sells, at what price, and together with what."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    collect_set,
    count,
    count_distinct,
    desc,
    explode,
    lag,
    lit,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    trunc,
    when,
)

from cartwheel.functions.dates import day_of, year_month_label
from cartwheel.functions.ratios import to_report_amount
from cartwheel.operators.ranking import exact_quantiles
from cartwheel.session import get_shuffle_partitions
from cartwheel.sources.scratch import materialize

# A large basket is shared out among tasks in stripes of this many products.
_STRIPE_SIZE = 32


def top_products_by_month(orders: DataFrame, top: int = 10) -> DataFrame:
    """Each month's best sellers by revenue, with their rank in the calendar month before."""
    sales = orders.groupBy(
        trunc(day_of(), "month").alias("first_day"), "product_id"
    ).agg(
        F.sum("revenue").alias("revenue"),
        count("*").alias("order_count"),
        count_distinct("user_id").alias("buyers"),
    )
    best_first = Window.partitionBy("first_day").orderBy(desc("revenue"), "product_id")
    history = Window.partitionBy("product_id").orderBy("first_day")
    sold_month_before = lag("first_day").over(history) == add_months("first_day", -1)
    return (
        sales.withColumn("rank_no", row_number().over(best_first))
        .withColumn(
            "previous_rank", when(sold_month_before, lag("rank_no").over(history))
        )
        .filter(col("rank_no") <= top)
        .select(
            year_month_label(col("first_day")).alias("year_month"),
            "rank_no",
            "product_id",
            to_report_amount("revenue").alias("revenue"),
            "order_count",
            "buyers",
            "previous_rank",
        )
    )


def order_value_outliers(orders: DataFrame, spreads: int = 3) -> DataFrame:
    """Orders more than `spreads` interquartile ranges outside their product's exact quartiles."""
    positions = {"lower_quartile": Fraction(1, 4), "upper_quartile": Fraction(3, 4)}
    # Written out, the quartiles have a known size, so the orders are shuffled only if need be.
    quartiles = materialize(
        exact_quantiles(orders, "revenue", positions, by=["product_id"]), "quartiles"
    )
    lower, upper = map(col, positions)
    margin = (upper - lower) * spreads
    direction = when(col("revenue") < lower - margin, "low").when(
        col("revenue") > upper + margin, "high"
    )
    return (
        orders.join(quartiles, "product_id")
        .select(
            "order_id",
            "product_id",
            "revenue",
            *positions,
            direction.alias("direction"),
        )
        .filter(col("direction").isNotNull())
    )


def products_bought_together(orders: DataFrame) -> DataFrame:
    """For two products that share a basket: how often, with both confidences and the lift.

    A basket is the set of products that one user orders on one date, so it is never larger than
    the catalogue. Equal baskets are counted once, with a weight.
    """
    baskets = materialize(
        orders.groupBy("user_id", day_of())
        .agg(sort_array(collect_set("product_id")).alias("products"))
        .groupBy("products")
        .agg(count("*").alias("weight")),
        "baskets",
    )
    all_baskets = baskets.agg(F.sum("weight").cast("double")).scalar()
    holding = (
        baskets.select(explode("products").alias("product_id"), "weight")
        .groupBy("product_id")
        .agg(F.sum("weight").cast("double"))
    )
    shared = col("baskets")
    with_a = col("with_a")
    with_b = col("with_b")
    return (
        _count_product_pairs(baskets)
        .join(holding.toDF("product_a", "with_a"), "product_a")
        .join(holding.toDF("product_b", "with_b"), "product_b")
        .select(
            "product_a",
            "product_b",
            "baskets",
            (shared / with_a).alias("confidence_a_to_b"),
            (shared / with_b).alias("confidence_b_to_a"),
            (shared * all_baskets / (with_a * with_b)).alias("lift"),
        )
    )


def _count_product_pairs(baskets: DataFrame) -> DataFrame:
    """Count the baskets of each two products. Only their sums per task are ever shuffled."""
    stripe_starts = sequence(lit(1), size("products") - 1, lit(_STRIPE_SIZE))
    stripes = (
        baskets.filter(size("products") > 1)
        .withColumn("start", explode(stripe_starts))
        .select(
            "weight", F.slice("products", col("start"), size("products")).alias("rest")
        )
        .repartition(get_shuffle_partitions(baskets.sparkSession))
    )
    partners = F.slice("rest", col("offset") + 2, size("rest"))
    return (
        stripes.select(
            "*",
            posexplode(F.slice("rest", 1, _STRIPE_SIZE)).alias("offset", "product_a"),
        )
        .select("product_a", explode(partners).alias("product_b"), "weight")
        .groupBy("product_a", "product_b")
        .agg(F.sum("weight").alias("baskets"))
    )

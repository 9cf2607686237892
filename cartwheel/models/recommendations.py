"""Recommend products that a buyer is likely to order for the first time.

The implicit feedback signal is the number of days on which a user viewed or ordered a product. The
model learns a few latent factors from these interactions and scores every product for every buyer.

Factors are fitted by alternating least squares (ALS), regardless of catalog size. Only products
with at least one order are included, so unknown ids that were only viewed have no effect.
"""

from __future__ import annotations

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    ceil,
    col,
    collect_list,
    count,
    count_distinct,
    lit,
    log,
    log1p,
    posexplode,
    size,
    when,
)

from cartwheel.functions.dates import epoch_day
from cartwheel.models.holdout import HOLDOUT_DAYS, holdout_start
from cartwheel.operators.combine import broadcast_if_small, union_by_name
from cartwheel.operators.ranking import with_running_totals
from cartwheel.sources.scratch import materialize
from cartwheel.sources.tables import small_table

_OUTPUT_SCHEMA = "user_id bigint, rank_no int, product_id bigint, score double"


def recommend_products(
    events: DataFrame,
    orders: DataFrame,
    top_k: int = 5,
    rank: int = 32,
    holdout_days: int = HOLDOUT_DAYS,
) -> DataFrame:
    """Return each buyer's `top_k` products by score, among those ordered only by other users."""
    interactions = materialize(
        _build_interactions(events, orders, holdout_days), "interests"
    )
    catalog = materialize(
        interactions.filter("ordered").select("product_id").distinct(), "catalogue"
    )
    num_products = catalog.count()
    if not num_products:
        return small_table(events.sparkSession, [], _OUTPUT_SCHEMA)
    return _recommend_with_als(
        interactions, catalog, top_k, min(rank, num_products // 4 + 1)
    )


def _build_interactions(
    events: DataFrame, orders: DataFrame, holdout_days: int
) -> DataFrame:
    """Return pre-holdout interaction `days` and an `ordered` flag per user and product."""
    cols = ["user_id", "product_id", epoch_day().alias("day")]
    return (
        union_by_name(
            events.select(*cols), orders.select(*cols, lit(True).alias("ordered"))
        )
        .filter(col("product_id").isNotNull())
        .filter(col("day") < holdout_start(orders, holdout_days))
        .groupBy("user_id", "product_id")
        .agg(
            count_distinct("day").alias("days"), (count("ordered") > 0).alias("ordered")
        )
    )


def _recommend_with_als(
    interactions: DataFrame, catalog: DataFrame, top_k: int, rank: int
) -> DataFrame:
    # MLlib requires 32-bit user and item ids, so map both to dense indices first.
    indexed = with_running_totals(catalog, ["product_id"], {"item": lit(1)})
    items = broadcast_if_small(
        materialize(indexed.select("product_id", "item"), "items")
    )
    feedback = interactions.join(items, "product_id")
    purchased_items = collect_list(when(col("ordered"), col("item"))).alias("owned")
    purchases = feedback.groupBy("user_id").agg(purchased_items)
    users = materialize(
        with_running_totals(purchases, ["user_id"], {"user": lit(1)}), "users"
    )
    ratings = feedback.join(users, "user_id").select(
        "user", "item", log1p("days").alias("rating")
    )
    num_blocks = interactions.sparkSession.sparkContext.defaultParallelism
    als = ALS(rank=rank, implicitPrefs=True, alpha=2.0, seed=0).setNumBlocks(num_blocks)
    model = als.fit(ratings)

    # Over-fetch candidates so that `top_k` remain after filtering out each buyer's past purchases.
    num_candidates = F.pow(4, ceil(log(4.0, size("owned") + top_k))).cast("int")
    buyers = users.filter(size("owned") > 0).withColumn("offers", num_candidates)
    candidates = union_by_name(
        *[
            model.recommendForUserSubset(
                buyers.filter(col("offers") == num_items), num_items
            )
            for (num_items,) in buyers.select("offers").distinct().collect()
        ]
    )
    unpurchased = F.filter(
        "recommendations", lambda rec: ~array_contains("owned", rec["item"])
    )
    return (
        candidates.join(buyers, "user")
        .select(
            "user_id",
            posexplode(F.slice(unpurchased, 1, top_k)).alias("place", "offer"),
        )
        .select("user_id", (col("place") + 1).alias("rank_no"), "offer.*")
        .join(items, "item")
        .select(
            "user_id",
            "rank_no",
            "product_id",
            col("rating").cast("double").alias("score"),
        )
    )

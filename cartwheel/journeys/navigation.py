"""Navigation analysis: page transitions and product PageRank."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_distinct, inline, lit, struct, when

from cartwheel.functions.events import is_event
from cartwheel.functions.ratios import safe_divide
from cartwheel.journeys.visits import VISIT_GAP
from cartwheel.operators.graph import page_rank
from cartwheel.operators.salting import with_group_aggregate
from cartwheel.operators.timeline import with_previous
from cartwheel.schema import VIEW
from cartwheel.sources.scratch import materialize


def page_transitions(events: DataFrame, gap: timedelta = VISIT_GAP) -> DataFrame:
    """Count transitions and distinct users per pair of pages viewed consecutively within `gap`.

    Views with the same timestamp are ordered by page. A repeated view is a self-transition.
    """
    incoming_transitions = array(
        struct(
            col("previous").alias("from_page"), lit(1).cast("bigint").alias("moves")
        ),
        struct(col("page").alias("from_page"), (col("count") - 1).alias("moves")),
    )
    transition_counts = materialize(
        with_previous(events.filter(is_event(VIEW)), "page", gap)
        .select("user_id", inline(incoming_transitions), col("page").alias("to_page"))
        .filter(col("from_page").isNotNull() & (col("moves") > 0))
        .groupBy("from_page", "to_page")
        .agg(
            F.sum("moves").alias("transitions"),
            count_distinct("user_id").alias("unique_users"),
        ),
        "transitions",
    )
    # The number of unknown pages grows with the data, so `from_page` can be heavily skewed.
    with_totals = with_group_aggregate(
        transition_counts,
        "from_page",
        "leaving",
        F.sum,
        col("transitions"),
        spread_by="to_page",
    )
    return with_totals.select(
        *transition_counts.columns,
        safe_divide(col("transitions"), col("leaving")).alias("share"),
    )


def product_browse_rank(events: DataFrame, gap: timedelta = VISIT_GAP) -> DataFrame:
    """Compute each viewed product's PageRank; moving to another product within `gap` is an edge."""
    views = events.filter(is_event(VIEW) & col("product_id").isNotNull())
    edges = with_previous(views, "product_id", gap).select(
        when(col("previous") != col("product_id"), col("previous")).alias("source"),
        col("product_id").alias("target"),
        lit(1).alias("weight"),
    )
    return page_rank(edges).withColumnRenamed("node", "product_id")

"""K-means segmentation of users by their funnel step counts.

Centroids are initialized from equal-sized activity buckets rather than random points. As a result,
the clustering is deterministic, segment IDs run roughly from the least to the most active users,
and it can only improve on that baseline. Each iteration is one aggregation over the distinct points.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    count,
    expr,
    least,
    lit,
    log1p,
    sqrt,
    struct,
    when,
)

from cartwheel.functions.events import count_column_names
from cartwheel.functions.ratios import integer_divide
from cartwheel.operators.ranking import with_running_totals
from cartwheel.reports.funnels import user_step_counts
from cartwheel.sources.scratch import materialize

Centroids = list[list[float]]

_COUNT_COLUMNS = count_column_names()
_DISTANCE_EPSILON = 1e-24


def behavior_segments(
    events: DataFrame, k: int = 5, convergence_ratio: float = 0.995
) -> DataFrame:
    """Return each user's step counts, `segment`, and `distance` from the segment mean.

    Features are ln(1 + count). Iteration stops once at least `convergence_ratio` of the users are
    nearest to the mean of their own segment.
    """
    users = with_running_totals(
        user_step_counts(events),
        [sum(map(col, _COUNT_COLUMNS)), "user_id"],
        {"rank": lit(1)},
    )
    points = materialize(
        users.groupBy(*_COUNT_COLUMNS, _rank_bucket(k).alias("group")).agg(
            count("*").alias("users")
        ),
        "points",
    )
    initial_centroids = [
        row["mean"]
        for row in sorted(points.groupBy("group").agg(_weighted_centroid()).collect())
    ]
    centroids = (initial_centroids or [[0.0] * len(_COUNT_COLUMNS)]) * k
    centroids, means = _run_kmeans(points, centroids[:k], convergence_ratio)

    assigned = _with_nearest_centroid(
        users.select("user_id", *_COUNT_COLUMNS), centroids, "segment"
    )
    segment_mean = lit(means)[col("segment")]
    squared_diffs = [
        (log1p(name) - segment_mean[axis]) ** 2
        for axis, name in enumerate(_COUNT_COLUMNS)
    ]
    return assigned.drop("away").withColumn("distance", sqrt(sum(squared_diffs)))


def _run_kmeans(
    points: DataFrame, centroids: Centroids, convergence_ratio: float
) -> tuple[Centroids, Centroids]:
    """Run Lloyd's algorithm and return the centroids used for assignment and the segment means."""
    unchanged_users = when(col("segment") == col("earlier"), col("users")).otherwise(0)
    aggregates = (
        _weighted_centroid(),
        F.sum("users").alias("users"),
        F.sum(unchanged_users).alias("stayed"),
    )
    prev_centroids = None
    while True:
        assigned = _with_nearest_centroid(
            points, prev_centroids or centroids, "earlier"
        )
        assigned = _with_nearest_centroid(assigned, centroids, "segment")
        stats = assigned.groupBy("segment").agg(*aggregates).collect()
        if prev_centroids and sum(r.stayed for r in stats) >= convergence_ratio * sum(
            r.users for r in stats
        ):
            return prev_centroids, centroids

        means = {row["segment"]: row["mean"] for row in stats}
        empty_segments = [
            segment for segment in range(len(centroids)) if segment not in means
        ]
        prev_centroids = centroids
        if empty_segments and (farthest := _farthest_point(assigned)):
            means[empty_segments[0]], prev_centroids = farthest, None
        centroids = [
            means.get(segment, centroid) for segment, centroid in enumerate(centroids)
        ]


def _farthest_point(assigned: DataFrame) -> list[float] | None:
    """Return the farthest point to reseed an empty segment, or None if all lie on their centroids."""
    candidates = assigned.filter(col("away") > _DISTANCE_EPSILON)
    (farthest,) = candidates.agg(
        F.max(struct("away", array(*_feature_columns())))
    ).first()
    return farthest and farthest[1]


def _rank_bucket(k: int) -> Column:
    """Map a rank to one of k buckets whose sizes differ by at most one user, larger buckets first."""
    size = integer_divide(col("rank_overall"), k)
    remainder = col("rank_overall") % k
    upper_bounds = [
        size * bucket + least(remainder, lit(bucket)) for bucket in range(1, k + 1)
    ]
    return sum((col("rank") > bound).cast("int") for bound in upper_bounds)


def _feature_columns() -> list[Column]:
    return [log1p(name) for name in _COUNT_COLUMNS]


def _weighted_centroid() -> Column:
    return array(
        *[F.sum(x * col("users")) / F.sum("users") for x in _feature_columns()]
    ).alias("mean")


def _with_nearest_centroid(
    points: DataFrame, centroids: Centroids, output_col: str
) -> DataFrame:
    """Add the index of the nearest centroid as `output_col` and its squared distance as `away`."""
    distance_exprs = [
        " + ".join(
            f"pow(log1p({name}) - ({x!r}D), 2)"
            for name, x in zip(_COUNT_COLUMNS, centroid)
        )
        for centroid in centroids
    ]
    nearest = (array_position("distances", array_min("distances")) - 1).cast("int")
    return (
        points.withColumn("distances", array(*map(expr, distance_exprs)))
        .withColumns({output_col: nearest, "away": array_min("distances")})
        .drop("distances")
    )

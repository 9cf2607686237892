"""Anomaly detection for crawlers and shared accounts.

Normal browsing is modelled as a multivariate Gaussian over a few signals. The model is fitted
twice, the second time without the outliers from the first fit, so that they cannot mask themselves
by inflating the covariance. A user's score is their Mahalanobis distance from the fitted model.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bit_count,
    bit_or,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    hour,
    lit,
    log1p,
    sqrt,
    struct,
    when,
    window,
)

from cartwheel.functions.dates import day_of
from cartwheel.functions.events import is_event
from cartwheel.schema import VIEW
from cartwheel.sources.scratch import materialize

# Maps each signal to the anomaly type that an unusually high value suggests.
SIGNALS = {
    "peak_events_per_minute": "crawler",
    "events_per_active_day": "crawler",
    "views_per_other_event": "crawler",
    "hours_per_active_day": "shared_account",
    "active_days": "shared_account",
    "products_seen": "shared_account",
}

# Regularizes the covariance so a tiny deviation in a near-constant signal cannot inflate the distance.
_MIN_VARIANCE = 0.02


@dataclass(frozen=True)
class _Gaussian:
    """A multivariate Gaussian over the log-transformed signals."""

    mean: np.ndarray
    covariance: np.ndarray

    @classmethod
    def fit(cls, users: DataFrame) -> _Gaussian:
        log_signals = [log1p(name) for name in SIGNALS]
        product_means = [array(*[avg(a * b) for b in log_signals]) for a in log_signals]
        moments = users.agg(
            array(*map(avg, log_signals)), array(*product_means)
        ).first()
        mean, second_moment = (
            np.nan_to_num(np.array(moment, float)) for moment in moments
        )
        return cls(
            mean,
            second_moment - np.outer(mean, mean) + _MIN_VARIANCE * np.eye(len(mean)),
        )

    def offsets(self) -> list[Column]:
        return [log1p(name) - mean for name, mean in zip(SIGNALS, self.mean.tolist())]

    def distance(self) -> Column:
        whitening = np.linalg.inv(np.linalg.cholesky(self.covariance)).tolist()
        offsets = self.offsets()
        return sqrt(
            sum(sum(x * w for x, w in zip(offsets, row)) ** 2 for row in whitening)
        )

    def highest_signal(self) -> Column:
        stddevs = np.sqrt(np.diag(self.covariance)).tolist()
        return greatest(
            *[
                struct(
                    (offset / stddev).alias("spreads"),
                    lit(name).alias("name"),
                    lit(SIGNALS[name]).alias("suggests"),
                )
                for name, offset, stddev in zip(SIGNALS, self.offsets(), stddevs)
            ]
        )


def browsing_signals(events: DataFrame) -> DataFrame:
    """Return one row per user with their `event_count` and the `SIGNALS` columns."""
    minute = window("datetime", "1 minute")["start"]
    non_view_count = F.sum("events") - F.sum("views")
    activity_stats = (
        events.withColumn("minute", minute)
        .groupBy("user_id", "minute")
        .agg(count("*").alias("events"), count_if(is_event(VIEW)).alias("views"))
        .groupBy("user_id", day_of("minute"))
        .agg(
            F.sum("events").alias("events"),
            F.sum("views").alias("views"),
            F.max("events").alias("peak"),
            bit_count(bit_or(F.pow(2, hour("minute")).cast("int"))).alias("hours"),
        )
        .groupBy("user_id")
        .agg(
            F.sum("events").alias("event_count"),
            F.max("peak").alias("peak_events_per_minute"),
            avg("events").alias("events_per_active_day"),
            (F.sum("views") / (non_view_count + 1)).alias("views_per_other_event"),
            avg("hours").alias("hours_per_active_day"),
            count("*").alias("active_days"),
        )
    )
    product_counts = events.groupBy("user_id").agg(
        count_distinct("product_id").alias("products_seen")
    )
    return activity_stats.join(product_counts, "user_id")


def unusual_visitor_scores(events: DataFrame, threshold: float = 5.0) -> DataFrame:
    """Return each user's signals, anomaly `score`, and `main_signal` (the one with the top z-score).

    `suspected` is `crawler` or `shared_account` when the score exceeds `threshold` and the main
    signal's z-score exceeds half of it. Users who are outliers only for low activity are not flagged.
    """
    users = materialize(browsing_signals(events), "signals")
    model = _Gaussian.fit(users.filter(_Gaussian.fit(users).distance() <= threshold))
    scored = users.withColumns(
        {"score": model.distance(), "signal": model.highest_signal()}
    )
    is_anomalous = (col("score") > threshold) & (col("signal.spreads") > threshold / 2)
    return scored.select(
        *users.columns,
        "score",
        col("signal.name").alias("main_signal"),
        when(is_anomalous, col("signal.suggests")).alias("suspected"),
    )

"""Predict each user's probability of purchasing in the next four weeks.

User features are computed as of the start of each period. A logistic regression is trained on
earlier periods, whose labels were known by the start of the prediction period.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    count,
    count_if,
    exp,
    explode,
    lit,
    log,
    log1p,
    sqrt,
    when,
)

from cartwheel.functions.dates import epoch_day
from cartwheel.functions.events import is_event
from cartwheel.functions.ratios import coalesce_zero
from cartwheel.models.holdout import HOLDOUT_DAYS, holdout_start
from cartwheel.schema import ADD, PURCHASE
from cartwheel.sources.scratch import materialize

HORIZON_DAYS = 28


def purchase_propensity(
    events: DataFrame, holdout_days: int = HOLDOUT_DAYS, training_periods: int = 4
) -> DataFrame:
    """Return the purchase `probability` and `bought` label for each user seen before the holdout.

    Training uses at most one example per user for each of the `training_periods` four-week periods
    before the holdout (112 days by default). Features cover all earlier history.
    """
    start = holdout_start(events, holdout_days)
    period_starts = [start - HORIZON_DAYS * lag for lag in range(training_periods + 1)]
    examples = materialize(_build_examples(events, period_starts), "examples")
    train_df = examples.filter(col("start") < start).withColumn(
        "label", col("bought").cast("int")
    )
    holdout_df = examples.filter(col("start") == start)

    (base_rate,) = train_df.agg(coalesce_zero(avg("label"))).first()
    if base_rate in (0, 1):
        return holdout_df.select(
            "user_id", lit(base_rate).alias("probability"), "bought"
        )
    train_df = train_df.withColumn("features", array_to_vector("features"))
    model = LogisticRegression(regParam=0.003, maxIter=30, tol=1e-4).fit(train_df)
    return holdout_df.select(
        "user_id", _predict_probability(model).alias("probability"), "bought"
    )


def _predict_probability(model: LogisticRegressionModel) -> Column:
    """Compute the model's predicted probability from the `features` array column.

    Avoids `model.transform`, which sends the model to the executors along with its training summary
    and therefore its session. Spark 4.1 cannot serialize a session once any of its jobs has used an
    `Observation`.
    """
    weights = model.coefficients.toArray().tolist()
    terms = [col("features")[i] * weight for i, weight in enumerate(weights)]
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))


def _build_examples(events: DataFrame, period_starts: Sequence[int]) -> DataFrame:
    """Build point-in-time `features` and a `bought` label per period and previously seen user."""
    user_days = events.groupBy("user_id", epoch_day().alias("day")).agg(
        count("*").alias("events"),
        count_if(is_event(ADD)).alias("adds"),
        count_if(is_event(PURCHASE)).alias("purchases"),
    )
    age_days = col("start") - col("day")

    def log_lookback_sum(value: Column, days: int | None = None) -> Column:
        in_window = age_days.between(1, days) if days else age_days >= 1
        return log1p(F.sum(when(in_window, value).otherwise(0)))

    recency = F.min(when(age_days >= 1, age_days))
    tenure = F.max(age_days)
    features = [
        log(recency),
        sqrt(recency),
        log(tenure),
        *[log_lookback_sum(lit(1), days) for days in (28, 84, None)],
        *[log_lookback_sum(col("purchases"), days) for days in (28, None)],
        log_lookback_sum(col("adds")),
        log_lookback_sum(col("events")),
    ]
    bought = bool_or(age_days.between(1 - HORIZON_DAYS, 0) & (col("purchases") > 0))
    return (
        user_days.repartition("user_id")
        .withColumn("start", explode(lit(list(period_starts))))
        .groupBy("user_id", "start")
        .agg(
            array(*features).alias("features"),
            bought.alias("bought"),
            tenure.alias("tenure"),
        )
        .filter(col("tenure") >= 1)
    )

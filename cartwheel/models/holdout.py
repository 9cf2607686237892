"""Time-based holdout that excludes the last days of a table from training, for evaluation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.dates import epoch_day

HOLDOUT_DAYS = 28


def holdout_start(df: DataFrame, days: int = HOLDOUT_DAYS) -> int:
    """Return the first epoch day of the last `days` days. If `days` is 0, nothing is held out."""
    (last_day,) = df.agg(F.max(epoch_day())).first()
    return (last_day or 0) - days + 1

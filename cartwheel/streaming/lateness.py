"""Allowed lateness for events, and tracking of the rows that exceed it."""

from __future__ import annotations

import logging

from pyspark.sql import Column
from pyspark.sql.functions import datediff

from cartwheel.functions.dates import day_of
from cartwheel.sources.store import Draft, Snapshot

log = logging.getLogger(__name__)

ALLOWED_LATENESS_DAYS = 3


def is_too_late(allowed_lateness_days: int) -> Column:
    """Return a predicate for rows delivered over `allowed_lateness_days` after their event date."""
    return datediff("delivered_on", day_of()) > allowed_lateness_days


def get_late_row_count(snapshot: Snapshot, table: str) -> int:
    """Return the cumulative number of rows that arrived too late for the table."""
    return snapshot.notes.get(f"{table}.late_rows", 0)


def record_late_rows(draft: Draft, table: str, count: int) -> None:
    """Add a batch's late rows to the running count, which is committed with the batch."""
    draft.notes[f"{table}.late_rows"] = get_late_row_count(draft, table) + count
    if count:
        log.warning("%d rows came too late for %s", count, table)

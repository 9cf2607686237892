"""Schemas for the events and orders datasets, and the expected values used in validation."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

TIME_TYPE = "timestamp_ntz"
ID_TYPE = "bigint"
TEXT_TYPE = "string"
MONEY_TYPE = "decimal(18,2)"

# The only timestamp format used in files. Timestamps have no time zone.
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Flag column that CSV readers set when a record has more fields than its header.
EXTRA_FIELDS_FLAG = "_too_long"

# Event names in funnel order, valid pages, and expected value ranges (inclusive).
FUNNEL_STEPS = ("view", "click", "add", "purchase")
VIEW, CLICK, ADD, PURCHASE = FUNNEL_STEPS
PAGES = ("main_page", "search", "catalog", "recommendations", "pdp", "cart")
USER_ID_RANGE = (1, 10000)
PRODUCT_ID_RANGE = (1, 500)
REVENUE_RANGE = (10, 1000)


@dataclass(frozen=True, eq=False)
class Dataset:
    """A dataset schema: the source fields and the derived columns added during loading."""

    name: str
    fields: Mapping[str, str]
    added: Mapping[str, str]
    optional: tuple[str, ...] = ()
    key: str | None = None

    @property
    def columns(self) -> dict[str, str]:
        """Mapping of column name to data type for the stored table."""
        return {**self.fields, **self.added}

    @property
    def required_fields(self) -> list[str]:
        """Source fields that a row must have to be loaded."""
        return [name for name in self.fields if name not in self.optional]

    @property
    def required_columns(self) -> list[str]:
        """Non-nullable columns of the stored table."""
        return [*self.required_fields, *self.added]


EVENTS = Dataset(
    name="events",
    fields={
        "datetime": TIME_TYPE,
        "user_id": ID_TYPE,
        "event_name": TEXT_TYPE,
        "page": TEXT_TYPE,
        "product_id": ID_TYPE,
        "order_id": ID_TYPE,
    },
    added={"month": "int", "weekday": TEXT_TYPE},
    optional=("product_id", "order_id"),
)

ORDERS = Dataset(
    name="orders",
    fields={
        "datetime": TIME_TYPE,
        "user_id": ID_TYPE,
        "product_id": ID_TYPE,
        "order_id": ID_TYPE,
        "revenue": MONEY_TYPE,
    },
    added={"month": "int", "weekday": TEXT_TYPE, "average_revenue_for_month": "double"},
    key="order_id",
)

DATASETS = (EVENTS, ORDERS)

# A list of user IDs, e.g. for erasure requests.
ACCOUNTS = Dataset(name="accounts", fields={"user_id": ID_TYPE}, added={})

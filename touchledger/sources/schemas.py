"""Table definitions. Every read uses an explicit schema, never schema inference."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Table:
    """A table's name, column types and constraints.

    Every column not in `optional` is required. `replaced_by` is the upsert key when that is only part of the
    primary key: all rows that share its values are replaced together.
    """

    name: str
    types: Mapping[str, str]
    key: tuple[str, ...]
    optional: tuple[str, ...] = ()
    replaced_by: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def required(self) -> list[str]:
        return [name for name in self.types if name not in self.optional]

    @property
    def replacement_key(self) -> list[str]:
        return list(self.replaced_by or self.key)

    def schema(self, *columns: str) -> str:
        """Return the DDL schema string for the given columns, or for all columns by default."""
        return ", ".join(
            f"`{name}` {self.types[name]}" for name in columns or self.types
        )

    def conform(self, df: DataFrame) -> DataFrame:
        """Select this table's columns from `df` in schema order and cast them to their declared types."""
        return df.selectExpr(
            *(
                f"CAST(`{name}` AS {data_type}) AS `{name}`"
                for name, data_type in self.types.items()
            )
        )

    def single_row(
        self, spark: SparkSession, values: Mapping[str, object]
    ) -> DataFrame:
        literals = (F.lit(values[name]).alias(name) for name in self.types)
        return self.conform(spark.range(1, numPartitions=1).select(*literals))

    def empty(self, spark: SparkSession) -> DataFrame:
        return self.conform(
            spark.range(1).selectExpr(*(f"NULL AS `{name}`" for name in self.types))
        ).limit(0)


@dataclass(frozen=True, kw_only=True)
class Feed(Table):
    """Unvalidated deliveries for a target table. For a given key, the highest `delivery_id` is the latest."""

    target: Table

    @classmethod
    def of(cls, name: str, target: Table) -> Feed:
        types = {"delivery_id": "bigint", "arrived_at": "timestamp", **target.types}
        return cls(name, types, ("delivery_id",), target.optional, target=target)

    @property
    def quarantine(self) -> Table:
        """The table of rejected deliveries, where `rejected_for` names the missing column."""
        types = {**self.types, "rejected_for": "string"}
        return Table(
            f"{self.name}_quarantine", types, self.key, tuple(self.target.columns)
        )

    @property
    def applied(self) -> Table:
        """The table that tracks the highest merged `delivery_id` for each target key."""
        types = {name: self.types[name] for name in (*self.target.key, "delivery_id")}
        return Table(f"{self.name}_applied", types, self.target.key)


SESSIONS = Table(
    "session_sources",
    {
        "session_id": "string",
        "user_id": "string",
        "event_date": "string",
        "event_time": "string",
        "channel_name": "string",
        "holder_engagement": "int",
        "closer_engagement": "int",
        "impression_interaction": "int",
    },
    key=("session_id",),
)

COSTS = Table(
    "session_costs",
    {"session_id": "string", "cost": "double"},
    key=("session_id",),
    optional=("cost",),
)

CONVERSIONS = Table(
    "conversions",
    {
        "conv_id": "string",
        "user_id": "string",
        "conv_date": "string",
        "conv_time": "string",
        "revenue": "double",
    },
    key=("conv_id",),
)

# `ihc` is the session's share of the credit for the conversion.
WEIGHTS = Table(
    "attribution_customer_journey",
    {"conv_id": "string", "session_id": "string", "ihc": "double"},
    key=("conv_id", "session_id"),
    replaced_by=("conv_id",),
)

REPORT = Table(
    "channel_reporting",
    {
        "channel_name": "string",
        "date": "string",
        "cost": "double",
        "ihc": "double",
        "ihc_revenue": "double",
    },
    key=("channel_name", "date"),
)

# Touchpoint-level detail for the channel report.
TOUCHPOINTS = Table(
    "attributed_touchpoints",
    {
        "conv_id": "string",
        "session_id": "string",
        "channel_name": "string",
        "date": "string",
        "revenue": "double",
        "ihc": "double",
        "ihc_revenue": "double",
    },
    key=("conv_id", "session_id"),
)

# One row per logged scorer request attempt. Status and body are both null on a timeout.
REPLIES = Table(
    "scorer_responses",
    {
        "response_id": "bigint",
        "request_id": "bigint",
        "attempt": "int",
        "received_at": "timestamp",
        "conversion_ids": "array<string>",
        "http_status": "int",
        "body": "string",
    },
    key=("response_id",),
    optional=("http_status", "body"),
)

# Users assigned to a channel's holdout or treatment group during a test. The start is inclusive and the end exclusive.
HOLDOUTS = Table(
    "holdout_assignments",
    {
        "assignment_id": "bigint",
        "user_id": "string",
        "channel_name": "string",
        "starts_at": "timestamp",
        "ends_at": "timestamp",
        "withheld": "boolean",
    },
    key=("assignment_id",),
)

SESSION_FEED = Feed.of("session_feed", SESSIONS)
CONVERSION_FEED = Feed.of("conversion_feed", CONVERSIONS)
COST_FEED = Feed.of("cost_feed", COSTS)

INPUT_TABLES = (SESSIONS, COSTS, CONVERSIONS)
CORE_TABLES = (*INPUT_TABLES, WEIGHTS, REPORT)
FEEDS = (SESSION_FEED, COST_FEED, CONVERSION_FEED)

"""Decode, validate and route topic messages."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskloom.functions import parsing
from riskloom.operators.events import UNKNOWN_AUTHOR
from riskloom.operators.keyed import first_per_key
from riskloom.settings import MARKET_TOPIC, NEWS_TOPIC
from riskloom.sources.schemas import BARS, NEWS, TOPIC_MESSAGES, TableSpec

MESSAGE_KEY_COLUMNS = list(TOPIC_MESSAGES.keys)
ARRIVAL_ORDER = ("arrived_at", "partition_no", "offset_no")
IGNORED = "ignored"
REJECTION_REASONS = ("malformed", "missing_field", "null_key", "bad_value", "too_long")

# Maximum string lengths accepted by the bronze tables, in code points.
MAX_LENGTHS = {"ticker": 10, "url": 500, "source": 100, "author": 200}

_PARSERS = {
    "double": parsing.parse_decimal,
    "bigint": parsing.parse_integer,
    "date": parsing.parse_date,
    "timestamp_ntz": parsing.parse_clock_time,
}
# How Spark's JSON reader returns a quoted and an unquoted NaN, respectively. Both indicate a missing price.
_NAN_LITERALS = ("NaN", '"NaN"')


@dataclass(frozen=True)
class Route:
    """Maps a topic to its target table. Messages must contain every column except ``id`` and those with a default.

    ``event_time`` is the name of the field that holds the message's event time.
    """

    topic: str
    table: TableSpec
    event_time: str
    defaults: Mapping[str, str] = field(default_factory=dict)

    def field_types(self) -> dict[str, str]:
        """Return the Spark SQL type of each message field."""
        schema = StructType.fromDDL(self.table.schema)
        return {
            column.name: column.dataType.simpleString()
            for column in schema
            if column.name != "id"
        }


NEWS_ROUTE = Route(
    NEWS_TOPIC, NEWS, "published_at", defaults={"author": UNKNOWN_AUTHOR}
)
BAR_ROUTE = Route(MARKET_TOPIC, BARS, "date")
ROUTES = (NEWS_ROUTE, BAR_ROUTE)


def validate_messages(
    messages_df: DataFrame, routes: Sequence[Route] = ROUTES
) -> DataFrame:
    """Add a typed struct column per route, named after its table, and a ``reason`` that is null for valid messages."""
    # Pass the map through explode so that downstream filters don't re-parse the JSON for each predicate.
    decoded_df = messages_df.withColumn(
        "_fields", F.explode(F.array(parsing.parse_json_object(F.col("value"))))
    )
    typed_df = decoded_df.withColumns(
        {
            route.table.name: F.when(
                F.col("topic") == route.topic, _build_typed_struct(route)
            )
            for route in routes
        }
    )
    reason = F.lit(IGNORED)
    for route in routes:
        reason = F.when(
            F.col("topic") == route.topic, _rejection_reason(route)
        ).otherwise(reason)
    return typed_df.withColumn("reason", reason).drop("_fields")


def _build_typed_struct(route: Route) -> Column:
    typed_columns = []
    for name, data_type in route.field_types().items():
        raw_value = F.col(f"_fields.{name}")
        if name in route.defaults:
            raw_value = F.when(
                F.map_contains_key("_fields", name), raw_value
            ).otherwise(route.defaults[name])
        typed_columns.append(
            (
                _PARSERS[data_type](raw_value) if data_type in _PARSERS else raw_value
            ).alias(name)
        )
    return F.struct(*typed_columns)


def _rejection_reason(route: Route) -> Column:
    types = route.field_types()
    raw_values = {name: F.col(f"_fields.{name}") for name in types}
    required_fields = F.lit([name for name in types if name not in route.defaults])

    def is_unparseable(name: str) -> Column:
        has_value = (
            ~raw_values[name].isin(*_NAN_LITERALS)
            if types[name] == "double"
            else raw_values[name].isNotNull()
        )
        return F.isnull(f"{route.table.name}.{name}") & has_value

    null_key_checks = [raw_values[name].isNull() for name in route.table.keys]
    bad_value_checks = [
        is_unparseable(name) for name in types if types[name] in _PARSERS
    ]
    too_long_checks = [
        F.length(raw_values[name]) > MAX_LENGTHS[name]
        for name in types
        if name in MAX_LENGTHS
    ]
    return (
        F.when(F.isnull("_fields"), "malformed")
        .when(
            F.exists(
                required_fields, lambda name: ~F.map_contains_key("_fields", name)
            ),
            "missing_field",
        )
        .when(reduce(or_, null_key_checks), "null_key")
        .when(reduce(or_, bad_value_checks), "bad_value")
        .when(reduce(or_, too_long_checks), "too_long")
    )


def get_valid_rows(validated_df: DataFrame, route: Route) -> DataFrame:
    """Return the typed rows of a route's valid messages, with their topic, partition, offset and arrival time."""
    valid_df = validated_df.filter(F.isnull("reason") & (F.col("topic") == route.topic))
    return valid_df.select(*MESSAGE_KEY_COLUMNS, "arrived_at", f"{route.table.name}.*")


def get_first_arrivals(validated_df: DataFrame, route: Route) -> DataFrame:
    """Return the earliest valid row for each key of a route's table."""
    return first_per_key(
        get_valid_rows(validated_df, route), route.table.keys, *ARRIVAL_ORDER
    )


def get_rejected_messages(validated_df: DataFrame) -> DataFrame:
    """Return the distinct invalid messages with their raw value and rejection reason."""
    return (
        validated_df.filter(F.col("reason") != IGNORED)
        .select(*MESSAGE_KEY_COLUMNS, "arrived_at", "value", "reason")
        .distinct()
    )


def classify_outcomes(
    validated_df: DataFrame, stored_dfs: Sequence[DataFrame]
) -> DataFrame:
    """Label each distinct message as stored (if in ``stored_dfs``), duplicate, ignored, or by its rejection reason."""
    message_keys = [*MESSAGE_KEY_COLUMNS, "arrived_at"]
    flagged_df = validated_df.select(
        *message_keys, "reason", F.lit(False).alias("stored")
    )
    for stored_df in stored_dfs:
        flagged_df = flagged_df.unionByName(
            stored_df.select(*message_keys, F.lit(True).alias("stored")),
            allowMissingColumns=True,
        )
    valid_outcome = F.when(F.bool_or("stored"), "stored").otherwise("duplicate")
    return (
        flagged_df.groupBy(*message_keys, "reason")
        .agg(F.coalesce("reason", valid_outcome).alias("outcome"))
        .drop("reason")
    )


def arrival_hour() -> Column:
    """Return ``arrived_at`` truncated to the hour, aliased as ``hour_start``."""
    # Unlike date_trunc, this doesn't convert through the session time zone.
    timestamp_parts = (
        "year(arrived_at), month(arrived_at), day(arrived_at), hour(arrived_at), 0, 0"
    )
    return F.expr(f"make_timestamp_ntz({timestamp_parts})").alias("hour_start")


def count_deliveries(messages_df: DataFrame) -> DataFrame:
    """Return each distinct message with its arrival hour, payload size and delivery count."""
    grouped = messages_df.groupBy(
        *MESSAGE_KEY_COLUMNS, arrival_hour(), F.octet_length("value").alias("bytes")
    )
    return grouped.agg(F.count("*").alias("deliveries"))


def hourly_activity(deliveries_df: DataFrame) -> DataFrame:
    """Aggregate delivery counts into traffic per topic partition and hour. A message may appear in multiple input rows."""
    per_message_df = deliveries_df.groupBy(
        *MESSAGE_KEY_COLUMNS, "hour_start", "bytes"
    ).agg((F.sum("deliveries") - 1).alias("repeats"))
    return per_message_df.groupBy("topic", "partition_no", "hour_start").agg(
        F.count("*").alias("messages"),
        F.sum("repeats").alias("redeliveries"),
        F.zeroifnull(F.sum("bytes")).alias("payload_bytes"),
        F.min("offset_no").alias("first_offset"),
        F.max("offset_no").alias("last_offset"),
    )

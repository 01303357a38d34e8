"""Stateless load jobs that parse messages, drop incomplete records and append the rest.

The transformations require no shuffle and work on both batch and streaming DataFrames.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    isnull,
    length,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from trendweir.functions.json_text import parse_message, payload_text
from trendweir.functions.numbers import is_count, safe_divide, to_count
from trendweir.operators.records import parse_messages
from trendweir.operators.rows import expand_struct, filter_not_null
from trendweir.plans.feeds import label_categories
from trendweir.schemas import COUNTERS, MESSAGE, TRENDING_PAYLOAD, VIDEO_PAYLOAD
from trendweir.sources.scratch import cached
from trendweir.sources.warehouse import Warehouse
from trendweir.streaming.jobs import AppendJob, StreamJob

ACCEPTED_TABLE = "accepted_video_messages"
BACKFILL_TABLE = "video_engagement_backfill"


def video_engagement(
    messages: DataFrame, integer_type: str = "int", keep: Sequence[str] = ()
) -> DataFrame:
    """Return complete video records, with likes per view as `engagement_rate`.

    A message is dropped as incomplete if a counter is hidden or overflows `integer_type`. `keep`
    lists the message columns to pass through.
    """
    return _parse_with_engagement_rate(
        parse_messages(messages, VIDEO_PAYLOAD), integer_type, keep
    )


def trending_feed(
    messages: DataFrame, integer_type: str = "int", keep: Sequence[str] = ()
) -> DataFrame:
    """Return complete trending records with their category label (null for unknown categories)."""
    parsed_df = parse_messages(messages, TRENDING_PAYLOAD)
    return label_categories(
        _parse_complete_records(parsed_df, TRENDING_PAYLOAD, integer_type, keep)
    )


def backfill_engagement(messages: DataFrame, warehouse: Warehouse) -> None:
    """Overwrite the backfill table from a batch read of an entire topic, using 64-bit counters.

    `recovered` flags the rows that the 32-bit stream drops on overflow: the most viewed videos.
    """
    engagement_df = video_engagement(messages, "long", keep=["message_id"])
    has_overflow = greatest(*(col(name).try_cast("int").isNull() for name in COUNTERS))
    warehouse.replace(
        BACKFILL_TABLE, engagement_df.withColumn("recovered", has_overflow)
    )


def screen_video_messages(messages: DataFrame) -> DataFrame:
    """Parse and validate each message, recording why `video_engagement` would drop it.

    `reason` is null for valid messages, and `field_name` is the first field that failed validation.
    """
    payload = parse_message(payload_text(col("value")), VIDEO_PAYLOAD)
    payloads_df = messages.withColumn("payload", payload)
    parsed_df = expand_struct(
        payloads_df.withColumn("unreadable", isnull("payload")), "payload"
    )

    checks = {
        "missing_field": _first_invalid_field(VIDEO_PAYLOAD.names, isnull),
        "bad_counter": _first_invalid_field(COUNTERS, lambda column: ~is_count(column)),
        "overflow": _first_invalid_field(
            COUNTERS, lambda column: to_count(column).isNull()
        ),
    }
    reason = when(zeroifnull(length("value")) == 0, "empty")
    reason = reason.when(col("unreadable"), "not_object")
    for check_name in checks:
        reason = reason.when(col(check_name).isNotNull(), check_name)
    error_columns = {
        "reason": reason,
        "field_name": when(~col("unreadable"), coalesce(*checks)),
    }
    return (
        parsed_df.withColumns(checks)
        .withColumns(error_columns)
        .drop("unreadable", *checks)
    )


class QuarantineJob(StreamJob):
    """Quarantines rejected messages with their raw payload; appends the rest to `ACCEPTED_TABLE`."""

    def store(self, warehouse: Warehouse, batch_df: DataFrame, batch: str) -> bool:
        is_rejected = col("reason").isNotNull()
        with cached(batch_df):
            accepted_df = _parse_with_engagement_rate(
                batch_df.filter(~is_rejected), "int", keep=["message_id"]
            )
            warehouse.append(ACCEPTED_TABLE, accepted_df, batch)
            rejected_df = batch_df.filter(is_rejected).select(
                *MESSAGE.names, "reason", "field_name"
            )
            return warehouse.append(self.table, rejected_df, batch)


def _parse_with_engagement_rate(
    parsed_df: DataFrame, integer_type: str, keep: Sequence[str]
) -> DataFrame:
    complete_df = _parse_complete_records(parsed_df, VIDEO_PAYLOAD, integer_type, keep)
    return complete_df.withColumn(
        "engagement_rate", safe_divide(col("likes"), col("views"))
    )


def _parse_complete_records(
    parsed_df: DataFrame,
    payload_schema: StructType,
    integer_type: str,
    keep: Sequence[str],
) -> DataFrame:
    typed_df = parsed_df.withColumns(
        {name: to_count(col(name), integer_type) for name in COUNTERS}
    )
    return filter_not_null(typed_df, payload_schema.names).select(
        *keep, *payload_schema.names
    )


def _first_invalid_field(
    field_names: Sequence[str], is_invalid: Callable[[Column], Column]
) -> Column:
    return coalesce(*(when(is_invalid(col(name)), name) for name in field_names))


ENGAGEMENT_LOAD = AppendJob("video_engagement", video_engagement)
TRENDING_LOAD = AppendJob("trending_feed", trending_feed)
VIDEO_QUARANTINE = QuarantineJob("rejected_video_messages", screen_video_messages)

"""Encode and decode the JSON bodies of live topic messages, and report on their delivery.

A message is identified by its partition and offset. Rows with the same partition and offset are redeliveries.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motorlake.functions.evaluation import evaluate_once
from motorlake.functions.numbers import WORD_BITS, floor_div, is_finite, single_bit_mask
from motorlake.functions.times import HOUR_MS, MINUTE_MS, floor_ms
from motorlake.operators.joins import bloom_prefilter
from motorlake.operators.ordered import SkewAwareWindow, agg_preceding
from motorlake.schemas import MESSAGE_BODY_SCHEMA, READINGS_SCHEMA
from motorlake.sources.staging import stage

ENVELOPE_COLUMNS = ("msg_time", "msg_offset", "msg_partition")
BODY_FIELD_BY_COLUMN = dict(zip(READINGS_SCHEMA.names, MESSAGE_BODY_SCHEMA.names))


def encode(readings: DataFrame) -> DataFrame:
    """Serialize each reading to a ``body``: a UTF-8 JSON object with all five fields, including nulls."""
    payload = F.struct(
        *(F.col(column).alias(field) for column, field in BODY_FIELD_BY_COLUMN.items())
    )
    return readings.select(
        F.to_json(payload, {"ignoreNullFields": "false"}).cast("binary").alias("body")
    )


def decode(messages: DataFrame) -> DataFrame:
    """Parse each message body and prepend the five reading columns. Supports batch and streaming input.

    Missing or mistyped fields are null. If the body is not a JSON object, all five columns are null.
    """
    parsed = F.from_json(
        F.col("body").cast("string"),
        MESSAGE_BODY_SCHEMA,
        {"allowNonNumericNumbers": "false"},
    )
    fields = (
        F.col("_parsed")[field].alias(column)
        for column, field in BODY_FIELD_BY_COLUMN.items()
    )
    return messages.withColumn("_parsed", evaluate_once(parsed)).select(
        *fields, *messages.columns
    )


def is_complete() -> Column:
    """Return whether a decoded message has a non-null device, event time, channel and value."""
    return F.expr(
        "device_id IS NOT NULL AND event_ms IS NOT NULL AND pid IS NOT NULL AND value IS NOT NULL"
    )


def distinct_readings(messages: DataFrame) -> DataFrame:
    """Return the distinct complete readings with finite values, ignoring the envelope columns."""
    return (
        decode(messages)
        .filter(is_complete() & is_finite("value"))
        .select(*READINGS_SCHEMA.names)
        .distinct()
    )


def get_dead_letters(messages: DataFrame) -> DataFrame:
    """Return the distinct messages without a complete reading, with their original ``body`` and a ``reason``."""
    body_bytes = F.zeroifnull(F.octet_length("body"))
    reason = (
        F.when(body_bytes == 0, "empty")
        .when(F.json_object_keys(F.col("body").cast("string")).isNull(), "malformed")
        .when(F.isnull("device_id"), "no_device")
        .when(F.isnull("event_ms"), "no_time")
        .when(F.isnull("pid"), "no_pid")
        .otherwise("no_value")
    )
    invalid = decode(messages).filter(~is_complete())
    columns = (
        "msg_partition",
        "msg_offset",
        "msg_time",
        reason.alias("reason"),
        body_bytes.alias("body_bytes"),
        "body",
    )
    return invalid.select(*columns).distinct()


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Return the offset ranges missing between delivered messages in each topic partition."""
    ranges = stage(_get_delivered_offset_ranges(messages))
    window = SkewAwareWindow(ranges, ["msg_partition"], [F.col("first_offset")])
    with_previous = window.scan(
        ranges, lower=agg_preceding(F.max, F.struct("last_offset", "last_time"))
    )
    return with_previous.filter(
        "try_add(lower.last_offset, 1) < first_offset"
    ).selectExpr(
        "msg_partition",
        "lower.last_offset + 1 AS first_missing",
        "first_offset - 1 AS last_missing",
        "first_offset - lower.last_offset - 1 AS missing_messages",
        "lower.last_time AS time_before",
        "first_time AS time_after",
    )


def lateness_report(messages: DataFrame) -> DataFrame:
    """Report deliveries, distinct messages and event-to-arrival lag per UTC arrival hour."""
    arrival = F.col("arrival_ms")
    event = F.col("event_ms")
    decoded = decode(messages).withColumn("arrival_ms", F.unix_millis("msg_time"))
    delivery_counts = decoded.groupBy(
        "msg_partition", "msg_offset", arrival, event
    ).count()
    return delivery_counts.groupBy(
        F.timestamp_millis(floor_ms(arrival, HOUR_MS)).alias("arrival_hour")
    ).agg(
        F.sum("count").alias("deliveries"),
        F.count("*").alias("messages"),
        F.count_if(event.isNull()).alias("untimed"),
        F.count_if(event > arrival).alias("early"),
        F.count_if(event.between(arrival - MINUTE_MS, arrival)).alias("within_minute"),
        F.count_if(event.between(arrival - HOUR_MS, arrival - MINUTE_MS - 1)).alias(
            "within_hour"
        ),
        F.count_if(event < arrival - HOUR_MS).alias("later"),
        F.max(F.try_subtract(arrival, event)).alias("max_lag_ms"),
    )


def _get_delivered_offset_ranges(messages: DataFrame) -> DataFrame:
    """Return contiguous, possibly overlapping offset ranges that cover all delivered offsets.

    Nearly every block of 64 offsets is complete, which a bitmask detects before any shuffle. A complete block becomes
    one range. Only messages in incomplete blocks become single-offset ranges.
    """
    offset = F.col("msg_offset")
    with_block = messages.withColumn("block", floor_div(offset, WORD_BITS))
    block_key = ["msg_partition", "block"]
    bounds = (
        F.min(offset).alias("first_offset"),
        F.min_by("msg_time", offset).alias("first_time"),
        F.max(offset).alias("last_offset"),
        F.max_by("msg_time", offset).alias("last_time"),
    )
    is_full_block = F.bit_count(F.bit_or(single_bit_mask(offset))) == WORD_BITS
    blocks = with_block.groupBy(*block_key).agg(
        *bounds, is_full_block.alias("complete")
    )
    single_offsets = (
        bloom_prefilter(with_block, blocks.filter("NOT complete"), block_key)
        .groupBy("msg_partition", offset)
        .agg(*bounds)
    )
    return single_offsets.drop("msg_offset").unionByName(
        blocks.filter("complete").drop("block", "complete")
    )

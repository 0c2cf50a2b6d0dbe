"""Shop transactions, sent as one JSON object per broker message."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tracklake.functions.payloads import with_parsed_json
from tracklake.functions.text import is_non_empty
from tracklake.functions.times import (
    HOUR_SECONDS,
    era_columns,
    parse_timestamp,
    utc_hour,
)
from tracklake.schemas import TRANSACTION_SCHEMA

POSITION_COLUMNS = ["log_shard", "log_offset"]
STATE_COLUMNS = ["user_id", "status", "amount", "currency"]
PAYMENT_COLUMNS = [
    "transaction_id",
    "timestamp",
    "currency",
    "transaction_type",
    "amount",
]
HOURLY_KEY = ["hour_start", "currency", "transaction_type"]
LATE_AFTER_MICROS = HOUR_SECONDS * 1_000_000


def _decode_fields(messages: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Parse only ``fields`` from the JSON payload, adding a ``readable`` flag for parse success."""
    schema = StructType([TRANSACTION_SCHEMA[name] for name in fields])
    return with_parsed_json(messages, "value", schema, "body").select(
        *messages.columns, "body.*", F.col("body").isNotNull().alias("readable")
    )


def _decode_with_timestamp(messages: DataFrame, fields: Sequence[str]) -> DataFrame:
    return _decode_fields(messages, fields).withColumn(
        "timestamp", parse_timestamp("timestamp")
    )


def decode_raw_messages(messages: DataFrame) -> DataFrame:
    """Return each message's shard, offset and payload fields, leaving the timestamp as a string.

    All payload fields are null for a malformed message.
    """
    return _decode_fields(messages, TRANSACTION_SCHEMA.names).select(
        *POSITION_COLUMNS, *TRANSACTION_SCHEMA.names
    )


def with_era(transactions: DataFrame) -> DataFrame:
    """Parse the timestamp and add year and era columns."""
    parsed = transactions.withColumn("timestamp", parse_timestamp("timestamp"))
    return parsed.withColumns(era_columns("timestamp"))


def audit_messages(messages: DataFrame) -> DataFrame:
    """Count missing, malformed, late and duplicate messages and invalid timestamps per shard.

    Duplicates are detected by SHA-256 digest to avoid shuffling payloads.
    """
    delay_micros = F.unix_micros("logged_at") - F.unix_micros("timestamp")
    digest = F.when(F.col("readable"), F.unhex(F.sha2("value", 256)))
    return (
        _decode_with_timestamp(messages, ["timestamp"])
        .withColumn("digest", digest)
        .groupBy("log_shard")
        .agg(
            F.count("*").alias("n_messages"),
            F.expr("max(log_offset) - min(log_offset) + 1 - count(*)").alias(
                "n_missing"
            ),
            F.expr("count_if(NOT readable)").alias("n_unreadable"),
            F.expr("count_if(readable AND timestamp IS NULL)").alias("n_bad_time"),
            F.count_if(delay_micros > LATE_AFTER_MICROS).alias("n_late"),
            F.expr("count_if(readable) - count(DISTINCT digest)").alias("n_resent"),
        )
    )


def _is_valid() -> Column:
    return is_non_empty("transaction_id") & F.col("timestamp").isNotNull()


def invalid_messages(messages: DataFrame) -> DataFrame:
    """Return the raw messages that lack a transaction id or a valid timestamp."""
    decoded = _decode_with_timestamp(messages, ["transaction_id", "timestamp"])
    return decoded.filter(~_is_valid()).select(messages.columns)


def latest_states(messages: DataFrame) -> DataFrame:
    """Return the latest state and message count of each transaction, ignoring invalid messages."""
    latest_state = F.max(
        F.struct("timestamp", "logged_at", *POSITION_COLUMNS, *STATE_COLUMNS)
    )
    return (
        _decode_with_timestamp(
            messages, ["transaction_id", "timestamp", *STATE_COLUMNS]
        )
        .filter(_is_valid())
        .groupBy("transaction_id")
        .agg(latest_state.alias("newest"), F.count("*").alias("n_messages"))
        .select("transaction_id", "newest.*", "n_messages")
        .drop("logged_at", *POSITION_COLUMNS)
    )


def completed_payments(messages: DataFrame) -> DataFrame:
    """Select the columns that identify a payment from valid messages with status ``completed``."""
    decoded = _decode_with_timestamp(messages, [*PAYMENT_COLUMNS, "status"])
    return decoded.filter(_is_valid() & (F.col("status") == "completed")).select(
        PAYMENT_COLUMNS
    )


def hourly_totals(payments: DataFrame) -> DataFrame:
    """Aggregate payment count and total amount by hour, currency and transaction type."""
    return (
        payments.withColumn("hour_start", utc_hour("timestamp"))
        .groupBy(*HOURLY_KEY)
        .agg(
            F.count("*").alias("n_transactions"), F.sum("amount").alias("total_amount")
        )
    )

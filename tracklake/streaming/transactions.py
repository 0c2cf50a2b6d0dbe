"""Streaming queries over the transaction feed, read from the broker or replayed from its log table."""

from pyspark.sql import DataFrame, SparkSession

from tracklake.plans import transactions
from tracklake.sources import broker
from tracklake.streaming.repeats import deduplicate_stream
from tracklake.streaming.runner import Running, append_parquet, upsert_aggregate


def ingest_messages(
    messages: DataFrame,
    output_path: str,
    by_era: bool = True,
    interval: str | None = None,
) -> Running:
    """Append decoded messages to Parquet, partitioned by era or unpartitioned with string timestamps."""
    decoded = transactions.decode_raw_messages(messages)
    if not by_era:
        return append_parquet(decoded, output_path, interval)
    return append_parquet(
        transactions.with_era(decoded), output_path, interval, ["periode_30_ans"]
    )


def consume_topic(
    spark: SparkSession,
    bootstrap_servers: str,
    output_path: str,
    topic: str = broker.TRANSACTION_TOPIC,
    interval: str | None = None,
) -> Running:
    """Ingest a broker topic from its earliest offset, or resume from the last checkpoint."""
    return ingest_messages(
        broker.as_messages(broker.subscribe(spark, bootstrap_servers, topic)),
        output_path,
        interval=interval,
    )


def maintain_latest_states(
    messages: DataFrame,
    output_path: str,
    quarantine_path: str,
    interval: str | None = None,
) -> Running:
    """Upsert each transaction's latest state and quarantine invalid messages."""
    states_query = upsert_aggregate(
        transactions.latest_states(messages), ["transaction_id"], output_path, interval
    )
    return states_query.alongside(
        append_parquet(
            transactions.invalid_messages(messages), quarantine_path, interval
        )
    )


def maintain_hourly_totals(
    messages: DataFrame, output_path: str, interval: str | None = None
) -> Running:
    """Deduplicate completed payments and upsert their hourly totals."""
    payments = deduplicate_stream(
        transactions.completed_payments(messages), transactions.PAYMENT_COLUMNS
    )
    totals = transactions.hourly_totals(payments)
    return upsert_aggregate(totals, transactions.HOURLY_KEY, output_path, interval)

"""Jobs that process the shop's transaction feed, replayed from its log table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, StructType

from tracklake.jobs.landing import ERA_SQL
from tracklake.jobs.responses import JSON_FIELD_SQL
from tracklake.plans.transactions import audit_messages
from tracklake.schemas import TRANSACTION_SCHEMA
from tracklake.scratch import resolve_output_root
from tracklake.sources.tables import read_table, stream_table
from tracklake.streaming import transactions


def _field_sql(path: str, data_type: DataType) -> str:
    if not isinstance(data_type, StructType):
        return JSON_FIELD_SQL[data_type].format(path)
    nested_fields_sql = ", ".join(
        f"{f.name} := {_field_sql(f'{path}.{f.name}', f.dataType)}" for f in data_type
    )
    return f"if(json_type(doc, '$.{path}') = 'OBJECT', struct_pack({nested_fields_sql}), NULL)"


_FIELDS_SQL = ", ".join(
    f'{_field_sql(f.name, f.dataType)} AS "{f.name}"' for f in TRANSACTION_SCHEMA
)
_DECODED_MESSAGES_SQL = f"""
SELECT * EXCLUDE (doc), coalesce(json_type(doc) = 'OBJECT', false) AS readable, {_FIELDS_SQL}
FROM (SELECT *, try_cast(try(decode(value)) AS JSON) AS doc FROM transaction_log)
"""
_LOCAL_TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?"
_TIMESTAMPED_MESSAGES_SQL = rf"""
SELECT * REPLACE (try_cast(CASE
    WHEN regexp_full_match(timestamp, '{_LOCAL_TIMESTAMP_PATTERN}') THEN timestamp || 'Z'
    WHEN regexp_full_match(timestamp, '{_LOCAL_TIMESTAMP_PATTERN}(Z|[+-]\d\d(:?\d\d)?)') THEN timestamp
    END AS TIMESTAMPTZ) AS timestamp)
FROM ({_DECODED_MESSAGES_SQL})
"""


def ingest_transactions(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Decode the transaction feed and stream it to bronze, partitioned by 30-year era."""
    messages_df = stream_table(spark, data_dir, "transaction_log")
    output_dir = f"{resolve_output_root(spark, out)}/bronze/transactions"
    return transactions.ingest_messages(
        messages_df, output_dir, interval=interval
    ).result()


INGEST_TRANSACTIONS_SQL = f"""
SELECT * EXCLUDE (logged_at, value, readable), year(timezone('UTC', timestamp))::INT AS annee,
    {ERA_SQL} AS periode_30_ans
FROM ({_TIMESTAMPED_MESSAGES_SQL})
"""


def ingest_transactions_raw(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Decode the transaction feed and stream it to bronze unpartitioned, with string timestamps."""
    messages_df = stream_table(spark, data_dir, "transaction_log")
    output_dir = f"{resolve_output_root(spark, out)}/bronze/transactions_raw"
    return transactions.ingest_messages(
        messages_df, output_dir, by_era=False, interval=interval
    ).result()


INGEST_TRANSACTIONS_RAW_SQL = f"""
SELECT * EXCLUDE (logged_at, value, readable) FROM ({_DECODED_MESSAGES_SQL})
"""


def audit_transaction_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each shard for offset gaps, bad timestamps and malformed, late or duplicate messages."""
    return audit_messages(read_table(spark, data_dir, "transaction_log"))


AUDIT_TRANSACTION_FEED_SQL = f"""
SELECT log_shard, count(*) AS n_messages,
    max(log_offset) - min(log_offset) + 1 - count(DISTINCT log_offset) AS n_missing,
    count(*) FILTER (NOT readable) AS n_unreadable,
    count(*) FILTER (readable AND timestamp IS NULL) AS n_bad_time,
    count(*) FILTER (logged_at > timestamp + INTERVAL 1 HOUR) AS n_late,
    count(*) FILTER (readable) - count(DISTINCT value) FILTER (readable) AS n_resent
FROM ({_TIMESTAMPED_MESSAGES_SQL}) GROUP BY log_shard
"""


def stream_latest_transactions(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Upsert the feed into a table of each transaction's latest state."""
    out = resolve_output_root(spark, out)
    messages_df = stream_table(spark, data_dir, "transaction_log")
    return transactions.maintain_latest_states(
        messages_df,
        f"{out}/silver/transactions",
        f"{out}/rejects/transactions",
        interval,
    ).result()


STREAM_LATEST_TRANSACTIONS_SQL = f"""
SELECT transaction_id, timestamp, user_id, status, amount, currency,
    count(*) OVER (PARTITION BY transaction_id) AS n_messages
FROM ({_TIMESTAMPED_MESSAGES_SQL}) WHERE transaction_id <> '' AND timestamp IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY transaction_id
    ORDER BY timestamp DESC, logged_at DESC, log_shard DESC, log_offset DESC)
"""


def stream_hourly_transactions(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain hourly totals of completed transactions by currency and type, ignoring duplicates."""
    messages_df = stream_table(spark, data_dir, "transaction_log")
    output_dir = f"{resolve_output_root(spark, out)}/gold/hourly_transactions"
    return transactions.maintain_hourly_totals(
        messages_df, output_dir, interval
    ).result()


STREAM_HOURLY_TRANSACTIONS_SQL = f"""
SELECT timezone('UTC', date_trunc('hour', timezone('UTC', timestamp))) AS hour_start, currency,
    transaction_type, count(*) AS n_transactions, sum(amount) AS total_amount
FROM (
    SELECT DISTINCT transaction_id, timestamp, currency, transaction_type, amount
    FROM ({_TIMESTAMPED_MESSAGES_SQL})
    WHERE status = 'completed' AND transaction_id <> '' AND timestamp IS NOT NULL
)
GROUP BY ALL
"""

"""Kafka source for shop transactions. Requires the ``spark-sql-kafka`` connector."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TRANSACTION_TOPIC = "transaction_log"
_MAX_OFFSETS_PER_TRIGGER = 100_000_000


def build_kafka_options(servers: str, topic: str) -> dict[str, str]:
    """Build options that read a topic from the earliest offset and fail on data loss."""
    return {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "startingOffsets": "earliest",
        "failOnDataLoss": "true",
        "maxOffsetsPerTrigger": str(_MAX_OFFSETS_PER_TRIGGER),
    }


def subscribe(
    spark: SparkSession, servers: str, topic: str = TRANSACTION_TOPIC, **options: str
) -> DataFrame:
    """Stream the topic's records, splitting high-volume Kafka partitions across several tasks."""
    parallelism_options = {"minPartitions": str(spark.sparkContext.defaultParallelism)}
    reader_options = {
        **build_kafka_options(servers, topic),
        **parallelism_options,
        **options,
    }
    return spark.readStream.format("kafka").options(**reader_options).load()


def as_messages(records: DataFrame) -> DataFrame:
    """Map Kafka records to the ``transaction_log`` table schema."""
    return records.select(
        F.col("partition").cast("bigint").alias("log_shard"),
        F.col("offset").alias("log_offset"),
        F.col("timestamp").alias("logged_at"),
        "value",
    )

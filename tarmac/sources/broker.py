"""Message broker sources: Kafka, or a Parquet capture of its records."""

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, unix_millis

from tarmac.runtime.files import Location
from tarmac.tables import BROKER_RECORDS

# Cap the micro-batch size so that progress is checkpointed while processing a backlog.
MAX_RECORDS_PER_BATCH = 50_000_000
MAX_FILES_PER_BATCH = 10_000


class Broker(Protocol):
    """A source of records with the ``broker_records`` schema."""

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream records, starting from the earliest available."""

    def retained(self, spark: SparkSession) -> DataFrame:
        """Batch-read the currently retained records without advancing any consumer offsets."""


@dataclass(frozen=True)
class KafkaBroker:
    """A source for Kafka topics. Requires the ``spark-sql-kafka`` connector on the classpath."""

    servers: str
    topics: str
    max_records_per_batch: int = MAX_RECORDS_PER_BATCH

    def stream(self, spark: SparkSession) -> DataFrame:
        reader = spark.readStream.format("kafka").options(**self.options(spark))
        return from_kafka(
            reader.option("maxOffsetsPerTrigger", self.max_records_per_batch).load()
        )

    def retained(self, spark: SparkSession) -> DataFrame:
        return from_kafka(
            spark.read.format("kafka").options(**self.options(spark)).load()
        )

    def options(self, spark: SparkSession) -> dict[str, str]:
        """Return connector options; ``minPartitions`` splits a hot Kafka partition across tasks."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.topics,
            "startingOffsets": "earliest",
            "minPartitions": str(spark.sparkContext.defaultParallelism),
        }


@dataclass(frozen=True)
class CapturedBroker:
    """A source for broker records captured in a Parquet file or folder."""

    path: str
    max_files_per_batch: int = MAX_FILES_PER_BATCH

    @classmethod
    def within(cls, data_dir: str) -> "CapturedBroker":
        """Return a source for the ``broker_records`` capture in ``data_dir``."""
        return cls(f"{data_dir}/{BROKER_RECORDS.name}.parquet")

    def stream(self, spark: SparkSession) -> DataFrame:
        capture_path = Location.of(spark, self.path)
        if not capture_path.exists():
            raise FileNotFoundError(f"There is no broker capture at {capture_path}")
        folder, _, name = str(capture_path).rpartition("/")
        return stream_files(
            spark,
            BROKER_RECORDS.ddl,
            folder,
            name,
            max_files_per_batch=self.max_files_per_batch,
        )

    def retained(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(BROKER_RECORDS.ddl).parquet(self.path)


def from_kafka(kafka_df: DataFrame) -> DataFrame:
    """Map the Kafka connector's columns to the ``broker_records`` schema."""
    return kafka_df.select(
        "topic",
        col("partition").alias("partition_no"),
        col("offset").alias("offset_no"),
        coalesce(unix_millis("timestamp"), lit(-1)).alias("timestamp_ms"),
        col("key").alias("message_key"),
        col("value").alias("message_value"),
    )


def stream_files(
    spark: SparkSession,
    schema: str,
    folder: str,
    name: str,
    file_format: str = "parquet",
    max_files_per_batch: int = MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Stream rows from the files at or under ``folder/name``, which need not exist yet."""
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, maxFilesPerTrigger=max_files_per_batch
    )
    # The file source rejects a path to a single file, but accepts a glob that matches one.
    return reader.load(f"{folder}/{{{name}}}", file_format)

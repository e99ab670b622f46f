"""Topics as Spark sources and sinks.

A topic is either a Kafka topic or a folder of Parquet files holding the same
envelope columns Kafka exposes (``key, value, topic, partition, offset,
timestamp, timestampType``). Everything downstream reads the envelope and does
not care which one it came from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from minutely.schemas import ENVELOPE_SCHEMA
from minutely.session import is_folder

ENVELOPE_COLUMNS = tuple(f.name for f in ENVELOPE_SCHEMA.fields)


def read_topic(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet topic (a file, or a folder of files and folders) as a batch of envelopes."""
    return spark.read.schema(ENVELOPE_SCHEMA).option("recursiveFileLookup", "true").parquet(path)


def stream_topic(
    spark: SparkSession,
    folder: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    min_partitions: int | None = None,
) -> DataFrame:
    """Read a folder of Parquet topic files as a stream, from the first file.

    ``file_glob`` picks the topic's files when the folder holds other tables
    too; without it, files in subfolders belong to the topic as well. ``max_files_per_trigger`` splits the backlog into micro-batches.
    ``min_partitions`` spreads each micro-batch over that many tasks, hashed
    on (partition, offset); leave it unset when the files already split into
    enough tasks.
    """
    reader = spark.readStream.schema(ENVELOPE_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    else:
        reader = reader.option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    stream = reader.parquet(folder)
    if min_partitions:
        stream = stream.repartition(min_partitions, "partition", "offset")
    return stream


def stream_location(spark: SparkSession, path: str) -> tuple[str, str | None]:
    """Folder and file filter to stream a topic stored at ``path``.

    A topic stored as a folder of files streams that folder; a topic stored
    as one file streams its parent folder, filtered to that file name, since
    a file stream reads folders.
    """
    if is_folder(spark, path):
        return path, None
    parent, _, name = path.rstrip("/").rpartition("/")
    return parent, name


def stream_kafka_topic(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    starting_offsets: str = "earliest",
    extra_options: dict[str, str] | None = None,
) -> DataFrame:
    """Subscribe to a Kafka topic as a stream of envelopes.

    Needs the Kafka connector on the classpath. ``starting_offsets`` is
    ``earliest`` so a new job reads the topic from its first record.
    """
    # A topic has few partitions; minPartitions splits them into more tasks
    # without a shuffle, so parsing uses the whole cluster.
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .option("minPartitions", str(spark.sparkContext.defaultParallelism))
    )
    for k, v in (extra_options or {}).items():
        reader = reader.option(k, v)
    return reader.load().select(*ENVELOPE_COLUMNS)


def write_topic(records: DataFrame, folder: str, compression: str = "gzip", mode: str = "overwrite") -> None:
    """Write envelope records to a Parquet topic folder with the given compression."""
    records.write.mode(mode).option("compression", compression).parquet(folder)


def kafka_writer_options(bootstrap_servers: str, topic: str, compression: str = "gzip") -> dict[str, str]:
    """Writer options that publish ``key``/``value`` columns to a Kafka topic."""
    return {
        "kafka.bootstrap.servers": bootstrap_servers,
        "topic": topic,
        "kafka.compression.type": compression,
    }


def write_kafka_topic(records: DataFrame, bootstrap_servers: str, topic: str, compression: str = "gzip") -> None:
    """Publish the key and value of topic records to a Kafka topic, which gives them their positions.

    Needs the Kafka connector on the classpath.
    """
    options = kafka_writer_options(bootstrap_servers, topic, compression)
    records.select("key", "value").write.format("kafka").options(**options).save()


def envelopes(
    values: DataFrame,
    topic: str,
    key: str | None = None,
    value: str = "value",
    timestamp: str = "timestamp",
    partition: str = "partition",
    offset: str = "offset",
) -> DataFrame:
    """Shape key/value rows into topic envelopes (create-time timestamps)."""
    return values.select(
        (F.col(key).cast("binary") if key else F.lit(None).cast("binary")).alias("key"),
        F.col(value).cast("binary").alias("value"),
        F.lit(topic).alias("topic"),
        F.col(partition).cast("int").alias("partition"),
        F.col(offset).cast("bigint").alias("offset"),
        F.col(timestamp).alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )

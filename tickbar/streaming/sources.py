"""Streaming sources: the bar topic from Kafka, or any table of the same
shape from files, read incrementally with a checkpoint."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


@dataclass
class StreamSource:
    """Where a stream reads from.

    ``kafka`` options (``kafka.bootstrap.servers`` and ``subscribe``) read a
    topic from its earliest offsets; otherwise ``path`` is read as a file
    stream of ``fmt`` with the given ``schema``.  ``min_partitions`` lets
    Spark split a large topic partition's offset range over several tasks,
    so one hot partition (one symbol can dominate a partition) does not
    become one task.
    """

    path: str | None = None
    schema: T.StructType | None = None
    fmt: str = "parquet"
    kafka: dict[str, str] = field(default_factory=dict)
    max_files_per_trigger: int | None = None
    max_offsets_per_trigger: int | None = None
    min_partitions: int | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        if self.kafka:
            reader = spark.readStream.format("kafka").options(**self.kafka).option("startingOffsets", "earliest")
            if self.max_offsets_per_trigger:
                reader = reader.option("maxOffsetsPerTrigger", str(self.max_offsets_per_trigger))
            if self.min_partitions:
                reader = reader.option("minPartitions", str(self.min_partitions))
            return reader.load()
        reader = spark.readStream.schema(self.schema).format(self.fmt)
        if self.max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(self.max_files_per_trigger))
        return reader.load(self.path)


def start(writer, trigger: str | None):
    """Start a stream writer: ``None`` processes what is available and
    stops; otherwise a processing-time interval such as '60 seconds'."""
    if trigger is None:
        return writer.trigger(availableNow=True).start()
    return writer.trigger(processingTime=trigger).start()

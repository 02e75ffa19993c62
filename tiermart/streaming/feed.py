"""A streaming file source over a folder of incoming Parquet files."""

import json
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tiermart.storage import files
from tiermart.storage.pointers import Batch
from tiermart.storage.scratch import short_lived_pins


@dataclass(frozen=True)
class Feed:
    """A streaming source's input folder, declared schema and trigger settings.

    With an `interval` such as "5 minutes", the stream runs until it is stopped. Without one, it
    processes the available files and exits, to be restarted by a scheduler. Each micro-batch
    includes all new files unless limited by `files_per_batch`.
    """

    spark: SparkSession
    folder: str
    schema: StructType | str
    interval: str | None = None
    files_per_batch: int | None = None

    def read(self) -> DataFrame:
        """Read the input folder as a streaming DataFrame."""
        reader = self.spark.readStream.schema(self.schema)
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader.parquet(self.folder, recursiveFileLookup=True)

    def start(
        self,
        stream_df: DataFrame,
        checkpoint: str,
        write_batch: Callable[[DataFrame, Batch], None],
    ) -> StreamingQuery:
        """Pass each micro-batch of `stream_df` to `write_batch`, resuming from `checkpoint`.

        Spark may replay the last micro-batch after a restart. Its `Batch` is unchanged, so tables
        that have already committed it skip the write, giving exactly-once semantics.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            stream_id = json.loads(
                files.read_text(self.spark, f"{checkpoint}/metadata")
            )["id"]
            with short_lived_pins():
                write_batch(batch_df, Batch(f"stream-{stream_id}", batch_id))

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            stream_df.writeStream.foreachBatch(process_batch)
            .option("checkpointLocation", checkpoint)
            .trigger(**trigger)
            .start()
        )

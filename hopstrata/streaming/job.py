"""Base class for streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from hopstrata.storage.workspace import scoped_scratch_folder


class StreamJob(ABC):
    """A job that incrementally updates the tables under ``folder`` from a stream.

    Spark replays the last micro-batch after a restart, so ``absorb`` must be idempotent. There are
    no watermarks, because pages can arrive days late and no row may be dropped. To resume, create
    the job with the same folder and start it on the same stream.
    """

    output_mode = "append"

    def __init__(self, folder: str):
        self.folder = folder

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the transformations that run in the streaming plan, before ``foreachBatch``."""
        return stream_df

    @abstractmethod
    def absorb(self, batch_df: DataFrame) -> None:
        """Update the tables with one micro-batch of the stream returned by ``prepare``."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's current result."""

    def start(self, stream_df: DataFrame, **trigger_options: object) -> StreamingQuery:
        """Start the query in the background, with a trigger like ``processingTime="1 minute"``."""

        def process_batch(batch_df: DataFrame, _: int) -> None:
            with scoped_scratch_folder(batch_df.sparkSession):
                self.absorb(batch_df)

        return (
            self.prepare(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(process_batch)
            .trigger(**trigger_options)
            .start()
        )

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data, then stop the query and return the result."""
        query = self.start(stream_df, availableNow=True)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.read()

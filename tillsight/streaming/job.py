"""Base class for streaming jobs, covering checkpointing, output tables and query execution."""

import logging
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillsight.functions.times import utc_now
from tillsight.runtime.workspace import staging
from tillsight.sources.tables import create_empty_df
from tillsight.sources.updates import Update
from tillsight.sources.versioned import VersionedTable

log = logging.getLogger(__name__)


class StreamJob(ABC):
    """A streaming job that maintains tables in ``folder`` and resumes from the checkpoint stored there.

    Spark may replay the last micro-batch after a restart, so every write in ``apply`` must either be
    idempotent or go through the batch's ``Update``, which skips it on retry.
    """

    output_mode = "append"

    def __init__(self, stream: DataFrame, folder: str):
        self.stream = stream
        self.folder = folder
        self.spark = stream.sparkSession

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's main table as of its last write."""

    def start(self, trigger_interval: str | None = None) -> StreamingQuery:
        """Process the available data and stop, or keep running if ``trigger_interval`` (e.g. ``"1 hour"``) is set."""
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = self.stream.writeStream.outputMode(self.output_mode).foreachBatch(
            self._apply_and_tidy
        )
        return (
            writer.option("checkpointLocation", f"{self.folder}/progress")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self) -> DataFrame:
        """Process all available data and return the result."""
        self.start().awaitTermination()
        return self.result()

    def _table(
        self,
        name: str,
        schema: str | StructType,
        partition_by: str | None = None,
        key: str | None = None,
    ) -> VersionedTable:
        return VersionedTable(
            self.spark,
            f"{self.folder}/{name}",
            create_empty_df(self.spark, schema),
            partition_by,
            key,
        )

    def _update(self, batch_id: int, *tables: VersionedTable) -> Update:
        return Update(f"batch {batch_id} of {type(self).__name__}", utc_now(), *tables)

    def _apply_and_tidy(self, batch: DataFrame, batch_id: int) -> None:
        with staging(self.spark):
            self.apply(batch, batch_id)
        log.info("Applied batch %d to %s.", batch_id, self.folder)

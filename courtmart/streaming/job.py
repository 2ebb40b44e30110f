"""Base class for streaming jobs.

Late rows must never be dropped, so watermarks cannot be used to evict state. Instead of Spark's state store, the jobs
keep state in tables with size-bounded partitions, and each micro-batch reads only the partitions it affects.
Merges are idempotent and order-independent, so replaying a micro-batch is safe.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from courtmart.storage.tables import Area


@dataclass(frozen=True)
class StreamJob(ABC):
    """Incrementally updates tables in `area` from a stream of the landing table `source`."""

    area: Area

    name: ClassVar[str]
    source: ClassVar[str]

    @abstractmethod
    def merge(self, batch: DataFrame) -> None:
        """Merge one micro-batch into the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the output table."""

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start or resume from the checkpoint. With a trigger `interval` such as `1 minute`, keep running."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            stream.writeStream.foreachBatch(lambda batch, _: self.merge(batch))
            .option("checkpointLocation", f"{self.area.path}/_progress/{self.name}")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all data that has landed since the last checkpoint and return the result."""
        self.start(stream).awaitTermination()
        return self.result()

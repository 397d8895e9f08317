"""Common setup for streaming jobs: a directory for tables and checkpoints, and a trigger."""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping
from threading import Lock

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from floodpulse.errors import MissingColumnError
from floodpulse.session import using_options
from floodpulse.settings import DEFAULTS, Settings
from floodpulse.sources.tables import MISSING_COLUMNS_MESSAGE
from floodpulse.storage import scratch_scope

# Process all available data, then stop.
AVAILABLE_NOW_TRIGGER = {"availableNow": True}

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

# The JVM does not JIT-compile methods above this size. Whole-stage codegen would exceed it by
# fusing input validation and cleaning, so make Spark fall back to separate code per operator.
_STREAM_OPTIONS = {"spark.sql.codegen.hugeMethodLimit": 8000}
_start_lock = Lock()

_REJECTED_FILE_PATTERN = re.compile(
    rf"\w+:/\S+{MISSING_COLUMNS_MESSAGE}\w+((, | or )\w+)*"
)


class StreamJob:
    """A streaming job that stores its state in one directory and resumes from it on restart.

    ``trigger`` holds the keyword arguments for ``DataStreamWriter.trigger``, for example
    ``{"processingTime": "5 minutes"}`` for a long-running job.
    """

    def __init__(
        self,
        spark: SparkSession,
        state_dir: str,
        settings: Settings = DEFAULTS,
        trigger: Mapping = AVAILABLE_NOW_TRIGGER,
    ) -> None:
        self.spark = spark
        self.folder = state_dir
        self.settings = settings
        self._trigger = trigger

    def _writer(self, stream_df: DataFrame, checkpoint_name: str) -> DataStreamWriter:
        writer = stream_df.writeStream.trigger(**self._trigger)
        return writer.option(
            "checkpointLocation", f"{self.folder}/checkpoints/{checkpoint_name}"
        )

    def _for_each_batch(
        self,
        stream_df: DataFrame,
        checkpoint_name: str,
        handler: Callable[[DataFrame, int], object],
    ) -> StreamingQuery:
        """Call ``handler`` with each micro-batch's new or updated rows and its batch ID."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(self.spark):
                handler(batch_df, batch_id)

        writer = (
            self._writer(stream_df, checkpoint_name)
            .outputMode("update")
            .foreachBatch(process_batch)
        )
        return self._start(writer)

    def _start(self, writer: DataStreamWriter) -> StreamingQuery:
        """Start a query that inherits these options from the session; none can be set per query."""
        options = dict(_STREAM_OPTIONS)
        if self.settings.stream_partitions:
            options[_SHUFFLE_PARTITIONS] = self.settings.stream_partitions
        with _start_lock, using_options(self.spark, options):
            return writer.start()


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    active_queries = list(queries)
    try:
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(timeout=1)
            ]
    except StreamingQueryException as error:
        if match := _REJECTED_FILE_PATTERN.search(str(error)):
            raise MissingColumnError(match[0]) from error
        raise
    finally:
        for query in active_queries:
            query.stop()

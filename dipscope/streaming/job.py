"""Shared setup for streaming jobs: a root directory, a trigger and durable state."""

from collections.abc import Callable, Mapping, Sequence
from contextlib import ExitStack

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from dipscope.session import default_settings
from dipscope.sources.files import Location
from dipscope.sources.table import Table

# Messages may be redelivered after any delay, so state is never expired and must live on disk.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

FILE_SOURCE_OPTIONS = {
    # Split a large backlog into micro-batches so that progress is checkpointed after each one.
    "maxBytesPerTrigger": 256 * 1024**3,
    # By default Spark would skip a late-arriving file whose timestamp is over a week old.
    "maxFileAge": "36500d",
}

_POLL_SECONDS = 1


class StreamJob:
    """A group of streaming queries. Restarting on the same directory resumes from its checkpoints.

    Args:
        root_dir: the directory for the job's tables and checkpoints; all executors need access.
        every: a trigger interval such as ``"1 minute"``. If omitted, the job processes all
            available data and then stops.
        keep_versions: how many versions of each table to retain; older versions written by this
            run are deleted. By default all are retained.
    """

    def __init__(
        self,
        spark: SparkSession,
        root_dir: str,
        every: str | None = None,
        keep_versions: int | None = None,
    ) -> None:
        self.spark = spark
        self.folder = str(root_dir)
        self._keep_versions = keep_versions
        self.queries: list[StreamingQuery] = []
        self._trigger = {"processingTime": every} if every else {"availableNow": True}
        self._until_stopped = ExitStack()

    def path(self, name: str) -> str:
        """Return the path of the named output."""
        return f"{self.folder}/{name}"

    def table(
        self,
        name: str,
        partition_by: str | Column | None = None,
        sort_by: Sequence[str] = (),
    ) -> Table:
        """Return the named table under the job's root directory."""
        return Table(
            self.spark, self.path(name), partition_by, sort_by, self._keep_versions
        )

    def hold_defaults(self, defaults: Mapping[str, str]) -> None:
        """Apply defaults to unset session configs until the job stops, for sources to read."""
        self._until_stopped.enter_context(default_settings(self.spark, defaults))

    def append(self, name: str, df: DataFrame) -> str:
        """Append a stream to a Parquet directory exactly once, and return the output path."""
        self._start(
            name, df.writeStream.format("parquet").option("path", self.path(name))
        )
        return self.path(name)

    def for_each_batch(
        self,
        name: str,
        df: DataFrame,
        write_batch: Callable[[DataFrame, int], None],
        output_mode: str,
    ) -> None:
        """Call ``write_batch`` for each micro-batch. The last batch may be replayed on restart."""
        self._start(
            name, df.writeStream.outputMode(output_mode).foreachBatch(write_batch)
        )

    def catch_up(self) -> None:
        """With ``availableNow``, await started queries so downstream ones see their full output."""
        if "availableNow" in self._trigger:
            self._await_queries()

    def wait(self) -> None:
        """Block until all queries terminate. If one fails, stop the others and raise its error."""
        self._await_queries()
        self.stop()

    def stop(self) -> None:
        """Stop all queries; a new job on the same directory resumes from their checkpoints."""
        for query in self.queries:
            query.stop()
        self._until_stopped.close()

    def _await_queries(self) -> None:
        active_queries = self.queries
        try:
            while active_queries:
                active_queries = [
                    query
                    for query in active_queries
                    if not query.awaitTermination(_POLL_SECONDS)
                ]
        finally:
            if active_queries:
                self.stop()

    def _start(self, name: str, writer: DataStreamWriter) -> None:
        """Start a query. It copies the session config at startup, so needs defaults only then."""
        writer = writer.trigger(**self._trigger)
        with default_settings(self.spark, _STATE_DEFAULTS):
            self.queries.append(
                writer.start(checkpointLocation=self.path(f"checkpoints/{name}"))
            )


def parquet_stream(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet directory, or a single file, as a stream with an explicit schema.

    Raises:
        FileNotFoundError: if ``path`` does not exist.
    """
    source = Location(spark, path).require("Parquet data")
    parent_dir, _, name = str(source).rpartition("/")
    # Spark streams only from directories and glob patterns, so pass a single file as a glob.
    pattern = f"{parent_dir}/{{{name}}}" if source.is_file() else str(source)
    return (
        spark.readStream.schema(schema).options(**FILE_SOURCE_OPTIONS).parquet(pattern)
    )

"""Write streams to versioned tables with exactly-once semantics."""

import uuid
from collections.abc import Callable
from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from paywheel.session import override_settings
from paywheel.storage.folder import Folder
from paywheel.storage.scratch import materialize_temporarily
from paywheel.storage.table import Table, WriteId

BatchWriter = Callable[[DataFrame, WriteId], object]

_WRITER_ID_FILE = "writer"


class StreamRunner:
    """Runs a checkpointed streaming query. Starting a new runner with the same ``checkpoint_dir`` resumes the stream.

    With a trigger ``interval`` such as ``"5 minutes"`` the stream keeps running; without one it stops after processing
    all available data. ``state_partitions`` overrides the session's shuffle partitions. Spark fixes that number at the
    first start and cannot adapt it, so it should suit the eventual state size.
    """

    def __init__(
        self,
        spark: SparkSession,
        checkpoint_dir: str,
        interval: str | None = None,
        state_partitions: int | None = None,
    ):
        self._spark = spark
        self._settings = (
            {"spark.sql.shuffle.partitions": str(state_partitions)}
            if state_partitions
            else {}
        )
        self._trigger = (
            {"processingTime": interval} if interval else {"availableNow": True}
        )
        self._folder = Folder(spark, checkpoint_dir)
        # Batch ids reset with every new checkpoint, so each checkpoint needs its own writer id.
        if not self._folder.has(_WRITER_ID_FILE):
            self._folder.create_text(_WRITER_ID_FILE, f"stream {uuid.uuid4()}")
        self._writer = self._folder.read_text(_WRITER_ID_FILE)

    def at_first_start(self, table: Table) -> DataFrame:
        """Read a snapshot of ``table`` as of this stream's first start."""
        return table.read(table.bookmark(WriteId(f"{self._writer}: start")))

    def start(
        self,
        stream_df: DataFrame,
        write_batch: BatchWriter,
        output_mode: str = "append",
        *,
        stateful: bool = True,
    ) -> StreamingQuery:
        """Start a query that calls ``write_batch`` with each micro-batch of ``stream_df`` and its write id.

        Spark retries uncommitted batches, and the tables use the write id to skip writes they have already committed.
        Each batch of a ``stateful`` stream is materialized once, so ``write_batch`` may read it any number of times,
        or not at all, without affecting the state, and its joins use adaptive execution as in any batch job.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with (
                materialize_temporarily(batch_df, self._spark)
                if stateful
                else nullcontext(batch_df)
            ) as input_df:
                write_batch(input_df, WriteId(self._writer, batch_id))

        writer = (
            stream_df.writeStream.outputMode(output_mode)
            .option("checkpointLocation", f"{self._folder.location}/progress")
            .trigger(**self._trigger)
            .foreachBatch(process_batch)
        )
        # A query copies the session's configuration at startup.
        with override_settings(stream_df.sparkSession, self._settings):
            return writer.start()

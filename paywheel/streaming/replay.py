"""Replay stored tables through a streaming job, to backfill it or to test it across restarts."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from paywheel.sources.inbox import watch_inbox
from paywheel.storage.folder import Folder
from paywheel.storage.scratch import new_scratch_path
from paywheel.streaming.runner import StreamRunner


def replay(
    start_query: Callable[..., StreamingQuery],
    *tables: DataFrame,
    n_batches: int = 3,
    in_order_of: str | None = None,
    seed: int = 0,
) -> None:
    """Feed all rows of ``tables``, unchanged and in batches, to ``start_query(runner, *streams)``.

    Rows are split randomly, or into consecutive ranges of the numeric column ``in_order_of``. Ranges let a job skip
    stored files outside them. The job stops after each batch and restarts from its checkpoint.
    """
    spark = tables[0].sparkSession
    folders = [Folder(spark, new_scratch_path(spark, "replay")) for _ in tables]
    checkpoint_dir = new_scratch_path(spark, "stream")
    # The input is bounded, so small tables need no more state partitions than there are cores.
    target_partitions = max(
        spark.sparkContext.defaultParallelism, *(len(df.inputFiles()) for df in tables)
    )
    state_partitions = min(
        target_partitions, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    streams = []
    for df, folder in zip(tables, folders):
        batch_col = (
            _range_bucket(df, in_order_of, n_batches)
            if in_order_of
            else F.floor(F.rand(seed) * n_batches)
        )
        df.withColumn("delivery", batch_col).write.partitionBy("delivery").parquet(
            folder.location
        )
        streams.append(watch_inbox(spark, f"{folder.location}/inbox", df.schema))
    for batch_index in range(n_batches):
        for folder in folders:
            if f"delivery={batch_index}" in folder.names():
                folder.rename(f"delivery={batch_index}", f"inbox/{batch_index}")
        start_query(
            StreamRunner(spark, checkpoint_dir, state_partitions=state_partitions),
            *streams,
        ).awaitTermination()


def _range_bucket(df: DataFrame, column: str, n_buckets: int) -> Column:
    """Return each row's approximate quantile bucket for ``column``. Nulls go in the first bucket."""
    boundaries = df.approxQuantile(
        column, [i / n_buckets for i in range(1, n_buckets)], 0.01
    )
    return sum(
        (F.when(F.col(column) > boundary, 1).otherwise(0) for boundary in boundaries),
        F.lit(0),
    )

"""Materialize intermediate results in the cluster's shared checkpoint directory so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from paywheel.storage.folder import TemporaryFolder


def scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a single-machine session may do without the setting."""
    sc = spark.sparkContext
    if root := spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir():
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="paywheel-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch root."""
    return f"{scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once by writing them to scratch storage and reading them back.

    This truncates the lineage and lets Spark plan downstream joins from actual file sizes instead of estimates.
    The files are deleted at application exit.
    """
    folder = TemporaryFolder(rows.sparkSession, scratch_root(rows.sparkSession))
    materialized_df = _write_and_read(rows, folder.location, rows.sparkSession)
    folder.remove_at_exit()
    return materialized_df


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Like ``materialize``, but also return the given aggregate metrics, observed during the write."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(observation, *(expr.alias(name) for name, expr in metrics.items()))
    )
    return materialized_df, observation.get


@contextmanager
def materialize_temporarily(
    rows: DataFrame, spark: SparkSession | None = None
) -> Iterator[DataFrame]:
    """Like ``materialize``, but scoped to a ``with`` block. If given, ``spark`` is used to read the rows back."""
    spark = spark or rows.sparkSession
    with TemporaryFolder(spark, scratch_root(spark)) as folder:
        yield _write_and_read(rows, f"{folder.location}/rows", spark)


def _write_and_read(rows: DataFrame, location: str, spark: SparkSession) -> DataFrame:
    rows.write.parquet(location)
    return spark.read.schema(rows.schema).parquet(location)

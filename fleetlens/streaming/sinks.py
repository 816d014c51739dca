"""Idempotent micro-batch sinks.

Every micro-batch is written under its own ``batch_id=<n>`` folder with overwrite, so when
a query restarts from its checkpoint and replays a batch, the replay replaces exactly the
files that batch wrote before; nothing is written twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame


def batch_writer(path: str, partition_by: list[str] | None = None,
                 transform: Callable[[DataFrame], DataFrame] | None = None,
                 extra: Callable[[DataFrame, int], None] | None = None):
    """A ``foreachBatch`` function writing each batch to ``path/batch_id=<n>``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        out = transform(batch) if transform else batch
        target = f"{path.rstrip('/')}/batch_id={batch_id}"
        if partition_by:
            out.hint("rebalance", *partition_by).write.mode("overwrite").partitionBy(
                *partition_by).parquet(target)
        else:
            out.write.mode("overwrite").parquet(target)
        if extra:
            # The second copy reads the files just written, so the stateful part of the
            # batch runs once.
            extra(batch.sparkSession.read.parquet(target).select(*out.columns), batch_id)

    return write


def read_output(spark, path: str) -> DataFrame:
    """Rows written by a batch sink, without the batch folder column."""
    df = spark.read.option("basePath", path).parquet(path.rstrip("/") + "/batch_id=*")
    return df.drop("batch_id")

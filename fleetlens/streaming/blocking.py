"""Continuous blocking capture: chains and alerts per sample as session samples land.

A sample is complete once the watermark on ``sample_ts`` passes it. A watermarked
aggregation by session (append mode, the watermark on the sample time cast to a zoned
timestamp in the session's UTC zone) releases each complete sample exactly once with all
its rows; each micro-batch then runs the batch chain and alert operators on the released
samples and writes both tables idempotently.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.operators import blocking
from fleetlens.streaming.sinks import batch_writer

SESSION_COLUMNS = ["status", "blocked", "wait_code", "wait_ms", "db_id", "login", "nt_domain", "nt_user", "host",
                   "program", "command", "cpu_ms", "physical_io", "memory_pages", "open_tran", "is_system",
                   "sql_handle", "sql_text", "input_buffer", "landed_ts"]


def complete_samples(sessions: DataFrame, lateness: str = "3 hours") -> DataFrame:
    """The sessions of each sample, released once, when the watermark has passed the sample.

    Each session waits in the state by itself, so a sample with very many sessions is spread
    over all tasks; they share their sample's time and so come out in the same micro-batch.
    """
    return (sessions.withColumn("event_ts", F.col("sample_ts").cast("timestamp"))
            .withWatermark("event_ts", lateness)
            .groupBy(*blocking.SESSION_KEY, "event_ts").agg(F.collect_list(F.struct(*SESSION_COLUMNS)).alias("deliveries"))
            .select(*blocking.SESSION_KEY, F.col("deliveries")[0].alias("row")).select(*blocking.SESSION_KEY, "row.*"))


def start_blocking_alerts(spark, source_dir: str, schema, db_snapshots: Callable[[], DataFrame], chains_dir: str,
                          alerts_dir: str, checkpoint: str, lateness: str = "3 hours",
                          max_wait_ms: int = blocking.DEFAULT_MAX_WAIT_MS,
                          ignore_programs: Sequence[str] = (), ignore_hosts: Sequence[str] = (),
                          ignore_logins: Sequence[str] = (), max_files_per_trigger: int | None = None,
                          trigger: dict | None = None):
    """Start the continuous blocking job; chains and alerts go to their own tables.

    ``db_snapshots`` gives the captured databases; it is called in each micro-batch, so that a
    long-running job sees captures that land later.
    """
    stream = (spark.readStream.schema(schema).options(**({"maxFilesPerTrigger": max_files_per_trigger} if max_files_per_trigger else {}))
              .parquet(source_dir))
    samples = complete_samples(stream, lateness)

    def process(batch: DataFrame, batch_id: int) -> None:
        # The chain operators read the batch several times; keeping it makes the stateful
        # release run once per micro-batch instead of once per read.
        batch.persist()
        chains = None
        try:
            chains = blocking.blocking_chains(batch, db_snapshots(), max_wait_ms).persist()
            batch_writer(chains_dir, ["sample_date"],
                         lambda d: d.withColumn("sample_date", F.to_date("sample_ts")))(chains, batch_id)
            alerts = blocking.blocking_alerts(chains, ignore_programs, ignore_hosts, ignore_logins)
            batch_writer(alerts_dir)(alerts, batch_id)
        finally:
            if chains is not None:
                chains.unpersist()
            batch.unpersist()

    writer = samples.writeStream.outputMode("append").option("checkpointLocation", checkpoint).foreachBatch(process)
    writer = writer.trigger(**trigger) if trigger else writer
    return writer.start()

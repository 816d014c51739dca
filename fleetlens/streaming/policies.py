"""Failure messages as policy evaluation results arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.operators.policies import failure_messages
from fleetlens.streaming.sinks import batch_writer

EVALUATION_SCHEMA = ("server string, run_ts timestamp_ntz, config_group string, category string, "
                     "policy string, target string, passed boolean")


def failure_messages_stream(evals: DataFrame, lateness: str = "1 day") -> DataFrame:
    """One message per failed result; a result delivered twice gives one message."""
    once = (evals.withColumn("event_ts", F.col("run_ts").cast("timestamp"))
            .withWatermark("event_ts", lateness)
            .dropDuplicatesWithinWatermark(["server", "run_ts", "policy", "target"]))
    return failure_messages(once)


def start_policy_failures(spark, source_dir: str, messages_dir: str, checkpoint: str,
                          lateness: str = "1 day", trigger: dict | None = None):
    """Start the message stream over landed evaluation results."""
    stream = spark.readStream.schema(EVALUATION_SCHEMA).parquet(source_dir)
    msgs = failure_messages_stream(stream, lateness)
    writer = (msgs.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(batch_writer(messages_dir)))
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()

"""Continuous counter collection: configured counters kept from the landing stream.

A reading may be landed more than once; the latest landed one wins. The stream is
watermarked on ``sample_ts`` and aggregated per counter key in append mode, so each key is
written once, after no later landing of it can arrive, to a table and to CSV files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.text import glob_match
from fleetlens.operators.counters import with_instance_label
from fleetlens.streaming.sinks import batch_writer

KEY = ["server", "sample_ts", "category", "instance", "counter"]


def selected_counters_stream(samples: DataFrame, category: str = "*", instance: str = "*",
                             counter: str = "*", start=None, end=None,
                             lateness: str = "3 hours") -> DataFrame:
    """The streaming form of counter selection (same rows as the batch selection)."""
    df = with_instance_label(samples)
    if start is not None:
        df = df.where(F.col("sample_ts") >= F.lit(start).cast("timestamp_ntz"))
    if end is not None:
        df = df.where(F.col("sample_ts") <= F.lit(end).cast("timestamp_ntz"))
    df = df.where(glob_match("category", category) & glob_match("instance", instance)
                  & glob_match("counter", counter))
    df = df.withColumn("event_ts", F.col("sample_ts").cast("timestamp"))
    latest = (df.withWatermark("event_ts", lateness).groupBy(*KEY, "event_ts")
              .agg(F.max_by(F.struct("machine", "value"),
                            F.struct("landed_ts", F.col("value").isNotNull(), "value")).alias("r")))
    return latest.select(
        "server", F.col("r.machine").alias("machine"), "sample_ts", "category", "instance", "counter",
        F.col("r.value").alias("value"),
        F.concat_ws("_", F.upper(F.col("r.machine")), "category", "instance", "counter").alias("name"))


def start_counter_capture(spark, source_dir: str, schema, table_dir: str, files_dir: str, checkpoint: str,
                          category: str = "*", instance: str = "*", counter: str = "*", start=None,
                          end=None, lateness: str = "3 hours", max_files_per_trigger: int | None = None,
                          trigger: dict | None = None):
    """Start the continuous counter capture: a Parquet table and CSV files per micro-batch."""
    stream = (spark.readStream.schema(schema).options(**({"maxFilesPerTrigger": max_files_per_trigger} if max_files_per_trigger else {}))
              .parquet(source_dir))
    sel = selected_counters_stream(stream, category, instance, counter, start, end, lateness)

    def csv_copy(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").option("header", True).csv(f"{files_dir.rstrip('/')}/batch_id={batch_id}")

    writer = (sel.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
              .foreachBatch(batch_writer(table_dir, extra=csv_copy)))
    writer = writer.trigger(**trigger) if trigger else writer
    return writer.start()

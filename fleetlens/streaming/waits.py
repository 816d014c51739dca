"""Continuous wait deltas, continued from the last sample that is kept of each run.

Wait samples land out of order (up to a few hours late). Every series of a sample waits in
the stream's state by itself until the watermark on ``sample_ts`` has passed the sample; then
the sample is complete and is released once. Each micro-batch joins the released samples to
the last sample of their runs and applies the batch job's deltas to both, so a run may pause
for any length of time and still goes on where it stopped.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.operators.counters import RUN_KEYS, WAIT_COUNTERS, WAIT_DELTA_COLUMNS, counter_deltas
from fleetlens.streaming.sinks import batch_writer

KEPT_SUFFIX = "_runs"  # of the folder beside the output that holds the last sample of each run
INDEX_EVERY = 100  # batches after which the index of runs is written whole again
_SAMPLE = f"server string, run_id bigint, sample_ts timestamp_ntz, wait_type string, {', '.join(f'{c} bigint' for c in WAIT_COUNTERS)}, is_mark boolean"
_INDEX = "server string, run_id bigint, batch int"


def complete_samples(samples: DataFrame, lateness: str = "3 hours") -> DataFrame:
    """The rows of each sample, once the watermark has passed it; repeated deliveries count once."""
    return (samples.withColumn("event_ts", F.col("sample_ts").cast("timestamp")).withWatermark("event_ts", lateness)
            .groupBy(*RUN_KEYS, "sample_ts", "event_ts", "wait_type").agg(*(F.first(c).alias(c) for c in WAIT_COUNTERS))
            .drop("event_ts"))


class LastSamples:
    """The last sample of each run, kept in one folder per micro-batch that released it.

    An index says which batch that was, so a batch reads only the folders that its own runs
    need. Batches look at earlier ones only and overwrite their own folders, so that a batch
    repeated after a restart finds what it found before.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def _index(self, batch_id: int) -> DataFrame:
        """For each run, the batch before ``batch_id`` that released its last sample."""
        whole = (batch_id - 1) // INDEX_EVERY * INDEX_EVERY
        entries = self.spark.read.schema(_INDEX).parquet(*(f"{self.path}/index/batch_id={i}" for i in range(whole, batch_id)))
        return entries.groupBy(*RUN_KEYS).agg(F.max("batch").alias("batch"))

    def before(self, runs: DataFrame, batch_id: int) -> DataFrame:
        """The last samples of ``runs`` that were released before a batch."""
        found = None
        if batch_id:
            wanted = runs.select(*(F.col(k).alias(f"_{k}") for k in RUN_KEYS)).distinct()
            same = reduce(lambda a, b: a & b, (F.col(k).eqNullSafe(F.col(f"_{k}")) for k in RUN_KEYS))
            places = self._index(batch_id).join(wanted, same)
            batches = [r[0] for r in places.select("batch").distinct().collect()]  # at most one per earlier batch
            if batches:
                kept = self.spark.read.schema(f"{_SAMPLE}, batch_id int").option("basePath", f"{self.path}/samples").parquet(
                    *(f"{self.path}/samples/batch_id={i}" for i in batches))
                found = kept.join(places.select(*(f"_{k}" for k in RUN_KEYS), "batch"),
                                  same & (F.col("batch_id") == F.col("batch")), "left_semi").drop("batch_id")
        return self.spark.createDataFrame([], _SAMPLE) if found is None else found

    def keep(self, samples: DataFrame, batch_id: int) -> None:
        """Keep the last of the ``samples`` that a batch has released, for each run."""
        last = F.max("sample_ts").over(Window.partitionBy(*RUN_KEYS))
        columns = [c.split()[0] for c in _SAMPLE.split(", ")]
        target = f"{self.path}/samples/batch_id={batch_id}"
        samples.withColumn("_last", last).where("sample_ts = _last").select(*columns).write.mode("overwrite").parquet(target)
        entries = self.spark.read.schema(_SAMPLE).parquet(target).where("is_mark").select(*RUN_KEYS, F.lit(batch_id).alias("batch"))
        if batch_id and batch_id % INDEX_EVERY == 0:
            entries = entries.unionAll(self._index(batch_id))
        entries.write.mode("overwrite").parquet(f"{self.path}/index/batch_id={batch_id}")


def continued_deltas(released: DataFrame, before: DataFrame) -> DataFrame:
    """Deltas of complete samples, given the last sample of each run ``before`` them.

    Each sample gets a marking row (``is_mark``), a series that never ends. It keeps a run known
    of which no other series has lasted.
    """
    marks = released.select(*RUN_KEYS, "sample_ts").distinct().withColumn("is_mark", F.lit(True))
    fresh = released.withColumn("is_mark", F.lit(False)).unionByName(marks, allowMissingColumns=True)
    both = fresh.withColumn("is_new", F.lit(True)).unionByName(before.withColumn("is_new", F.lit(False)))
    return counter_deltas(both, ["wait_type", "is_mark"], WAIT_COUNTERS).where("is_new").drop("is_new")


def start_wait_deltas(spark, source_dir: str, schema, output_dir: str, checkpoint: str,
                      lateness: str = "3 hours", max_files_per_trigger: int | None = None, trigger: dict | None = None):
    """Start the continuous wait-delta job over landed Parquet files; returns the query.

    Output goes to ``output_dir`` one folder per micro-batch, partitioned by sample date; the last
    sample of each run is kept in a folder beside it.
    """
    stream = (spark.readStream.schema(schema).options(**({"maxFilesPerTrigger": max_files_per_trigger} if max_files_per_trigger else {}))
              .parquet(source_dir))
    write = batch_writer(output_dir, ["sample_date"])

    def process(batch: DataFrame, batch_id: int) -> None:
        # Both are read several times; keeping them makes the stateful release run once.
        batch.persist()
        kept = LastSamples(batch.sparkSession, output_dir.rstrip("/") + KEPT_SUFFIX)
        deltas = continued_deltas(batch, kept.before(batch, batch_id)).persist()
        try:
            kept.keep(deltas, batch_id)
            write(deltas.where("not is_mark").select(*WAIT_DELTA_COLUMNS, F.to_date("sample_ts").alias("sample_date")), batch_id)
        finally:
            deltas.unpersist()
            batch.unpersist()

    writer = (complete_samples(stream, lateness).writeStream.outputMode("append").option("checkpointLocation", checkpoint)
              .foreachBatch(process))
    writer = writer.trigger(**trigger) if trigger else writer
    return writer.start()

"""Load landed audit files exactly once into their tables, then archive them.

The file source tracks processed files in its checkpoint, so each landed file is loaded
once even across restarts; Spark moves loaded files to the archive's folder of their load
date. Each table is read with its declared schema; empty files add nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.sources.schemas import schema_of
from fleetlens.streaming.archive import archive_options, few_listing_tasks, load_and_archive
from fleetlens.streaming.sinks import batch_writer, read_output


def start_ingest(spark: SparkSession, table: str, landing_dir: str, target_dir: str, checkpoint: str,
                 archive_dir: str | None = None, file_format: str = "parquet",
                 trigger: dict | None = None):
    """Start loading the landed files of one table; returns the streaming query.

    ``trigger`` defaults to ``availableNow``: load everything landed so far, then stop. The
    files of the last batch are archived when a later one begins; ``ingest`` sees to that.
    """
    stream = (spark.readStream.schema(schema_of(table)).format(file_format).options(**archive_options(archive_dir))
              .load(landing_dir))
    writer = (stream.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(batch_writer(target_dir, ["capture_date"])))
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def ingest(spark: SparkSession, table: str, landing_dir: str, target_dir: str, checkpoint: str, archive_dir: str,
           file_format: str = "parquet") -> None:
    """Load the files of one table that have landed so far, and archive all of them."""
    with few_listing_tasks(spark):
        load_and_archive(lambda: [start_ingest(spark, table, landing_dir, target_dir, checkpoint, archive_dir, file_format)],
                         {landing_dir: spark.createDataFrame([], schema_of(table))}, file_format)


def loaded_rows(spark: SparkSession, target_dirs: dict[str, str]) -> DataFrame:
    """Rows loaded per table and capture date."""
    parts = []
    for table, path in target_dirs.items():
        df = read_output(spark, path)
        parts.append(df.groupBy(F.lit(table).alias("table_name"), F.col("capture_date").cast("date"))
                     .agg(F.count(F.lit(1)).alias("rows")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

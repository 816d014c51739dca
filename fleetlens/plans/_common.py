"""Shared pieces of the end-to-end jobs."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.sources.sinks import replace_rows
from fleetlens.sources.tables import read_table


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """A landed table of a data folder, with its declared schema."""
    return read_table(spark, data_dir, table)


def history_dir(spark: SparkSession, data_dir: str) -> str:
    """Where jobs keep the history of a data folder unless told otherwise.

    It lies in the warehouse folder, which all machines of a cluster share; every data folder
    has a history of its own there.
    """
    return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/fleet_history/{re.sub('[^A-Za-z0-9.]+', '_', data_dir).strip('_')}"


def store(df: DataFrame, store_dir: str, name: str, date_col: str, keys: Sequence[str],
          covered: DataFrame | None = None, partition_col: str | None = None) -> DataFrame:
    """Store ``df`` as table ``name`` partitioned by the date of ``date_col``, and return its rows.

    ``keys`` name what a rerun replaces, such as a server's run or capture; ``covered`` has the keys this call worked on
    (those of ``df`` by default), so that one which yields no rows any more loses its old ones.
    All other stored rows stay, also where they share a date.
    """
    part = partition_col or date_col.replace("_ts", "") + "_date"
    staged = df if part in df.columns else df.withColumn(part, F.to_date(F.col(date_col)))
    written = replace_rows(staged, store_dir.rstrip("/") + "/" + name, part, keys, df if covered is None else covered)
    return written.select(*df.columns)

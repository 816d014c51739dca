"""Readers of the landed tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fleetlens.sources.schemas import schema_of


def table_path(base_dir: str, table: str) -> str:
    """Location of a landed table under a data folder (one Parquet dataset per table)."""
    return os.path.join(base_dir, f"{table}.parquet")


def read_table(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    """Read one landed table with its declared schema.

    Columns are matched by name, so filters and projections applied later are pushed into
    the Parquet scan.
    """
    return spark.read.schema(schema_of(table)).parquet(table_path(base_dir, table))


def read_fleet(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    """One table landed per server (``<base>/server=<name>/<table>.parquet``) as one scan.

    The server comes from the folder name, so a filter on it prunes folders before any
    file is opened, and every server's files are read by one job.
    """
    schema = schema_of(table)
    without_server = StructType([f for f in schema.fields if f.name != "server"])
    return (spark.read.schema(without_server).option("basePath", base_dir)
            .parquet(f"{base_dir.rstrip('/')}/server=*/{table}.parquet"))

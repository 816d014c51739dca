"""Writers for history, listing and alert tables.

History tables are Parquet datasets partitioned by a date column. A rerun replaces the rows
of the runs or captures it covers and leaves all others as they are.
"""

from __future__ import annotations

import os
from collections.abc import Collection, Sequence
from functools import reduce
from operator import and_

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetlens.session import scratch_path

INDEX_SUFFIX = "_places"  # of the folder beside a history table that says where its runs or captures lie


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str] | str) -> None:
    """Write ``df`` so that exactly the partitions it contains are replaced.

    Rows are rebalanced on the partition columns before the write, so each partition value
    lands in few files; adaptive execution splits a value too large for one task (a server
    holding a third of the rows) into several and packs small values together.
    """
    cols = [partition_by] if isinstance(partition_by, str) else list(partition_by)
    (df.hint("rebalance", *cols)
       .write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy(*cols)
       .parquet(path))


def read_stored(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame | None:
    """A stored table, or None where nothing has been stored yet."""
    try:
        return (spark.read.schema(schema) if schema else spark.read).parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared scratch folder and read it back, so that it no longer depends on its inputs."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def rows_of(stored: DataFrame, partition_col: str, values: Collection) -> DataFrame:
    """The stored rows of some partitions; the values are literals, so that only those partitions are read."""
    found = F.col(partition_col).isin([v for v in values if v is not None])
    return stored.where(found | F.col(partition_col).isNull() if None in values else found)


def _same(keys: Sequence[str]) -> Column:
    """Whether the columns of keys equal those with an underscore in front, nulls included."""
    return reduce(and_, (F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys))


def _underscored(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.select(*(F.col(k).alias(f"_{k}") for k in keys)).distinct()


def places_of(spark: SparkSession, path: str, partition_col: str, keys: Sequence[str]) -> DataFrame | None:
    """Which partitions of a stored table each run or capture occupies, or None where nothing is stored.

    The index lies beside the table and has one row per run or capture and partition, named by the first two of ``keys``.
    A table without one gets it here, which is the only time that all of its rows are read.
    """
    index = path.rstrip("/") + INDEX_SUFFIX
    known = read_stored(spark, index)
    if known is None and (stored := read_stored(spark, path)) is not None:
        stored.select(*dict.fromkeys([*keys[:2], partition_col])).distinct().write.parquet(index)
        known = read_stored(spark, index)
    return known


def replace_rows(df: DataFrame, path: str, partition_col: str, keys: Sequence[str], covered: DataFrame) -> DataFrame:
    """Replace the stored rows whose ``keys`` are among those of ``covered`` by ``df``; return the new rows.

    Only the partitions that hold old or new rows of those keys are read and rewritten, with the rows of all other keys as
    they were. Partitions that end up without rows are emptied. The first two of ``keys`` name a run or capture, whose
    partitions are looked up in an index. The index learns of new rows before they are stored, so that a job that stops
    in between leaves it with too many partitions, never too few.
    """
    spark, run = df.sparkSession, list(keys[:2])
    new = staged(df, "new")
    places = new.select(*dict.fromkeys([*run, partition_col])).distinct()
    known, index = places_of(spark, path, partition_col, keys), path.rstrip("/") + INDEX_SUFFIX
    if known is None:
        places.write.mode("append").parquet(index)
        overwrite_partitions(new, path, partition_col)
        return new
    done = staged(_underscored(covered, keys), "covered")
    old = known.join(done, _same(run), "left_semi").select(partition_col)
    touched = {r[0] for r in old.union(new.select(partition_col)).distinct().collect()}  # dates or servers, so there are few
    added = staged(places.join(_underscored(known, places.columns), _same(places.columns), "left_anti"), "places")
    added.write.mode("append").parquet(index)
    kept = rows_of(spark.read.parquet(path), partition_col, touched).join(done, _same(keys), "left_anti")
    result = staged(new.unionByName(kept.select(*new.columns)), "result")
    overwrite_partitions(result, path, partition_col)
    filled = {r[0] for r in result.select(partition_col).distinct().collect()}
    empty_partitions(spark, path, partition_col, sorted(touched - filled))
    return new


def append_new(spark: SparkSession, df: DataFrame, path: str, keys: list[str], date_col: str) -> DataFrame:
    """Append the rows of ``df`` whose key is not stored yet; returns the rows appended.

    Used for incremental loads (job history, alerts) where a row may be offered again by a
    later collection. The table is partitioned by the date of ``date_col``, which a key never
    changes, so only the stored keys of the dates on offer are read.
    """
    part = date_col.replace("_ts", "") + "_date"
    offered = staged(df.withColumn(part, F.to_date(date_col)), "offered")
    stored = read_stored(spark, path)
    if stored is not None:
        dates = {r[0] for r in offered.select(part).distinct().collect()}
        offered = staged(offered.join(rows_of(stored, part, dates).select(*keys), keys, "left_anti"), "append")
    offered.hint("rebalance", part).write.mode("append").partitionBy(part).parquet(path)
    return offered.select(*df.columns)


def empty_partitions(spark: SparkSession, path: str, partition_col: str, dates: list) -> None:
    """Overwrite the partitions of some dates with nothing.

    The table is registered as an external table over ``path`` for the statements and
    unregistered after, so only Spark's partition overwrite touches the files.
    """
    if not dates:
        return
    columns = [f for f in spark.read.parquet(path).schema.fields if f.name != partition_col]
    empty = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in columns)
    name = "fleetlens_retention_" + os.urandom(4).hex()
    spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{path}'")
    try:
        spark.sql(f"MSCK REPAIR TABLE {name}")
        for day in dates:
            spark.sql(f"INSERT OVERWRITE TABLE {name} PARTITION ({partition_col} = DATE'{day}') "
                      f"SELECT {empty} WHERE false")
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")

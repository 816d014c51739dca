"""Wait-statistics and virtual-file-statistics jobs.

The collectors read cumulative counters every 120 s during a sampling run. These jobs turn
them into per-interval deltas, store them as history partitioned by sample date, and derive
the fleet's wait profile and a data-quality report of the landed samples.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators import counters
from fleetlens.plans._common import history_dir, load, store
from fleetlens.sources.sinks import empty_partitions, overwrite_partitions, staged


def server_wait_deltas(spark: SparkSession, data_dir: str, store_dir: str | None = None,
                       runs: DataFrame | None = None) -> DataFrame:
    """Whole wait-statistics job: landed wait samples to per-interval deltas, stored as history.

    Repeated rows count once; strict continuity (a wait type missing from one sample of a
    run, or first seen mid-run, is dropped from then on). The deltas are
    written to ``wait_deltas`` partitioned by sample date. ``runs`` (server, run_id) limits
    the job to some runs; the stored rows of all others stay.
    """
    samples = load(spark, data_dir, "wait_samples")
    if runs is not None:
        samples = samples.join(runs.select("server", "run_id"), ["server", "run_id"], "left_semi")
    deltas = counters.wait_deltas(samples, continuity="strict")
    return store(deltas, store_dir or history_dir(spark, data_dir), "wait_deltas", "sample_ts", ["server", "run_id"], samples)


def wait_deltas_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wait deltas where a wait type absent from the previous sample restarts as a first sample."""
    d = counters.wait_deltas(load(spark, data_dir, "wait_samples"), continuity="restart")
    return d.select("server", "run_id", "sample_ts", "wait_type", "wait_ms", "wait_ms_delta",
                    "waiting_tasks_delta", "max_wait_ms_delta", "signal_wait_ms_delta",
                    "interval_ms", "is_first")


def file_io_deltas(spark: SparkSession, data_dir: str, db_id: int = -1, file_id: int = -1,
                   store_dir: str | None = None) -> DataFrame:
    """Whole virtual-file-statistics job: per file and run, per-interval I/O deltas as history."""
    samples = load(spark, data_dir, "file_samples")
    keys = ["server", "run_id"]
    for name, wanted in (("db_id", db_id), ("file_id", file_id)):
        if wanted != -1:
            samples = samples.where(F.col(name) == wanted)
            keys.append(name)
    d = counters.file_io_deltas(samples, db_id, file_id)
    return store(d, store_dir or history_dir(spark, data_dir), "file_io_deltas", "sample_ts", keys, samples)


def wait_totals_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fleet wait profile: per server and wait type, wait and signal time over all runs."""
    deltas = counters.wait_deltas(load(spark, data_dir, "wait_samples"))
    return counters.wait_totals(deltas).select(
        "server", "wait_type", "wait_ms", "signal_wait_ms", "intervals", "runs", "share")


def top_waits_per_server(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` wait types with the most accrued wait time on each server."""
    deltas = counters.wait_deltas(load(spark, data_dir, "wait_samples"))
    return counters.top_waits(counters.wait_totals(deltas), k)


def wait_sample_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation report of landed wait samples per sampling run."""
    return counters.wait_sample_quality(load(spark, data_dir, "wait_samples"))


def purge_history(spark: SparkSession, data_dir: str, as_of=None, days: int = 7,
                  store_dir: str | None = None) -> DataFrame:
    """Wait history within ``days`` of ``as_of`` (default: the newest sample), repeats kept.

    The stored sample history loses the older rows too, also those of runs that the data
    folder no longer holds.
    """
    samples = load(spark, data_dir, "wait_samples")
    ref = as_of
    if ref is None:
        ref = samples.agg(F.max("sample_ts")).first()[0]
    kept = counters.purge_before(samples, ref, days)
    folder = store_dir or history_dir(spark, data_dir)
    kept = store(kept.select("server", "run_id", "sample_ts", "wait_type", "wait_ms"), folder, "wait_history", "sample_ts",
                 ["server", "run_id"], samples)
    if ref is not None:
        purge_stored_history(spark, f"{folder}/wait_history", ref, days)
    return kept


def purge_stored_history(spark: SparkSession, history_path: str, as_of, days: int,
                         ts: str = "sample_ts", partition_col: str = "sample_date") -> None:
    """Rewrite a stored history (partitioned by the date of ``ts``) so that rows older than
    ``as_of - days`` are gone: the partition holding the cutoff keeps only its newer rows,
    and every older partition is overwritten with nothing.
    """
    cutoff = as_of - dt.timedelta(days=days)
    stored = spark.read.parquet(history_path)
    kept = staged(counters.purge_before(
        stored.where(F.col(partition_col) == F.lit(cutoff.date())), cutoff, 0, ts), "purge")
    overwrite_partitions(kept, history_path, partition_col)
    last = cutoff.date() - dt.timedelta(days=0 if kept.isEmpty() else 1)
    old = stored.select(partition_col).distinct().where(F.col(partition_col) <= F.lit(last)).collect()
    empty_partitions(spark, history_path, partition_col, [r[0] for r in old])


# DuckDB statement of the strict-continuity deltas, written as a self join on the previous
# sample number so it shares no window logic with the Spark job.
SERVER_WAIT_DELTAS_SQL = """
WITH d AS (SELECT DISTINCT ON (server, run_id, sample_ts, wait_type) * FROM wait_samples),
s AS (SELECT server, run_id, sample_ts,
             dense_rank() OVER (PARTITION BY server, run_id ORDER BY sample_ts) AS sn
      FROM (SELECT DISTINCT server, run_id, sample_ts FROM d)),
x AS (SELECT d.*, s.sn,
             count(*) OVER (PARTITION BY d.server, d.run_id, d.wait_type ORDER BY d.sample_ts) AS cn
      FROM d JOIN s USING (server, run_id, sample_ts)),
k AS (SELECT * FROM x WHERE cn = sn)
SELECT c.server, c.run_id, c.sample_ts, c.wait_type,
       c.waiting_tasks, c.waiting_tasks - p.waiting_tasks AS waiting_tasks_delta,
       c.wait_ms, c.wait_ms - p.wait_ms AS wait_ms_delta,
       c.max_wait_ms, c.max_wait_ms - p.max_wait_ms AS max_wait_ms_delta,
       c.signal_wait_ms, c.signal_wait_ms - p.signal_wait_ms AS signal_wait_ms_delta,
       (epoch_us(c.sample_ts) - epoch_us(p.sample_ts)) // 1000 AS interval_ms,
       c.sn = 1 AS is_first
FROM k c LEFT JOIN k p
  ON p.server = c.server AND p.run_id = c.run_id AND p.wait_type = c.wait_type AND p.sn = c.sn - 1
"""

WAIT_DELTAS_RESTART_SQL = """
WITH d AS (SELECT DISTINCT ON (server, run_id, sample_ts, wait_type) * FROM wait_samples),
s AS (SELECT server, run_id, sample_ts,
             lag(sample_ts) OVER (PARTITION BY server, run_id ORDER BY sample_ts) AS prev_ts
      FROM (SELECT DISTINCT server, run_id, sample_ts FROM d))
SELECT c.server, c.run_id, c.sample_ts, c.wait_type, c.wait_ms,
       c.wait_ms - p.wait_ms AS wait_ms_delta,
       c.waiting_tasks - p.waiting_tasks AS waiting_tasks_delta,
       c.max_wait_ms - p.max_wait_ms AS max_wait_ms_delta,
       c.signal_wait_ms - p.signal_wait_ms AS signal_wait_ms_delta,
       CASE WHEN p.sample_ts IS NOT NULL
            THEN (epoch_us(c.sample_ts) - epoch_us(p.sample_ts)) // 1000 END AS interval_ms,
       p.sample_ts IS NULL AS is_first
FROM d c JOIN s USING (server, run_id, sample_ts)
LEFT JOIN d p ON p.server = c.server AND p.run_id = c.run_id AND p.wait_type = c.wait_type
             AND p.sample_ts = s.prev_ts
"""

FILE_IO_DELTAS_SQL = """
WITH d AS (SELECT DISTINCT ON (server, run_id, sample_ts, db_id, file_id) * FROM file_samples),
s AS (SELECT server, run_id, sample_ts,
             dense_rank() OVER (PARTITION BY server, run_id ORDER BY sample_ts) AS sn
      FROM (SELECT DISTINCT server, run_id, sample_ts FROM d)),
x AS (SELECT d.*, s.sn,
             count(*) OVER (PARTITION BY d.server, d.run_id, d.db_id, d.file_id ORDER BY d.sample_ts) AS cn
      FROM d JOIN s USING (server, run_id, sample_ts)),
k AS (SELECT * FROM x WHERE cn = sn)
SELECT c.server, c.run_id, c.sample_ts, c.db_id, c.file_id,
       c.num_reads - p.num_reads AS num_reads_delta, c.num_writes - p.num_writes AS num_writes_delta,
       c.bytes_read - p.bytes_read AS bytes_read_delta,
       c.bytes_written - p.bytes_written AS bytes_written_delta,
       c.io_stall_ms - p.io_stall_ms AS io_stall_ms_delta,
       c.io_stall_read_ms - p.io_stall_read_ms AS io_stall_read_ms_delta,
       c.io_stall_write_ms - p.io_stall_write_ms AS io_stall_write_ms_delta,
       c.num_reads AS num_reads_total, c.num_writes AS num_writes_total,
       c.io_stall_ms AS io_stall_ms_total,
       (epoch_us(c.sample_ts) - epoch_us(p.sample_ts)) // 1000 AS interval_ms,
       c.sn = 1 AS is_first
FROM k c LEFT JOIN k p
  ON p.server = c.server AND p.run_id = c.run_id AND p.db_id = c.db_id AND p.file_id = c.file_id
 AND p.sn = c.sn - 1
"""

WAIT_TOTALS_BY_TYPE_SQL = """
WITH t AS (
  SELECT server, wait_type,
         coalesce(sum(wait_ms_delta) FILTER (WHERE wait_ms_delta >= 0), 0) AS wait_ms,
         coalesce(sum(signal_wait_ms_delta) FILTER (WHERE signal_wait_ms_delta >= 0), 0) AS signal_wait_ms,
         count(*) AS intervals, count(DISTINCT run_id) AS runs
  FROM (""" + SERVER_WAIT_DELTAS_SQL + """) WHERE NOT is_first GROUP BY server, wait_type)
SELECT t.*, CASE WHEN s.tot <> 0 THEN t.wait_ms / s.tot END AS share
FROM t JOIN (SELECT server, sum(wait_ms) AS tot FROM t GROUP BY server) s USING (server)
"""

TOP_WAITS_PER_SERVER_SQL = """
WITH t AS (""" + WAIT_TOTALS_BY_TYPE_SQL + """)
SELECT server, rank, wait_type, wait_ms, pct FROM (
  SELECT server, wait_type, wait_ms,
         CAST(row_number() OVER (PARTITION BY server ORDER BY wait_ms DESC, wait_type) AS INT) AS rank,
         CASE WHEN sum(wait_ms) OVER (PARTITION BY server) <> 0
              THEN 100.0 * wait_ms / sum(wait_ms) OVER (PARTITION BY server) END AS pct
  FROM t) WHERE rank <= 5
"""

WAIT_SAMPLE_QUALITY_SQL = """
WITH d AS (SELECT DISTINCT * FROM wait_samples),
pairs AS (SELECT DISTINCT server, run_id, sample_ts, wait_type, wait_ms FROM d),
s AS (SELECT server, run_id, sample_ts,
             lag(sample_ts) OVER (PARTITION BY server, run_id ORDER BY sample_ts) AS prev_ts
      FROM (SELECT DISTINCT server, run_id, sample_ts FROM d)),
drops AS (SELECT c.server, c.run_id, count(*) AS counter_drops
          FROM pairs c JOIN s USING (server, run_id, sample_ts)
          JOIN pairs p ON p.server = c.server AND p.run_id = c.run_id
                      AND p.wait_type = c.wait_type AND p.sample_ts = s.prev_ts
          WHERE c.wait_ms < p.wait_ms GROUP BY 1, 2),
raw AS (SELECT server, run_id, count(*) AS rows FROM wait_samples GROUP BY 1, 2),
agg AS (SELECT server, run_id, count(*) AS distinct_rows,
               count(DISTINCT sample_ts) AS samples, count(DISTINCT wait_type) AS wait_types,
               count(*) FILTER (WHERE landed_ts > sample_ts + INTERVAL 5 MINUTE) AS late_rows,
               count(*) FILTER (WHERE signal_wait_ms IS NULL) AS null_signal,
               count(DISTINCT (sample_ts, wait_type)) AS pairs
        FROM d GROUP BY 1, 2)
SELECT a.server, a.run_id, r.rows, r.rows - a.distinct_rows AS repeated_rows, a.samples,
       a.wait_types, a.late_rows, a.null_signal,
       a.samples * a.wait_types - a.pairs AS missing_readings,
       coalesce(x.counter_drops, 0) AS counter_drops
FROM agg a JOIN raw r USING (server, run_id) LEFT JOIN drops x USING (server, run_id)
"""

PURGE_HISTORY_SQL = """
SELECT server, run_id, sample_ts, wait_type, wait_ms FROM wait_samples
WHERE sample_ts >= (SELECT max(sample_ts) FROM wait_samples) - INTERVAL 7 DAY
"""

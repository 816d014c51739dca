"""Blocking-capture jobs: long waiters, their blockers, chains history, alerts and episodes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from fleetlens.operators import blocking
from fleetlens.plans._common import history_dir, load, store
from fleetlens.sources.sinks import append_new

BLOCKED_COLUMNS = ["server", "run_id", "sample_ts", "spid", "ecid", "blocked", "wait_ms",
                   "wait_code", "login", "host", "program", "db_id", "sql_text"]
BLOCKING_COLUMNS = ["server", "run_id", "sample_ts", "spid", "ecid", "blocked", "wait_ms",
                    "login", "host", "program", "db_id", "sql_text"]


def blocked_sessions(spark: SparkSession, data_dir: str,
                     max_wait_ms: int = blocking.DEFAULT_MAX_WAIT_MS) -> DataFrame:
    """Sessions waiting on a blocker longer than the limit whose statement text was captured."""
    rows = blocking.blocked_sessions(load(spark, data_dir, "session_samples"), max_wait_ms)
    return rows.select(*BLOCKED_COLUMNS)


def blocking_sessions(spark: SparkSession, data_dir: str,
                      max_wait_ms: int = blocking.DEFAULT_MAX_WAIT_MS) -> DataFrame:
    """Sessions that directly block a long waiter in the same sample (one hop)."""
    rows = blocking.blocking_sessions(load(spark, data_dir, "session_samples"), max_wait_ms)
    return rows.select(*BLOCKING_COLUMNS)


def blocking_chains(spark: SparkSession, data_dir: str,
                    max_wait_ms: int = blocking.DEFAULT_MAX_WAIT_MS,
                    store_dir: str | None = None) -> DataFrame:
    """Whole blocking-capture job: chains per sample, stored as history by sample date."""
    samples = load(spark, data_dir, "session_samples")
    chains = blocking.blocking_chains(samples, load(spark, data_dir, "db_snapshots"), max_wait_ms)
    return store(chains, store_dir or history_dir(spark, data_dir), "blocking_chains", "sample_ts", ["server", "run_id"], samples)


def blocking_alerts(spark: SparkSession, data_dir: str, ignore_programs: Sequence[str] = (),
                    ignore_hosts: Sequence[str] = (), ignore_logins: Sequence[str] = (),
                    store_dir: str | None = None) -> DataFrame:
    """One alert per sample with a non-ignored head; stored once per sample, never twice."""
    samples = load(spark, data_dir, "session_samples")
    chains = blocking.blocking_chains(samples, load(spark, data_dir, "db_snapshots"))
    alerts = blocking.blocking_alerts(chains, ignore_programs, ignore_hosts, ignore_logins)
    append_new(spark, alerts, (store_dir or history_dir(spark, data_dir)) + "/blocking_alerts", blocking.SAMPLE_KEY, "sample_ts")
    return alerts


def blocking_episodes(spark: SparkSession, data_dir: str, gap_seconds: int = 90) -> DataFrame:
    """Consecutive alerts of the same blocking head grouped into episodes."""
    samples = load(spark, data_dir, "session_samples")
    chains = blocking.blocking_chains(samples, load(spark, data_dir, "db_snapshots"))
    return blocking.blocking_episodes(blocking.blocking_alerts(chains), gap_seconds)


def decode_wait_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each session sample's wait code with its label (catch-all for unknown codes)."""
    sessions = load(spark, data_dir, "session_samples").dropDuplicates(blocking.SESSION_KEY)
    return blocking.decode_wait_type(sessions).select(
        *blocking.SESSION_KEY, "wait_code", "wait_label")


def session_activity(spark: SparkSession, data_dir: str, spid: int | None = None,
                     login: str | None = None, exclude_system: bool = False) -> DataFrame:
    """Sessions by id, login or all, with open transactions and current database name."""
    return blocking.session_activity(load(spark, data_dir, "session_samples"),
                                     load(spark, data_dir, "db_snapshots"), spid, login,
                                     exclude_system)


def table_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tables named on each line of the captured statements."""
    return blocking.table_references(load(spark, data_dir, "session_samples"))


def distinct_logins_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct non-system logins per server and day."""
    return blocking.distinct_logins_approx(load(spark, data_dir, "session_samples"))


_SESSIONS_ONCE = "(SELECT DISTINCT ON (server, run_id, sample_ts, spid, ecid) * FROM session_samples)"

def statement_workload(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Whole workload-profile job: how often each shape of statement runs and waits, stored per server."""
    samples = load(spark, data_dir, "session_samples")
    return store(blocking.statement_workload(samples), store_dir or history_dir(spark, data_dir), "statement_workload",
                 "last_seen", ["server"], samples)


BLOCKED_SESSIONS_SQL = f"""
SELECT server, run_id, sample_ts, spid, ecid, blocked, wait_ms, wait_code, login, host,
       program, db_id, sql_text
FROM {_SESSIONS_ONCE}
WHERE blocked > 0 AND wait_ms > 28000 AND sql_text IS NOT NULL
"""

BLOCKING_SESSIONS_SQL = f"""
WITH s AS {_SESSIONS_ONCE}
SELECT server, run_id, sample_ts, spid, ecid, blocked, wait_ms, login, host, program, db_id,
       sql_text
FROM s b
WHERE sql_text IS NOT NULL
  AND EXISTS (SELECT 1 FROM s w WHERE w.server = b.server AND w.run_id = b.run_id
                AND w.sample_ts = b.sample_ts AND w.blocked = b.spid
                AND w.blocked > 0 AND w.wait_ms > 28000)
"""

BLOCKING_CHAINS_SQL = f"""
WITH s AS {_SESSIONS_ONCE},
cand AS (
  SELECT * FROM s WHERE blocked > 0 AND wait_ms > 28000 AND sql_text IS NOT NULL
  UNION
  SELECT b.* FROM s b WHERE sql_text IS NOT NULL AND EXISTS (
    SELECT 1 FROM s w WHERE w.server = b.server AND w.run_id = b.run_id
      AND w.sample_ts = b.sample_ts AND w.blocked = b.spid AND w.blocked > 0 AND w.wait_ms > 28000)),
kept AS (SELECT * FROM cand
         QUALIFY row_number() OVER (PARTITION BY server, run_id, sample_ts, spid
                                    ORDER BY wait_ms DESC, ecid) = 1)
SELECT k.server, k.run_id, k.sample_ts, k.spid, k.ecid, k.blocked AS blocking_spid,
       k.blocked = 0 AS is_head, k.wait_ms, k.wait_code, k.cpu_ms // 1000 AS cpu_seconds,
       k.login, k.nt_domain, k.nt_user, k.host, k.program, k.db_id,
       (SELECT arg_max(d.db_name, d.capture_ts) FROM db_snapshots d
        WHERE d.server = k.server AND d.db_id = k.db_id AND d.capture_ts <= k.sample_ts) AS db_name,
       k.sql_text, k.input_buffer
FROM kept k
"""

BLOCKING_EPISODES_SQL = f"""
WITH c AS ({BLOCKING_CHAINS_SQL}),
a AS (SELECT server, run_id, sample_ts, max(wait_ms) AS max_wait_ms,
             min(spid) FILTER (WHERE is_head) AS head_spid
      FROM c GROUP BY ALL HAVING min(spid) FILTER (WHERE is_head) IS NOT NULL),
g AS (SELECT *, CASE WHEN lag(sample_ts) OVER w IS NULL
                       OR epoch_us(sample_ts) - epoch_us(lag(sample_ts) OVER w) > 90000000
                     THEN 1 ELSE 0 END AS new_ep
      FROM a WINDOW w AS (PARTITION BY server, run_id, head_spid ORDER BY sample_ts)),
n AS (SELECT *, sum(new_ep) OVER (PARTITION BY server, run_id, head_spid ORDER BY sample_ts
                                   ROWS UNBOUNDED PRECEDING) AS ep FROM g)
SELECT server, run_id, head_spid, min(sample_ts) AS episode_start, max(sample_ts) AS episode_end,
       count(*) AS alerts, (epoch_us(max(sample_ts)) - epoch_us(min(sample_ts))) // 1000000 AS seconds,
       max(max_wait_ms) AS max_wait_ms
FROM n GROUP BY server, run_id, head_spid, ep
"""

SESSION_ACTIVITY_SQL = f"""
SELECT k.server, k.run_id, k.sample_ts, k.spid, k.ecid, k.status, k.login, k.host, k.program,
       k.command, k.db_id,
       (SELECT arg_max(d.db_name, d.capture_ts) FROM db_snapshots d
        WHERE d.server = k.server AND d.db_id = k.db_id AND d.capture_ts <= k.sample_ts) AS db_name,
       k.open_tran, k.cpu_ms, k.wait_ms
FROM {_SESSIONS_ONCE} k
"""

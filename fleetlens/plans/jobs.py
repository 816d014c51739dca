"""Scheduled-job collections and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.operators import jobs
from fleetlens.operators.history import latest_rows
from fleetlens.operators.joins import bounded_broadcast
from fleetlens.plans._common import history_dir, load, store
from fleetlens.sources.sinks import append_new

HISTORY_COLUMNS = ["server", "instance_id", "job_name", "step_name", "run_status", "run_start",
                   "duration_seconds"]


def agent_job_status(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Whole job-status collection, stored as a job-status table by capture date."""
    out = jobs.job_status(load(spark, data_dir, "agent_jobs"))
    return store(out, store_dir or history_dir(spark, data_dir), "job_status", "capture_ts", ["server", "capture_ts"])


def decode_weekdays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly schedules with their day masks as weekday names."""
    return jobs.decode_weekdays(load(spark, data_dir, "agent_jobs"))


def decode_packed_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readable dates, times and durations of job history rows with exact seconds."""
    return jobs.decode_packed_times(load(spark, data_dir, "job_history"))


def agent_job_schedules(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Whole schedule report of each server's latest capture, stored by capture date."""
    agent_jobs = load(spark, data_dir, "agent_jobs")
    out = jobs.job_schedules(agent_jobs)
    cap = latest_rows(agent_jobs, ["server"], "capture_ts").select("server", "capture_ts").distinct()
    stamped = out.join(bounded_broadcast(cap), "server")
    return store(stamped, store_dir or history_dir(spark, data_dir), "job_schedules", "capture_ts", ["server", "capture_ts"],
                 cap).select(*out.columns)


def agent_job_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each job's steps with last outcome; jobs without steps kept."""
    return jobs.job_steps(load(spark, data_dir, "agent_jobs"), load(spark, data_dir, "job_history"))


def agent_job_history(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Whole job-history collection; instance ids not yet stored are appended to the stored history."""
    runs = jobs.step_runs(load(spark, data_dir, "job_history"))
    append_new(spark, runs, (store_dir or history_dir(spark, data_dir)) + "/job_history", ["server", "instance_id"], "run_start")
    return runs


def filter_job_history(spark: SparkSession, data_dir: str, job_name: str | None = None,
                       start=None, end=None, outcome: int | None = None) -> DataFrame:
    """Step runs filtered by job name, time window and outcome, each optional."""
    runs = jobs.step_runs(load(spark, data_dir, "job_history"))
    return jobs.filter_job_history(runs, job_name, start, end, outcome).select(*HISTORY_COLUMNS)


def agent_inventory(spark: SparkSession, data_dir: str, kind: str = "job",
                    name: str | None = None) -> DataFrame:
    """Agent objects by kind and name."""
    return jobs.agent_inventory(load(spark, data_dir, "agent_jobs"), kind, name)


def job_failure_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per job: runs, failures, failure rate, last run and last failure."""
    return jobs.job_failure_rates(load(spark, data_dir, "job_history"))


def job_duration_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 95th percentile of each job's run duration."""
    return jobs.job_duration_percentiles(load(spark, data_dir, "job_history"))


def long_running_job_runs(spark: SparkSession, data_dir: str, min_runs: int = 5) -> DataFrame:
    """Runs longer than three times their job's median duration."""
    return jobs.long_running_job_runs(load(spark, data_dir, "job_history"), min_runs)


def _date_text(c: str) -> str:
    return (f"CASE WHEN {c} IS NULL OR {c} = 0 THEN NULL ELSE "
            f"printf('%04d-%02d-%02d', {c} // 10000, ({c} // 100) % 100, {c} % 100) END")


def _time_text(c: str) -> str:
    return f"printf('%02d:%02d:%02d', {c} // 10000, ({c} // 100) % 100, {c} % 100)"


def _seconds(c: str) -> str:
    return f"CAST(({c} // 10000) * 3600 + (({c} // 100) % 100) * 60 + {c} % 100 AS BIGINT)"


def _start(d: str, t: str) -> str:
    return (f"try(make_timestamp({d} // 10000, ({d} // 100) % 100, {d} % 100, {t} // 10000, "
            f"({t} // 100) % 100, {t} % 100))")


AGENT_JOB_STATUS_SQL = f"""
SELECT server, capture_ts, job_id, any_value(job_name) AS job_name, any_value(job_enabled) AS job_enabled,
       any_value(category) AS category, any_value(last_run_outcome) AS last_run_outcome,
       any_value(last_outcome_message) AS last_outcome_message,
       any_value({_date_text('last_run_date')}) AS last_run_date_text,
       any_value(CASE WHEN last_run_date = 0 THEN NULL ELSE {_time_text('last_run_time')} END) AS last_run_time_text,
       any_value({_seconds('last_run_duration')}) AS last_run_seconds, any_value(is_running) AS is_running
FROM agent_jobs GROUP BY server, capture_ts, job_id
"""

DECODE_WEEKDAYS_SQL = """
SELECT DISTINCT server, schedule_id, freq_interval,
       concat_ws(',', CASE WHEN freq_interval & 1 <> 0 THEN 'sunday' END,
                      CASE WHEN freq_interval & 2 <> 0 THEN 'monday' END,
                      CASE WHEN freq_interval & 4 <> 0 THEN 'tuesday' END,
                      CASE WHEN freq_interval & 8 <> 0 THEN 'wednesday' END,
                      CASE WHEN freq_interval & 16 <> 0 THEN 'thursday' END,
                      CASE WHEN freq_interval & 32 <> 0 THEN 'friday' END,
                      CASE WHEN freq_interval & 64 <> 0 THEN 'saturday' END) AS weekdays
FROM agent_jobs WHERE freq_type = 8
"""

DECODE_PACKED_TIMES_SQL = f"""
SELECT server, instance_id, {_date_text('run_date')} AS run_date_text,
       {_time_text('run_time')} AS run_time_text,
       CASE WHEN run_duration < 1000000 THEN {_time_text('run_duration')} ELSE '00:00:00' END AS duration_text,
       {_seconds('run_duration')} AS duration_seconds
FROM (SELECT DISTINCT ON (server, instance_id) * FROM job_history)
"""

AGENT_JOB_HISTORY_SQL = f"""
SELECT server, instance_id, job_id, job_name, step_id, step_name, run_status,
       {_start('run_date', 'run_time')} AS run_start, {_seconds('run_duration')} AS duration_seconds,
       retries_attempted, sql_severity, message
FROM (SELECT DISTINCT ON (server, instance_id) * FROM job_history
      WHERE step_id <> 0 AND step_name IS NOT NULL AND step_name <> '(Job outcome)')
"""

FILTER_JOB_HISTORY_SQL = f"""
SELECT server, instance_id, job_name, step_name, run_status, run_start, duration_seconds
FROM ({AGENT_JOB_HISTORY_SQL})
"""

_OUTCOMES = f"""
SELECT server, job_id, instance_id, job_name, run_status,
       {_start('run_date', 'run_time')} AS run_start, {_seconds('run_duration')} AS duration_seconds
FROM (SELECT DISTINCT ON (server, instance_id) * FROM job_history WHERE step_id = 0)
"""

JOB_FAILURE_RATES_SQL = f"""
SELECT server, job_id, arg_max(job_name, (run_start, instance_id)) AS job_name, count(*) AS runs,
       count(*) FILTER (WHERE run_status = 0) AS failures,
       count(*) FILTER (WHERE run_status = 0) / count(*) AS failure_rate,
       max(run_start) AS last_run, max(run_start) FILTER (WHERE run_status = 0) AS last_failure
FROM ({_OUTCOMES}) GROUP BY server, job_id
"""

LONG_RUNNING_JOB_RUNS_SQL = f"""
WITH o AS ({_OUTCOMES}),
r AS (SELECT *, row_number() OVER (PARTITION BY server, job_id ORDER BY duration_seconds) AS pos,
             count(*) OVER (PARTITION BY server, job_id) AS n FROM o),
m AS (SELECT server, job_id, duration_seconds AS median_seconds FROM r
      WHERE n >= 5 AND pos = CAST(ceil(n / 2) AS BIGINT))
SELECT o.server, o.job_id, o.instance_id, o.job_name, o.run_start, o.duration_seconds,
       m.median_seconds,
       CASE WHEN m.median_seconds <> 0 THEN o.duration_seconds / m.median_seconds END AS ratio
FROM o JOIN m USING (server, job_id) WHERE o.duration_seconds > 3 * m.median_seconds
"""

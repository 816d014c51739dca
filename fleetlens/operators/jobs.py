"""Scheduled-job analytics: status, schedules, steps, run history and run statistics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.packed import (packed_date_text, packed_duration_seconds,
                                        packed_duration_text, packed_time_text, packed_timestamp)
from fleetlens.operators.history import latest_rows

# Weekly schedule day mask: bit value and weekday name, Sunday first.
WEEKDAY_BITS = ((1, "sunday"), (2, "monday"), (4, "tuesday"), (8, "wednesday"),
                (16, "thursday"), (32, "friday"), (64, "saturday"))

# Schedule frequency types.
FREQUENCY_NAMES = {1: "Once", 4: "Daily", 8: "Weekly", 16: "Monthly", 32: "Monthly relative",
                   64: "Agent start", 128: "Idle"}

# Relative week of a monthly-relative schedule.
RELATIVE_WEEK_NAMES = {1: "first", 2: "second", 4: "third", 8: "fourth", 16: "last"}

# Day of a monthly-relative schedule.
RELATIVE_DAY_NAMES = {1: "sunday", 2: "monday", 3: "tuesday", 4: "wednesday", 5: "thursday",
                      6: "friday", 7: "saturday", 8: "day", 9: "weekday", 10: "weekend day"}

# Sub-day units: 1 runs once at the start time, the others repeat every N units.
SUBDAY_UNITS = {2: "second", 4: "minute", 8: "hour"}


def _lookup(table: dict, col: Column) -> Column:
    pairs = []
    for k, v in table.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), col)


def weekday_list(mask: Column) -> Column:
    """Comma list of the weekdays set in a day mask, Sunday first; 0 gives ''."""
    return F.concat_ws(",", *[F.when((mask.bitwiseAND(bit)) != 0, F.lit(name))
                              for bit, name in WEEKDAY_BITS])


def job_status(agent_jobs: DataFrame) -> DataFrame:
    """Each job at each capture with its last outcome, message, date, time and duration."""
    jobs = agent_jobs.dropDuplicates(["server", "capture_ts", "job_id"])
    never = F.col("last_run_date") == 0
    return jobs.select(
        "server", "capture_ts", "job_id", "job_name", "job_enabled", "category",
        "last_run_outcome", "last_outcome_message",
        packed_date_text("last_run_date").alias("last_run_date_text"),
        F.when(~never, packed_time_text("last_run_time")).alias("last_run_time_text"),
        packed_duration_seconds("last_run_duration").alias("last_run_seconds"), "is_running")


def decode_weekdays(agent_jobs: DataFrame) -> DataFrame:
    """Distinct weekly schedules with their day mask as weekday names."""
    weekly = agent_jobs.where(F.col("freq_type") == 8).select(
        "server", "schedule_id", "freq_interval").distinct()
    return weekly.withColumn("weekdays", weekday_list(F.col("freq_interval")))


def job_schedules(agent_jobs: DataFrame) -> DataFrame:
    """Every job of each server's latest capture with each schedule decoded; jobs without a
    schedule get one ``No Schedule`` row with ``NA`` in the decoded columns.
    """
    latest = latest_rows(agent_jobs, ["server"], "capture_ts")
    rows = latest.dropDuplicates(["server", "job_id", "schedule_id"])
    ft, fi = F.col("freq_type"), F.col("freq_interval")
    n_sub = F.col("freq_subday_interval").cast("string")
    days = (F.when(ft == 4, F.concat(F.lit("every "), fi.cast("string"), F.lit(" day(s)")))
            .when(ft == 8, weekday_list(fi))
            .when(ft == 16, F.concat(F.lit("day "), fi.cast("string")))
            .when(ft == 32, F.concat_ws(" ", _lookup(RELATIVE_WEEK_NAMES, F.col("freq_relative_interval")),
                                        _lookup(RELATIVE_DAY_NAMES, fi)))
            .otherwise("NA"))
    unit = _lookup(SUBDAY_UNITS, F.col("freq_subday_type"))
    subday = (F.when(ft.isin(64, 128), "NA")
              .when(F.col("freq_subday_type") == 1, "once at time")
              .when(unit.isNotNull(), F.concat(F.lit("every "), n_sub, F.lit(" "), unit, F.lit("(s)")))
              .otherwise("NA"))
    recurrence = F.when(ft.isin(8, 16, 32), F.col("freq_recurrence_factor").cast("string")).otherwise("NA")
    has = F.col("schedule_id").isNotNull()

    def dec(c: Column) -> Column:
        return F.when(has, F.coalesce(c, F.lit("NA"))).otherwise("NA")

    return rows.select(
        "server", "job_id", "schedule_id", "job_name", "schedule_name",
        F.when(has, F.coalesce(_lookup(FREQUENCY_NAMES, ft), F.lit("NA")))
         .otherwise("No Schedule").alias("frequency"),
        dec(days).alias("days"), dec(subday).alias("subday"), dec(recurrence).alias("recurrence"),
        dec(packed_date_text("active_start_date")).alias("start_date"),
        dec(packed_date_text("active_end_date")).alias("end_date"),
        dec(packed_time_text("active_start_time")).alias("start_time"),
        dec(packed_time_text("active_end_time")).alias("end_time"))


def history_once(job_history: DataFrame) -> DataFrame:
    """Job history rows with rows re-appended by later collections counted once."""
    return job_history.dropDuplicates(["server", "instance_id"])


def decode_packed_times(job_history: DataFrame) -> DataFrame:
    """Readable run date, time and duration, plus exact duration seconds."""
    return history_once(job_history).select(
        "server", "instance_id", packed_date_text("run_date").alias("run_date_text"),
        packed_time_text("run_time").alias("run_time_text"),
        packed_duration_text("run_duration").alias("duration_text"),
        packed_duration_seconds("run_duration").alias("duration_seconds"))


def step_runs(job_history: DataFrame) -> DataFrame:
    """Distinct step runs: no job-outcome rows and no unnamed steps, readable start and duration."""
    df = job_history.where((F.col("step_id") != 0) & F.col("step_name").isNotNull()
                           & (F.col("step_name") != "(Job outcome)"))
    return history_once(df).select(
        "server", "instance_id", "job_id", "job_name", "step_id", "step_name", "run_status",
        packed_timestamp("run_date", "run_time").alias("run_start"),
        packed_duration_seconds("run_duration").alias("duration_seconds"),
        "retries_attempted", "sql_severity", "message")


def filter_job_history(runs: DataFrame, job_name: str | None = None, start=None, end=None,
                       outcome: int | None = None) -> DataFrame:
    """Step runs filtered by job name (any case), inclusive start/end and outcome; all optional."""
    df = runs
    if job_name is not None:
        df = df.where(F.lower("job_name") == job_name.lower())
    if start is not None:
        df = df.where(F.col("run_start") >= F.lit(start).cast("timestamp_ntz"))
    if end is not None:
        df = df.where(F.col("run_start") <= F.lit(end).cast("timestamp_ntz"))
    if outcome is not None:
        df = df.where(F.col("run_status") == outcome)
    return df


def job_outcomes(job_history: DataFrame) -> DataFrame:
    """Job-outcome rows (step 0) once each, with run start and exact duration."""
    df = history_once(job_history.where(F.col("step_id") == 0))
    return df.select("server", "job_id", "instance_id", "job_name", "run_status",
                     packed_timestamp("run_date", "run_time").alias("run_start"),
                     packed_duration_seconds("run_duration").alias("duration_seconds"))


def job_failure_rates(job_history: DataFrame) -> DataFrame:
    """Per job: runs, failures, failure rate, last run and last failure."""
    o = job_outcomes(job_history)
    failed = F.col("run_status") == 0
    agg = o.groupBy("server", "job_id").agg(
        F.max_by("job_name", F.struct("run_start", "instance_id")).alias("job_name"),
        F.count(F.lit(1)).alias("runs"), F.count_if(failed).alias("failures"),
        F.max("run_start").alias("last_run"),
        F.max(F.when(failed, F.col("run_start"))).alias("last_failure"))
    return agg.select("server", "job_id", "job_name", "runs", "failures",
                      (F.col("failures") / F.col("runs")).alias("failure_rate"),
                      "last_run", "last_failure")


def job_duration_percentiles(job_history: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile run duration per job (bounded sketch per job)."""
    o = job_outcomes(job_history)
    return o.groupBy("server", "job_id").agg(
        F.count(F.lit(1)).alias("runs"),
        F.percentile_approx("duration_seconds", 0.5, accuracy).alias("p50_seconds"),
        F.percentile_approx("duration_seconds", 0.95, accuracy).alias("p95_seconds"))


def exact_median_by_counts(values: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Exact lower median (the value at position ceil(n/2) ascending) per group, and n.

    Values are first counted per (group, value) map-side, and the running count is taken
    over those distinct values only, so a group with a third of all rows is reduced to its
    distinct values before any window runs.
    """
    counts = values.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(*keys).orderBy(value)
    run = counts.withColumn("_cum", F.sum("_c").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    run = run.withColumn("_n", F.sum("_c").over(Window.partitionBy(*keys)))
    at = run.where(F.col("_cum") >= F.ceil(F.col("_n") / 2))
    return at.groupBy(*keys).agg(F.min(value).alias("median"), F.max("_n").alias("n"))


def long_running_job_runs(job_history: DataFrame, min_runs: int = 5, factor: float = 3.0) -> DataFrame:
    """Runs longer than ``factor`` times their job's median, for jobs with ``min_runs`` runs."""
    o = job_outcomes(job_history)
    med = exact_median_by_counts(o, ["server", "job_id"], "duration_seconds")
    med = med.where(F.col("n") >= min_runs)
    j = o.join(med, ["server", "job_id"])
    out = j.where(F.col("duration_seconds") > F.col("median") * factor)
    return out.select("server", "job_id", "instance_id", "job_name", "run_start", "duration_seconds",
                      F.col("median").alias("median_seconds"),
                      F.when(F.col("median") != 0, F.col("duration_seconds") / F.col("median"))
                       .alias("ratio"))


def job_steps(agent_jobs: DataFrame, job_history: DataFrame) -> DataFrame:
    """Each job's steps (as seen in its run history) with last outcome and duration; jobs
    without steps are kept with one row. Database and user are not captured, so they are
    ``NA``.
    """
    jobs = latest_rows(agent_jobs, ["server"], "capture_ts").dropDuplicates(["server", "job_id"])
    runs = step_runs(job_history)
    last = runs.groupBy("server", "job_id", "step_id").agg(
        F.max_by(F.struct("step_name", "run_status", "run_start", "duration_seconds"),
                 F.struct("run_start", "instance_id")).alias("l"))
    out = jobs.select("server", "job_id", "job_name").join(last, ["server", "job_id"], "left")
    return out.select(
        "server", "job_id", "job_name", "step_id", F.col("l.step_name").alias("step_name"),
        F.lit("NA").alias("database_name"), F.lit("NA").alias("database_user"),
        F.col("l.run_status").alias("last_run_outcome"),
        F.col("l.run_start").alias("last_run_start"),
        F.col("l.duration_seconds").alias("last_run_seconds"))


def agent_inventory(agent_jobs: DataFrame, kind: str = "job", name: str | None = None) -> DataFrame:
    """Agent objects of a kind at each server's latest capture, filtered by name substring.

    Kinds: job, schedule, category, operator (job owners). The name test is a
    case-insensitive substring match either way (the object's name in the pattern or the
    pattern in the name), as the agent browser does for steps and schedules.
    """
    latest = latest_rows(agent_jobs, ["server"], "capture_ts")
    col = {"job": "job_name", "schedule": "schedule_name", "category": "category",
           "operator": "owner"}[kind]
    df = latest.where(F.col(col).isNotNull())
    if name:
        n = F.lit(name.lower())
        df = df.where(F.lower(col).contains(n) | n.contains(F.lower(col)))
    objs = df.groupBy("server", F.col(col).alias("name")).agg(
        F.count_distinct("job_id").alias("jobs"),
        F.max(F.col("job_enabled").cast("int")).cast("boolean").alias("any_enabled"),
        F.max("capture_ts").alias("capture_ts"))
    return objs.select(F.lit(kind).alias("kind"), "server", "name", "jobs", "any_enabled", "capture_ts")

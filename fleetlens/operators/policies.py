"""Configuration policies evaluated over the fleet, and compliance scorecards.

Every policy is evaluated for a set of runs, ``(server, run_ts)`` rows, at once: the facts
each run needs (the latest capture not after ``run_ts``, the last backup before it) are
found with as-of joins keyed by server, so evaluating every capture of the fleet is one
plan, not a loop over servers and dates.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.operators.history import as_of_join

REFRESHER_PROGRAM = "SQLAgent - Generic Refresher"
EXPECTED_COLLATION = "SQL_Latin1_General_CP1_CI_AS"
REPLICATION_JOB_CATEGORIES = ("REPL-Distribution", "REPL-LogReader")

# Policies by category, in evaluation order.
POLICY_CATEGORIES = {
    "builtin_admins": "Configuration",
    "auto_close": "Configuration",
    "compatibility": "Configuration",
    "owner_sa": "Configuration",
    "default_collation": "Configuration",
    "full_backup": "Performance",
    "replication_agents": "Performance",
    "log_backup": "Configuration Prod",
    "nonprod_simple_recovery": "Configuration Non-Prod",
    "file_growth": "UnTested",
    "agent_running": "Test",
}

RESULT_COLUMNS = ["server", "run_ts", "target", "passed"]


@dataclass
class PolicyFacts:
    """The landed tables policies read."""
    db_snapshots: DataFrame
    backups: DataFrame
    file_samples: DataFrame
    principals: DataFrame
    agent_jobs: DataFrame
    session_samples: DataFrame


def runs_at(servers: DataFrame, as_of) -> DataFrame:
    """One run per server at a single reference time (a literal or a scalar Column)."""
    ref = as_of if isinstance(as_of, Column) else F.lit(as_of).cast("timestamp_ntz")
    return servers.select("server").distinct().withColumn("run_ts", ref)


def _capture_at(runs: DataFrame, source: DataFrame, ts: str, name: str) -> DataFrame:
    """Each run with the source's greatest ``ts`` of its server not after ``run_ts``."""
    caps = source.select("server", F.col(ts).alias("_t")).distinct().withColumn(name, F.col("_t"))
    return as_of_join(runs, caps, ["server"], "run_ts", "_t", [name])


def databases_at(runs: DataFrame, dbs: DataFrame) -> DataFrame:
    """Database rows of each run's latest capture not after the run time (repeats once)."""
    r = _capture_at(runs, dbs, "capture_ts", "_cap").where(F.col("_cap").isNotNull())
    rows = dbs.dropDuplicates().withColumnRenamed("capture_ts", "_cap")
    return r.join(rows, ["server", "_cap"]).drop("_cap")


def _writable(df: DataFrame) -> DataFrame:
    return df.where((F.col("status") == "ONLINE") & ~F.col("is_read_only"))


def _result(df: DataFrame, target: Column, passed: Column, *extra: Column) -> DataFrame:
    return df.select("server", "run_ts", target.alias("target"), passed.alias("passed"), *extra).dropDuplicates(
        ["server", "run_ts", "target"])


def builtin_admins(facts: PolicyFacts, runs: DataFrame) -> DataFrame:
    """Fail any server login named BUILTIN\\Administrators (any case)."""
    p = facts.principals.where(
        (F.col("scope") == "SERVER")
        & (F.col("principal_type").endswith("LOGIN") | (F.col("principal_type") == "WINDOWS_GROUP")))
    caps = p.select("server", F.col("capture_date").cast("timestamp_ntz").alias("_t")).distinct()
    caps = caps.withColumn("_cap", F.col("_t"))
    r = as_of_join(runs.withColumn("_run_day", F.to_date("run_ts").cast("timestamp_ntz")),
                   caps, ["server"], "_run_day", "_t", ["_cap"])
    r = r.where(F.col("_cap").isNotNull()).withColumn("capture_date", F.to_date("_cap"))
    logins = r.join(p.select("server", "capture_date", "principal_name"), ["server", "capture_date"])
    return _result(logins, F.col("principal_name"),
                   F.lower("principal_name") != "builtin\\administrators")


def auto_close(facts: PolicyFacts, runs: DataFrame) -> DataFrame:
    """Databases that are not read-only must have auto-close off."""
    d = databases_at(runs, facts.db_snapshots).where(~F.col("is_read_only"))
    return _result(d, F.col("db_name"), ~F.col("is_auto_close_on"))


def compatibility(facts: PolicyFacts, runs: DataFrame) -> DataFrame:
    """Writable databases must run at the compatibility level of the server's master (db_id 1)."""
    d = databases_at(runs, facts.db_snapshots)
    master = d.where(F.col("db_id") == 1).groupBy("server", "run_ts").agg(
        F.max("compatibility_level").alias("_master_level"))
    w = _writable(d).join(master, ["server", "run_ts"], "left")
    return _result(w, F.col("db_name"),
                   F.coalesce(F.col("compatibility_level") == F.col("_master_level"), F.lit(False)))


def owner_sa(facts: PolicyFacts, runs: DataFrame) -> DataFrame:
    """Writable databases must be owned by sa; an unknown owner passes."""
    w = _writable(databases_at(runs, facts.db_snapshots))
    return _result(w, F.col("db_name"), F.col("owner").isNull() | (F.lower("owner") == "sa"))


def default_collation(facts: PolicyFacts, runs: DataFrame) -> DataFrame:
    """Writable databases on version 9 or later must use the expected collation (null fails)."""
    w = _writable(databases_at(runs, facts.db_snapshots)).where(F.col("server_version") >= 9)
    return _result(w, F.col("db_name"),
                   F.coalesce(F.col("collation") == EXPECTED_COLLATION, F.lit(False)))


def nonprod_simple_recovery(facts: PolicyFacts, runs: DataFrame) -> DataFrame:
    """Writable databases on non-production servers must use simple recovery."""
    w = _writable(databases_at(runs, facts.db_snapshots)).where(F.lower("server_group") == "nonprod")
    return _result(w, F.col("db_name"), F.col("recovery_model") == "SIMPLE")


def _last_backup(targets: DataFrame, backups: DataFrame, types: tuple[str, ...]) -> DataFrame:
    b = backups.where(F.col("backup_type").isin(*types)).select(
        "server", "db_name", "started").withColumn("_last", F.col("started"))
    return as_of_join(targets, b, ["server", "db_name"], "run_ts", "started", ["_last"])


def _calendar_days(start: Column, end: Column) -> Column:
    return F.datediff(F.to_date(end), F.to_date(start))


def full_backup(facts: PolicyFacts, runs: DataFrame) -> DataFrame:
    """Writable databases (not tempdb) need a full or differential backup started within the
    last three calendar days; never backed up fails.
    """
    w = _writable(databases_at(runs, facts.db_snapshots)).where(F.lower(F.rtrim("db_name")) != "tempdb")
    j = _last_backup(w, facts.backups, ("D", "I"))
    ok = F.coalesce(_calendar_days(F.col("_last"), F.col("run_ts")) <= 3, F.lit(False))
    return _result(j, F.col("db_name"), ok)


def log_backup(facts: PolicyFacts, runs: DataFrame) -> DataFrame:
    """Online user databases not in simple recovery need a log backup started within one
    calendar day (midnights crossed); none counts as 1900-01-01.
    """
    d = databases_at(runs, facts.db_snapshots).where((F.col("status") == "ONLINE") & ~F.col("is_system"))
    j = _last_backup(d, facts.backups, ("L",))
    last = F.coalesce(F.col("_last"), F.lit("1900-01-01 00:00:00").cast("timestamp_ntz"))
    ok = (F.col("recovery_model") == "SIMPLE") | (_calendar_days(last, F.col("run_ts")) <= 1)
    return _result(j, F.col("db_name"), ok)


def _file_run_at(runs: DataFrame, files: DataFrame) -> DataFrame:
    starts = files.groupBy("server", "run_id").agg(F.min("sample_ts").alias("_start"))
    s = starts.withColumn("_run_start", F.col("_start")).withColumn("_file_run", F.col("run_id"))
    return as_of_join(runs, s.select("server", "_start", "_run_start", "_file_run"), ["server"],
                      "run_ts", "_start", ["_run_start", "_file_run"])


def file_growth(facts: PolicyFacts, runs: DataFrame) -> DataFrame:
    """Data files of writable databases must not grow by a percentage."""
    r = _file_run_at(runs, facts.file_samples).where(F.col("_file_run").isNotNull())
    files = facts.file_samples.where(F.col("file_type") == "ROWS").select(
        "server", F.col("run_id").alias("_file_run"), F.col("sample_ts").alias("_run_start"), "db_id",
        "file_id", "logical_name", "is_percent_growth")
    f = r.join(files, ["server", "_file_run", "_run_start"])
    dbs = _writable(databases_at(runs, facts.db_snapshots)).select("server", "run_ts", "db_id", "db_name")
    j = f.join(dbs, ["server", "run_ts", "db_id"])
    return _result(j, F.concat(F.col("db_name"), F.lit("."), F.col("logical_name")), ~F.col("is_percent_growth"))


def _distributors(facts: PolicyFacts, runs: DataFrame) -> DataFrame:
    d = databases_at(runs, facts.db_snapshots).where(F.lower("db_name") == "distribution")
    return d.select("server", "run_ts").distinct()


def replication_agents(facts: PolicyFacts, runs: DataFrame) -> DataFrame:
    """On distributors, every distribution and log-reader job of the server must be running.

    Reported on ``master``; ``failing_jobs`` lists the jobs not running, sorted. Distributors
    without such jobs pass.
    """
    dist = _distributors(facts, runs)
    r = _capture_at(dist, facts.agent_jobs, "capture_ts", "_cap")
    jobs = facts.agent_jobs.where(F.col("category").isin(*REPLICATION_JOB_CATEGORIES)).select(
        "server", F.col("capture_ts").alias("_cap"), "job_id", "job_name", "is_running").dropDuplicates(
        ["server", "_cap", "job_id"])
    prefix = F.lower(F.split(F.col("server"), r"\\").getItem(0))
    matched = r.join(jobs, ["server", "_cap"]).where(F.lower("job_name").startswith(prefix))
    g = matched.groupBy("server", "run_ts").agg(
        F.array_sort(F.collect_list(F.when(~F.col("is_running"), F.col("job_name")))).alias("_f"))
    out = r.select("server", "run_ts").join(g, ["server", "run_ts"], "left")
    failing = F.coalesce(F.col("_f"), F.array().cast("array<string>"))
    return out.select("server", "run_ts", F.lit("master").alias("target"),
                      (F.size(failing) == 0).alias("passed"), F.array_join(failing, ", ").alias("failing_jobs"))


def replication_latency(facts: PolicyFacts, runs: DataFrame, agent_latency: DataFrame,
                        limit_ms: int = 900000) -> DataFrame:
    """On distributors, fail when an agent's latest delivery latency exceeds ``limit_ms``.

    Readings after the run don't count. ``agent_latency`` holds (server, agent, sample_ts, latency_ms) readings; the message
    reports latency in whole minutes.
    """
    dist = _distributors(facts, runs)
    agents = dist.join(agent_latency.select("server", "agent").distinct(), "server", "left")
    j = as_of_join(agents, agent_latency, ["server", "agent"], "run_ts", "sample_ts", ["latency_ms"])
    slow = F.col("latency_ms") > limit_ms
    g = j.groupBy("server", "run_ts").agg(
        F.array_sort(F.collect_list(F.when(slow, F.format_string(
            "%s (%d min)", F.col("agent"), F.floor(F.col("latency_ms") / 60000).cast("long"))))).alias("_s"))
    return g.select("server", "run_ts", F.lit("master").alias("target"), (F.size("_s") == 0).alias("passed"),
                    F.array_join("_s", ", ").alias("slow_agents"))


def agent_running(facts: PolicyFacts, runs: DataFrame) -> DataFrame:
    """Exactly one agent refresher session must be connected in the server's latest sample."""
    s = facts.session_samples
    r = _capture_at(runs, s, "sample_ts", "_sample").where(F.col("_sample").isNotNull())
    refreshers = (s.where(F.col("program") == REFRESHER_PROGRAM)
                  .select("server", F.col("sample_ts").alias("_sample"), "spid").distinct()
                  .groupBy("server", "_sample").agg(F.count(F.lit(1)).alias("_n")))
    j = r.join(refreshers, ["server", "_sample"], "left")
    return _result(j, F.col("server"), F.coalesce(F.col("_n"), F.lit(0)) == 1)


POLICIES = {
    "builtin_admins": builtin_admins, "auto_close": auto_close, "compatibility": compatibility,
    "owner_sa": owner_sa, "default_collation": default_collation, "full_backup": full_backup,
    "replication_agents": replication_agents, "log_backup": log_backup,
    "nonprod_simple_recovery": nonprod_simple_recovery, "file_growth": file_growth,
    "agent_running": agent_running,
}


def evaluation_runs(facts: PolicyFacts, group: str = "ALL") -> DataFrame:
    """Runs of a compliance job: every distinct (server, capture) of the database captures,
    with the server's group in that capture, optionally only servers of one group.
    """
    runs = facts.db_snapshots.groupBy("server", F.col("capture_ts").alias("run_ts")).agg(
        F.max("server_group").alias("config_group"))
    if group.upper() != "ALL":
        runs = runs.where(F.lower("config_group") == group.lower())
    return runs


def evaluate_policies(facts: PolicyFacts, group: str = "ALL", category: str = "ALL") -> DataFrame:
    """Each policy of a category on each run of a group: one result row per target."""
    runs = evaluation_runs(facts, group)
    base = runs.select("server", "run_ts")
    parts = []
    for name, fn in POLICIES.items():
        cat = POLICY_CATEGORIES[name]
        if category.upper() != "ALL" and cat.lower() != category.lower():
            continue
        res = fn(facts, base).select(*RESULT_COLUMNS)
        parts.append(res.withColumn("policy", F.lit(name)).withColumn("category", F.lit(cat)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    out = out.join(runs, ["server", "run_ts"])
    return out.select("server", "run_ts", "config_group", "category", "policy", "target", "passed")


def policy_errors(facts: PolicyFacts, group: str = "ALL") -> DataFrame:
    """(server, run, policy) triples whose facts are missing, instead of stopping the run."""
    runs = evaluation_runs(facts, group).select("server", "run_ts")
    logins = facts.principals.where(F.col("scope") == "SERVER").select(
        "server", F.col("capture_date").cast("timestamp_ntz").alias("_t"))

    def missing(src: DataFrame, ts: str, policy: str, message: str, scope: DataFrame | None = None):
        first = src.groupBy("server").agg(F.min(ts).alias("_first"))
        r = runs if scope is None else runs.join(scope, ["server", "run_ts"], "left_semi")
        j = r.join(first, "server", "left").where(F.col("_first").isNull() | (F.col("_first") > F.col("run_ts")))
        return j.select("server", "run_ts", F.lit(policy).alias("policy"), F.lit(message).alias("message"))

    day = runs.withColumn("_d", F.to_date("run_ts").cast("timestamp_ntz"))
    first_login = logins.groupBy("server").agg(F.min("_t").alias("_first"))
    admins = (day.join(first_login, "server", "left")
              .where(F.col("_first").isNull() | (F.col("_first") > F.col("_d")))
              .select("server", "run_ts", F.lit("builtin_admins").alias("policy"),
                      F.lit("no server principal capture at or before the run").alias("message")))
    parts = [
        admins,
        missing(facts.file_samples, "sample_ts", "file_growth", "no file samples at or before the run"),
        missing(facts.agent_jobs, "capture_ts", "replication_agents",
                "no agent job capture at or before the run", _distributors(facts, runs)),
        missing(facts.session_samples, "sample_ts", "agent_running", "no session samples at or before the run"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------------------------------
# Scorecards
# ---------------------------------------------------------------------------------------

def policy_counts(evals: DataFrame) -> DataFrame:
    """Passed and failed targets of each policy on each run: what the scorecards add up."""
    return evals.groupBy("server", "run_ts", "config_group", "category", "policy").agg(
        F.count_if(F.col("passed")).alias("passed"), F.count_if(~F.col("passed")).alias("failed"))


def latest_run_rows(counts: DataFrame) -> DataFrame:
    """Rows of each (group, category)'s latest run date."""
    day = F.to_date("run_ts")
    last = F.max(day).over(Window.partitionBy("config_group", "category"))
    return counts.withColumn("_last", last).where(day == F.col("_last")).drop("_last")


def _sums() -> list[Column]:
    return [F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("passed", "failed")]


def compliance_gauge(counts: DataFrame) -> DataFrame:
    """Fleet gauge over the latest runs: passed, failed, total, percent, whole percent, green."""
    c = latest_run_rows(counts).agg(*_sums())
    total = F.col("passed") + F.col("failed")
    pct = F.when(total != 0, F.col("passed") * 100.0 / total)
    return c.select("passed", "failed", total.alias("total"), pct.alias("pct"),
                    F.floor(pct).cast("int").alias("whole_pct"), (F.floor(pct) > 89).alias("green"))


def compliance_detail(counts: DataFrame) -> DataFrame:
    """Pass and fail counts per category, group, run date and policy over the latest runs."""
    d = latest_run_rows(counts).withColumn("run_date", F.date_format("run_ts", "MM/dd/yyyy"))
    c = d.groupBy("category", "config_group", "run_date", "policy").agg(*_sums())
    total = F.col("passed") + F.col("failed")
    return c.select("category", "config_group", "run_date", "policy", "passed", "failed",
                    total.alias("total"), (F.col("passed") * 100.0 / total).alias("pct"))


def compliance_by_group(counts: DataFrame) -> DataFrame:
    """Pass and fail counts per group over the latest runs, plus a grand total (null group)."""
    return latest_run_rows(counts).rollup("config_group").agg(*_sums())


def failed_targets(evals: DataFrame, policy: str, run_date) -> DataFrame:
    """Targets that failed one policy on one run date."""
    rd = run_date if isinstance(run_date, Column) else F.lit(run_date).cast("date")
    return evals.where((F.col("policy") == policy) & (F.to_date("run_ts") == rd) & ~F.col("passed")).select(
        "server", "run_ts", "target", "config_group").dropDuplicates(["server", "run_ts", "target"])


def failure_messages(evals: DataFrame) -> DataFrame:
    """One message per failed result naming policy, server and target."""
    f = evals.where(~F.col("passed"))
    msg = F.concat(F.col("policy"), F.lit(" on "), F.col("server"), F.lit(" "), F.col("target"), F.lit(" failed."))
    return f.select("server", "run_ts", "policy", "target", msg.alias("message"))

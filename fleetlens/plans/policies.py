"""Compliance jobs: single policies, the whole evaluation, errors and scorecards."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators import policies
from fleetlens.plans._common import history_dir, load, store
from fleetlens.sources.sinks import staged


def facts_of(spark: SparkSession, data_dir: str) -> policies.PolicyFacts:
    """The landed tables the policies read."""
    return policies.PolicyFacts(*(load(spark, data_dir, t) for t in (
        "db_snapshots", "backups", "file_samples", "principals", "agent_jobs", "session_samples")))


def _default_as_of(facts: policies.PolicyFacts) -> Column:
    return facts.db_snapshots.select(F.max("capture_ts")).scalar()


def _single(name: str, source: str | None = None):
    def run(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
        facts = facts_of(spark, data_dir)
        servers = facts.db_snapshots.select("server")
        if source is not None:
            servers = servers.union(getattr(facts, source).where(F.col("server").isNotNull()).select("server"))
        runs = policies.runs_at(servers, as_of if as_of is not None else _default_as_of(facts))
        out = policies.POLICIES[name](facts, runs)
        return out.drop("run_ts")
    run.__name__ = f"policy_{name}"
    run.__doc__ = (f"Policy '{name}' for every server at ``as_of`` (default: the newest database "
                   f"capture): one row per target with whether it passed.")
    return run


policy_builtin_admins = _single("builtin_admins", "principals")
policy_auto_close = _single("auto_close")
policy_compatibility = _single("compatibility")
policy_owner_sa = _single("owner_sa")
policy_default_collation = _single("default_collation")
policy_file_growth = _single("file_growth")
policy_full_backup = _single("full_backup")
policy_log_backup = _single("log_backup")
policy_nonprod_simple_recovery = _single("nonprod_simple_recovery")
policy_replication_agents = _single("replication_agents")
policy_agent_running = _single("agent_running", "session_samples")


def policy_evaluation(spark: SparkSession, data_dir: str, group: str = "ALL", category: str = "ALL",
                      store_dir: str | None = None) -> DataFrame:
    """Whole compliance job: every policy of a category on every run of a group.

    Results are written to an evaluation history partitioned by run date
    (rerunning a run replaces its results) and unevaluable (server, run, policy) triples to
    an error table, and the job goes on. Counts per run and policy are kept beside them for the scorecards.
    """
    facts = facts_of(spark, data_dir)
    evals = policies.evaluate_policies(facts, group, category)
    folder, keys = store_dir or history_dir(spark, data_dir), ["server", "run_ts", "policy"]
    store(policies.policy_errors(facts, group), folder, "policy_errors", "run_ts", keys)
    evals = store(evals, folder, "policy_evaluations", "run_ts", keys)
    store(policies.policy_counts(evals), folder, "policy_counts", "run_ts", keys)
    return evals


def policy_errors(spark: SparkSession, data_dir: str, group: str = "ALL") -> DataFrame:
    """Server and policy pairs of each run that could not be evaluated for missing facts."""
    return policies.policy_errors(facts_of(spark, data_dir), group)


def _evals(spark: SparkSession, data_dir: str) -> DataFrame:
    return policies.evaluate_policies(facts_of(spark, data_dir))


def _counts(spark: SparkSession, data_dir: str, store_dir: str | None) -> DataFrame:
    """Counts per run and policy: those that the evaluation job keeps under ``store_dir``, else worked out anew."""
    if store_dir:
        return spark.read.parquet(f"{store_dir}/policy_counts")
    return staged(policies.policy_counts(_evals(spark, data_dir)), "policy-counts")


def compliance_gauge(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Fleet compliance gauge over the latest run of each group and category.

    Like the other scorecards, it evaluates no policy where ``store_dir`` names the history of ``policy_evaluation``.
    """
    return policies.compliance_gauge(_counts(spark, data_dir, store_dir))


def compliance_detail(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Pass and fail counts per category, group, run date and policy."""
    return policies.compliance_detail(_counts(spark, data_dir, store_dir))


def compliance_by_group(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Pass and fail counts per server group with a grand total."""
    return policies.compliance_by_group(_counts(spark, data_dir, store_dir))


def failed_targets(spark: SparkSession, data_dir: str, policy: str = "full_backup",
                   run_date=None) -> DataFrame:
    """Targets that failed one policy on one run date (default: the newest run date)."""
    evals = _evals(spark, data_dir)
    rd = run_date if run_date is not None else facts_of(spark, data_dir).db_snapshots.select(
        F.max(F.to_date("capture_ts"))).scalar()
    return policies.failed_targets(evals, policy, rd)


_ASOF = "(SELECT max(capture_ts) FROM db_snapshots)"
_DBS = f"""(SELECT DISTINCT * FROM db_snapshots d
           WHERE capture_ts = (SELECT max(capture_ts) FROM db_snapshots x
                               WHERE x.server = d.server AND x.capture_ts <= {_ASOF}))"""
_WRITABLE = f"(SELECT * FROM {_DBS} WHERE status = 'ONLINE' AND NOT is_read_only)"

POLICY_AUTO_CLOSE_SQL = f"""
SELECT DISTINCT ON (server, db_name) server, db_name AS target, NOT is_auto_close_on AS passed
FROM {_DBS} WHERE NOT is_read_only
"""

POLICY_COMPATIBILITY_SQL = f"""
SELECT DISTINCT ON (w.server, w.db_name) w.server, w.db_name AS target,
       coalesce(w.compatibility_level = (SELECT max(m.compatibility_level) FROM {_DBS} m
                                         WHERE m.server = w.server AND m.db_id = 1), false) AS passed
FROM {_WRITABLE} w
"""

POLICY_OWNER_SA_SQL = f"""
SELECT DISTINCT ON (server, db_name) server, db_name AS target, owner IS NULL OR lower(owner) = 'sa' AS passed
FROM {_WRITABLE}
"""

POLICY_DEFAULT_COLLATION_SQL = f"""
SELECT DISTINCT ON (server, db_name) server, db_name AS target,
       coalesce("collation" = 'SQL_Latin1_General_CP1_CI_AS', false) AS passed
FROM {_WRITABLE} WHERE server_version >= 9
"""

POLICY_NONPROD_SIMPLE_RECOVERY_SQL = f"""
SELECT DISTINCT ON (server, db_name) server, db_name AS target, recovery_model = 'SIMPLE' AS passed
FROM {_WRITABLE} WHERE lower(server_group) = 'nonprod'
"""

POLICY_FULL_BACKUP_SQL = f"""
SELECT DISTINCT ON (w.server, w.db_name) w.server, w.db_name AS target,
       coalesce(date_diff('day', CAST((SELECT max(b.started) FROM backups b
                  WHERE b.server = w.server AND b.db_name = w.db_name AND b.backup_type IN ('D', 'I')
                    AND b.started <= {_ASOF}) AS DATE), CAST({_ASOF} AS DATE)) <= 3, false) AS passed
FROM {_WRITABLE} w WHERE lower(rtrim(w.db_name)) <> 'tempdb'
"""

POLICY_LOG_BACKUP_SQL = f"""
SELECT DISTINCT ON (d.server, d.db_name) d.server, d.db_name AS target,
       d.recovery_model = 'SIMPLE' OR date_diff('day', CAST(coalesce((SELECT max(b.started) FROM backups b
                  WHERE b.server = d.server AND b.db_name = d.db_name AND b.backup_type = 'L'
                    AND b.started <= {_ASOF}), TIMESTAMP '1900-01-01') AS DATE), CAST({_ASOF} AS DATE)) <= 1 AS passed
FROM {_DBS} d WHERE d.status = 'ONLINE' AND NOT d.is_system
"""

POLICY_AGENT_RUNNING_SQL = f"""
WITH s AS (SELECT server, max(sample_ts) AS ts FROM session_samples WHERE sample_ts <= {_ASOF} GROUP BY server)
SELECT s.server, s.server AS target,
       (SELECT count(DISTINCT spid) FROM session_samples x WHERE x.server = s.server AND x.sample_ts = s.ts
          AND x.program = 'SQLAgent - Generic Refresher') = 1 AS passed
FROM s
"""

POLICY_BUILTIN_ADMINS_SQL = f"""
WITH p AS (SELECT * FROM principals WHERE scope = 'SERVER'
             AND (principal_type LIKE '%LOGIN' OR principal_type = 'WINDOWS_GROUP')),
c AS (SELECT server, max(capture_date) AS cd FROM p WHERE capture_date <= CAST({_ASOF} AS DATE) GROUP BY server)
SELECT DISTINCT p.server, p.principal_name AS target, lower(p.principal_name) <> 'builtin\\administrators' AS passed
FROM p JOIN c ON c.server = p.server AND c.cd = p.capture_date
"""

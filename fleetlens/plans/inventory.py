"""Database inventory jobs: the fleet's current databases, scopes and properties."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators import fleet
from fleetlens.plans._common import history_dir, load, store


def latest_database_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct row of each server's most recent database capture, ties kept."""
    latest = fleet.latest_databases(load(spark, data_dir, "db_snapshots"))
    return latest.select("server", "capture_ts", "db_id", "db_name", "status", "recovery_model",
                         "owner", "collation", "compatibility_level", "is_system",
                         "is_read_only", "server_group")


def select_databases(spark: SparkSession, data_dir: str, spec: str = "ALL") -> DataFrame:
    """Online databases of each server's latest capture named by ``spec`` (ALL or a list)."""
    latest = fleet.latest_databases(load(spark, data_dir, "db_snapshots"))
    return fleet.select_databases(latest, spec)


def exclude_databases(spark: SparkSession, data_dir: str,
                      exclusions: Iterable[Sequence[str]] = ()) -> DataFrame:
    """Databases of each server's latest capture minus listed (server, db_name) pairs."""
    latest = fleet.latest_databases(load(spark, data_dir, "db_snapshots"))
    return fleet.exclude_databases(spark, latest, exclusions)


def database_properties(spark: SparkSession, data_dir: str,
                        store_dir: str | None = None) -> DataFrame:
    """Whole database-properties job, stored as a properties table partitioned by capture date."""
    props = fleet.database_properties(load(spark, data_dir, "db_snapshots"))
    return store(props, store_dir or history_dir(spark, data_dir), "database_properties", "capture_ts", ["server", "capture_ts"], partition_col="capture_date")


def database_setting_history(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Whole settings-history job: the periods of unchanged settings of every database, stored by their first date."""
    snapshots = load(spark, data_dir, "db_snapshots")
    return store(fleet.setting_history(snapshots), store_dir or history_dir(spark, data_dir), "database_settings",
                 "valid_from", ["server", "db_id"], snapshots)


def target_servers(spark: SparkSession, data_dir: str, group: str | None = None) -> DataFrame:
    """Servers to collect from: every server with a known version, or one group's members."""
    return fleet.target_servers(load(spark, data_dir, "db_snapshots"), group)


def capture_values(spark: SparkSession, data_dir: str, level: str = "date", capture=None,
                   server: str | None = None) -> DataFrame:
    """Report parameter lists over the access captures."""
    return fleet.capture_values(load(spark, data_dir, "permissions"), level, capture, server)


def instance_coverage(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Whole coverage job: running engine instances set against those whose databases are captured, stored as a table
    in which each instance has one row, by the day it was last seen.
    """
    found = fleet.counted_instances(load(spark, data_dir, "counter_samples"))
    coverage = fleet.instance_coverage(found, load(spark, data_dir, "db_snapshots")).withColumn(
        "seen_date", F.to_date(F.greatest("last_found", "last_collected")))
    return store(coverage, store_dir or history_dir(spark, data_dir), "instance_coverage", "seen_date", ["instance"],
                 partition_col="seen_date").drop("seen_date")


LATEST_DATABASE_SNAPSHOT_SQL = """
SELECT DISTINCT server, capture_ts, db_id, db_name, status, recovery_model, owner, "collation",
       compatibility_level, is_system, is_read_only, server_group
FROM db_snapshots d
WHERE capture_ts = (SELECT max(capture_ts) FROM db_snapshots x WHERE x.server = d.server)
"""

SELECT_DATABASES_SQL = """
SELECT server, db_name, min(db_id) AS db_id
FROM (SELECT DISTINCT * FROM db_snapshots d
      WHERE capture_ts = (SELECT max(capture_ts) FROM db_snapshots x WHERE x.server = d.server))
WHERE status = 'ONLINE'
  AND lower(db_name) NOT IN ('master', 'msdb', 'model', 'pubs', 'northwind', 'tempdb')
GROUP BY server, db_name
"""

EXCLUDE_DATABASES_SQL = """
SELECT server, db_name, min(db_id) AS db_id
FROM db_snapshots d
WHERE capture_ts = (SELECT max(capture_ts) FROM db_snapshots x WHERE x.server = d.server)
GROUP BY server, db_name
"""

DATABASE_PROPERTIES_SQL = """
SELECT DISTINCT server, capture_ts, CAST(capture_ts AS DATE) AS capture_date, db_name, db_id,
       "collation", recovery_model, compatibility_level, page_verify, user_access,
       status = 'ONLINE' AS is_online, is_read_only, is_auto_close_on, is_auto_shrink_on,
       owner, create_date
FROM db_snapshots
"""

TARGET_SERVERS_SQL = """
SELECT server, max(server_group) AS server_group, max(server_version) AS server_version
FROM db_snapshots d
WHERE capture_ts = (SELECT max(capture_ts) FROM db_snapshots x WHERE x.server = d.server)
GROUP BY server HAVING max(server_version) IS NOT NULL
"""

CAPTURE_VALUES_SQL = """
SELECT DISTINCT strftime(capture_date, '%Y-%m-%d') AS value FROM permissions
"""

DATABASE_SETTING_HISTORY_SQL = """
WITH c AS (SELECT server, capture_ts, row_number() OVER w AS n, lead(capture_ts) OVER w AS next_ts
           FROM (SELECT DISTINCT server, capture_ts FROM db_snapshots) WINDOW w AS (PARTITION BY server ORDER BY capture_ts)),
r AS (SELECT DISTINCT ON (server, capture_ts, db_id) d.*, n, next_ts,
             concat_ws('|', coalesce(db_name, '~'), coalesce(CAST(create_date AS VARCHAR), '~'), coalesce(owner, '~'),
                       coalesce(recovery_model, '~'), coalesce(CAST(compatibility_level AS VARCHAR), '~'),
                       coalesce(page_verify, '~'), coalesce(user_access, '~'), coalesce(CAST(is_read_only AS VARCHAR), '~'),
                       coalesce(CAST(is_auto_close_on AS VARCHAR), '~'), coalesce(CAST(is_auto_shrink_on AS VARCHAR), '~')) AS s
      FROM db_snapshots d JOIN c USING (server, capture_ts)),
g AS (SELECT *, n - row_number() OVER (PARTITION BY server, db_id, s ORDER BY n) AS run FROM r)
SELECT server, db_id, min(capture_ts) AS valid_from, (SELECT next_ts FROM c WHERE c.server = g.server AND c.n = max(g.n)) AS valid_to, max(capture_ts) AS last_seen,
       count(*) AS captures,
       CASE WHEN max(n) = (SELECT max(n) FROM c WHERE c.server = g.server) THEN NULL
            WHEN EXISTS (SELECT 1 FROM r WHERE r.server = g.server AND r.db_id = g.db_id AND r.n = max(g.n) + 1)
            THEN 'changed' ELSE 'missing' END AS ended,
       any_value(db_name) AS db_name, any_value(create_date) AS create_date, any_value(owner) AS owner,
       any_value(recovery_model) AS recovery_model, any_value(compatibility_level) AS compatibility_level,
       any_value(page_verify) AS page_verify, any_value(user_access) AS user_access, any_value(is_read_only) AS is_read_only,
       any_value(is_auto_close_on) AS is_auto_close_on, any_value(is_auto_shrink_on) AS is_auto_shrink_on
FROM g GROUP BY server, db_id, s, run
"""


INSTANCE_COVERAGE_SQL = r"""
WITH c AS (SELECT upper(CASE WHEN lower(category) LIKE 'sqlserver:%' THEN machine
                             ELSE machine || '\' || nullif(regexp_extract(category, '^MSSQL\$([^:]+):', 1, 'i'), '') END) AS instance,
                  max(sample_ts) AS last_found FROM counter_samples GROUP BY 1 HAVING instance IS NOT NULL),
d AS (SELECT upper(server) AS instance, max(capture_ts) AS last_collected FROM db_snapshots GROUP BY 1)
SELECT instance, last_found, last_collected,
       CASE WHEN last_collected IS NULL THEN 'unmonitored' WHEN last_found IS NULL THEN 'missing' ELSE 'collected' END AS status
FROM c FULL JOIN d USING (instance)
"""

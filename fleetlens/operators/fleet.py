"""Fleet and database inventory: which servers and databases a job works on."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.functions.text import glob_regex, name_key
from fleetlens.operators.history import latest_rows
from fleetlens.operators.joins import bounded_broadcast

# Databases the ALL specification leaves out: the engine's system databases and its samples.
SYSTEM_AND_SAMPLE_DATABASES = ("master", "msdb", "model", "pubs", "northwind", "tempdb")


def latest_databases(db_snapshots: DataFrame, as_of=None) -> DataFrame:
    """Distinct database rows of each server's latest capture (not after ``as_of``)."""
    return latest_rows(db_snapshots, ["server"], "capture_ts", as_of).dropDuplicates()


def select_databases(latest: DataFrame, spec: str = "ALL") -> DataFrame:
    """Online databases named by a specification: ``ALL`` or a comma list.

    ``ALL`` leaves out the system and sample databases (ignoring case). A list is trimmed,
    empty items are dropped, and names match ignoring case and trailing spaces.
    """
    df = latest.where(F.col("status") == "ONLINE")
    if spec.strip().upper() == "ALL":
        df = df.where(~F.lower("db_name").isin(*SYSTEM_AND_SAMPLE_DATABASES))
    else:
        items = sorted({i.strip().rstrip().lower() for i in spec.split(",") if i.strip()})
        df = df.where(name_key("db_name").isin(*items))
    return (df.groupBy("server", "db_name").agg(F.min("db_id").alias("db_id"))
              .select("server", "db_name", "db_id"))


def exclude_databases(spark: SparkSession, dbs: DataFrame,
                      exclusions: Iterable[Sequence[str]]) -> DataFrame:
    """Databases of ``dbs`` matching no (server, db_name) pair, ignoring case and trailing spaces.

    The exclusion list is a parameter, bounded by what a caller types, so it is broadcast
    (after the size check every broadcast side gets).
    """
    pairs = [(s, d) for s, d in exclusions]
    out = dbs.groupBy("server", "db_name").agg(F.min("db_id").alias("db_id"))
    if not pairs:
        return out
    ex = spark.createDataFrame(pairs, "server string, db_name string").select(
        name_key("server").alias("_s"), name_key("db_name").alias("_d"))
    cond = (name_key(out["server"]) == ex["_s"]) & (name_key(out["db_name"]) == ex["_d"])
    return out.join(bounded_broadcast(ex), cond, "left_anti")


def database_properties(db_snapshots: DataFrame) -> DataFrame:
    """Per database and capture: collation, recovery, compatibility and option flags."""
    return db_snapshots.dropDuplicates().select(
        "server", "capture_ts", F.to_date("capture_ts").alias("capture_date"), "db_name",
        "db_id", "collation", "recovery_model", "compatibility_level", "page_verify",
        "user_access", (F.col("status") == "ONLINE").alias("is_online"), "is_read_only",
        "is_auto_close_on", "is_auto_shrink_on", "owner", "create_date")


def target_servers(db_snapshots: DataFrame, group: str | None = None) -> DataFrame:
    """Servers to collect from: known version, or members of one server group (any case)."""
    latest = latest_rows(db_snapshots, ["server"], "capture_ts")
    per_server = latest.groupBy("server").agg(
        F.max("server_group").alias("server_group"), F.max("server_version").alias("server_version"))
    if group is None:
        return per_server.where(F.col("server_version").isNotNull())
    return per_server.where(F.lower("server_group") == group.lower())


def capture_values(permissions: DataFrame, level: str = "date", capture=None,
                   server: str | None = None) -> DataFrame:
    """Report parameter lists: capture dates, or ALL plus the servers or databases of a capture."""
    if level == "date":
        return permissions.select(F.date_format("capture_date", "yyyy-MM-dd").alias("value")).distinct()
    cap = permissions.where(F.col("capture_date") == F.lit(capture).cast("date"))
    if level == "server":
        vals = cap.select(F.col("server").alias("value"))
    elif level == "database":
        vals = cap.where((F.col("server") == server) & F.col("db_name").isNotNull()).select(
            F.col("db_name").alias("value"))
    else:
        raise ValueError(f"unknown level {level!r}")
    all_row = permissions.sparkSession.createDataFrame([("ALL",)], "value string")
    return all_row.unionByName(vals).distinct()


# ---------------------------------------------------------------------------------------
# Instance discovery and host inventory
# ---------------------------------------------------------------------------------------

# Names of the engine's services kept by the service inventory (case-insensitive globs),
# and the directory helper service that is left out.
SERVICE_PATTERNS = ("MSSQL*", "SQLAgent*", "SQLServer*", "SQLBrowser*", "MSDTC")
EXCLUDED_SERVICE = "MSSQLServerADHelper*"

# Drive types of the logical-disk inventory: 3 local fixed disk, 4 network drive.
DISK_TYPES = (3, 4)

DEFAULT_INSTANCE = "MSSQLSERVER"


def parse_instances(replies: DataFrame) -> DataFrame:
    """Instance names from landed discovery replies ``(host, reply)``.

    A reply carries 3 header characters, then records separated by ``;;``, each a run of
    ``key;value;`` pairs. The name is ``server\\instance``, or the server alone for the
    default instance.
    """
    body = F.substring(F.col("reply"), 4, 1 << 30)
    recs = replies.select("host", F.explode(F.split(body, ";;")).alias("rec")).where(F.trim("rec") != "")
    server = F.regexp_extract("rec", r"(?i)ServerName;([^;]*)", 1)
    inst = F.regexp_extract("rec", r"(?i)InstanceName;([^;]*)", 1)
    version = F.regexp_extract("rec", r"(?i)Version;([^;]*)", 1)
    name = F.when(F.upper(inst).contains(DEFAULT_INSTANCE) | (inst == ""), server).otherwise(
        F.concat(server, F.lit("\\"), inst))
    return recs.select("host", server.alias("server_name"), inst.alias("instance_name"),
                       F.when(version != "", version).alias("version"), name.alias("instance")).distinct()


def discover_instances(hosts: DataFrame, parsed: DataFrame, clusters: DataFrame,
                       services: DataFrame) -> DataFrame:
    """One distinct instance list from hosts, parsed replies, cluster network names
    (``SQL Network Name (x)``) and running named engine services (``MSSQL$name`` on a host).
    """
    a = hosts.select(F.col("host").alias("instance"), F.lit("host").alias("source"))
    b = parsed.select("instance", F.lit("listener").alias("source"))
    c = clusters.where(F.col("resource_name").rlike(r"^SQL Network Name \(.*\)$")).select(
        F.regexp_extract("resource_name", r"^SQL Network Name \((.*)\)$", 1).alias("instance"),
        F.lit("cluster").alias("source"))
    d = services.where(F.col("name").startswith("MSSQL$") & (F.lower("state") == "running")).select(
        F.concat(F.col("host"), F.lit("\\"), F.substring("name", 7, 1 << 30)).alias("instance"),
        F.lit("service").alias("source"))
    allv = a.unionByName(b).unionByName(c).unionByName(d).where(F.col("instance") != "")
    return allv.groupBy(F.upper("instance").alias("_k")).agg(
        F.min("instance").alias("instance"), F.array_sort(F.collect_set("source")).alias("sources")).drop("_k")


def server_registry(attempts: DataFrame) -> DataFrame:
    """Queried and returned names with version, ping and login-failure flags per attempt.

    A failed connection leaves returned name and version empty; the login flag is set when
    the error reads ``Login failed``.
    """
    failed = F.col("error").isNotNull()
    return attempts.select(
        "attempt_ts", F.col("queried_name"),
        F.when(failed, F.lit("")).otherwise(F.coalesce("returned_name", F.lit(""))).alias("returned_name"),
        F.when(failed, F.lit("")).otherwise(F.coalesce(F.col("version").cast("string"), F.lit(""))).alias("version"),
        F.col("ping_ok").alias("ping_ok"),
        F.coalesce(F.col("error").rlike("(?i)Login failed"), F.lit(False)).alias("login_failed"))


def logical_disks(disks: DataFrame) -> DataFrame:
    """Fixed and network drives with size and free space in MB to two places."""
    mb = 1048576.0
    return disks.where(F.col("drive_type").isin(*DISK_TYPES)).select(
        "host", "device_id", "volume_name", F.bround(F.col("size_bytes") / mb, 2).alias("size_mb"),
        F.bround(F.col("free_bytes") / mb, 2).alias("free_mb"), "sample_ts")


# Fields of each host inventory record kind.
HOST_RECORD_SCHEMAS = {
    "computer": "name string, domain string, manufacturer string, model string, processors int, memory_bytes bigint",
    "os": "caption string, version string, service_pack string, architecture string",
    "disk": "device_id string, model string, size_bytes bigint",
    "partition": "device_id string, disk_index int, size_bytes bigint",
    "disk_partition": "disk string, partition string",
    "engine": "instance string, version string, edition string, port int",
}


def host_inventory(raw: DataFrame, kind: str) -> DataFrame:
    """Timestamped projection of one kind of host record ``(host, sample_ts, kind, payload)``."""
    schema = HOST_RECORD_SCHEMAS[kind]
    rows = raw.where(F.col("kind") == kind).select("host", "sample_ts", F.from_json("payload", schema).alias("r"))
    return rows.select("host", "sample_ts", "r.*")


def database_services(services: DataFrame) -> DataFrame:
    """Engine, agent, browser and transaction-coordinator services of each host."""
    keep = F.lit(False)
    for p in SERVICE_PATTERNS:
        keep = keep | F.col("name").rlike(_glob(p))
    drop = F.col("name").rlike(_glob(EXCLUDED_SERVICE))
    return services.where(keep & ~drop).select("host", "name", "state", "start_name")


def _glob(pattern: str) -> str:
    return glob_regex(pattern)


SETTINGS = ["db_name", "create_date", "owner", "recovery_model", "compatibility_level", "page_verify", "user_access",
            "is_read_only", "is_auto_close_on", "is_auto_shrink_on"]


def setting_history(db_snapshots: DataFrame) -> DataFrame:
    """Periods over which each database kept the same settings, by successive captures of its server.

    ``valid_to`` is the capture that ends a period, null while it lasts; ``ended`` says whether
    the database had ``changed`` settings there or was ``missing``.
    """
    by_time = Window.partitionBy("server").orderBy("capture_ts")
    captures = db_snapshots.select("server", "capture_ts").distinct().select(
        "*", F.row_number().over(by_time).alias("_n"), F.lead("capture_ts").over(by_time).alias("_next"))
    own = Window.partitionBy("server", "db_id").orderBy("_n")
    rows = db_snapshots.dropDuplicates(["server", "capture_ts", "db_id"]).join(captures, ["server", "capture_ts"]).select(
        "server", "db_id", "capture_ts", "_n", "_next", F.struct(*SETTINGS).alias("s"))
    follows = (F.lag("_n").over(own) == F.col("_n") - 1) & F.lag("s").over(own).eqNullSafe(F.col("s"))
    rows = rows.withColumn("_new", F.when(F.coalesce(follows, F.lit(False)), 0).otherwise(1)).withColumn(
        "_stays", F.coalesce(F.lead("_n").over(own) == F.col("_n") + 1, F.lit(False)))
    periods = rows.withColumn("_period", F.sum("_new").over(own)).groupBy("server", "db_id", "_period").agg(
        F.min("capture_ts").alias("valid_from"), F.max("capture_ts").alias("last_seen"), F.count("*").alias("captures"),
        F.max_by(F.struct("_next", "_stays", "s"), "_n").alias("l"))
    return periods.select(
        "server", "db_id", "valid_from", F.col("l._next").alias("valid_to"), "last_seen", "captures",
        F.expr("case when l._next is null then null when l._stays then 'changed' else 'missing' end").alias("ended"), "l.s.*")


def counted_instances(counter_samples: DataFrame) -> DataFrame:
    """Engine instances whose performance counters were read: (instance, last_found), names in upper case.

    The categories of a default instance begin with ``SQLServer:``, those of a named one with ``MSSQL$NAME:``.
    """
    seen = counter_samples.groupBy("machine", "category").agg(F.max("sample_ts").alias("last_found"))
    named = F.regexp_extract("category", r"(?i)^MSSQL\$([^:]+):", 1)
    instance = F.when(F.lower("category").startswith("sqlserver:"), F.col("machine")).when(
        named != "", F.concat("machine", F.lit("\\"), named))
    return seen.select(F.upper(instance).alias("instance"), "last_found").where("instance is not null").groupBy("instance").agg(
        F.max("last_found").alias("last_found"))


def instance_coverage(found: DataFrame, db_snapshots: DataFrame) -> DataFrame:
    """Running instances set against those whose databases are captured: (instance, last_found, last_collected, status).

    ``unmonitored`` instances run without being captured, ``missing`` ones are captured but were never found running.
    """
    collected = db_snapshots.where("server is not null").groupBy(F.upper("server").alias("instance")).agg(
        F.max("capture_ts").alias("last_collected"))
    status = F.when(F.col("last_collected").isNull(), "unmonitored").when(F.col("last_found").isNull(), "missing").otherwise("collected")
    return found.join(collected, "instance", "full").select("instance", "last_found", "last_collected", status.alias("status"))

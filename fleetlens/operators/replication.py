"""Mirroring and replication monitoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.operators.access import closure

NO_WITNESS = "No Witness selected"


def mirroring_status(mirrors: DataFrame, monitor: DataFrame) -> DataFrame:
    """Mirrored databases with role, partner, safety, witness and lag read at the principal.

    ``mirrors``: (server, db_name, role, partner, safety, witness); ``monitor``: (server,
    db_name, recorded_ts, behind_ts) readings taken at the principal. The lag is the total
    minutes between the latest reading's recorded and behind times; a null behind time means
    the session is suspended or disconnected.
    """
    latest = monitor.groupBy("server", "db_name").agg(
        F.max_by(F.struct("recorded_ts", "behind_ts"), "recorded_ts").alias("m"))
    principals = mirrors.where(F.upper("role") == "PRINCIPAL").select("server", "db_name", "partner")
    at_principal = principals.join(latest, ["server", "db_name"], "left")
    lag = at_principal.select(
        F.col("server").alias("_principal"), F.col("partner").alias("_mirror"), "db_name",
        F.timestamp_diff("MINUTE", F.col("m.behind_ts"), F.col("m.recorded_ts")).alias("lag_minutes"),
        F.when(F.col("m.recorded_ts").isNotNull() & F.col("m.behind_ts").isNull(),
               "suspended or disconnected").when(F.col("m.recorded_ts").isNull(), "no reading")
         .otherwise("synchronizing").alias("state"))
    m = mirrors.withColumn("_principal", F.when(F.upper("role") == "PRINCIPAL", F.col("server"))
                           .otherwise(F.col("partner")))
    out = m.join(lag.drop("_mirror"), ["_principal", "db_name"], "left")
    witness = F.when(F.coalesce(F.trim("witness"), F.lit("")) == "", NO_WITNESS).otherwise(F.col("witness"))
    return out.select("server", "db_name", "role", "partner", "safety", witness.alias("witness"),
                      F.col("_principal").alias("principal"), "lag_minutes", "state")


def replication_topology(publications: DataFrame, articles: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Transactional and merge publications with their articles and subscriptions.

    Children are collected per publication before the joins, so each publication row is
    joined once; a publication's article and subscription lists are bounded by its
    definition.
    """
    key = ["server", "db_name", "publication"]
    arts = articles.groupBy(*key).agg(F.array_sort(F.collect_set("article")).alias("articles"))
    subs = subscriptions.groupBy(*key).agg(F.array_sort(F.collect_set(
        F.concat_ws(".", "subscriber", "subscriber_db"))).alias("subscriptions"))
    pubs = publications.where(F.lower("pub_type").isin("transactional", "merge"))
    out = pubs.join(arts, key, "left").join(subs, key, "left")
    return out.select(*key, "pub_type",
                      F.coalesce("articles", F.array().cast("array<string>")).alias("articles"),
                      F.coalesce("subscriptions", F.array().cast("array<string>")).alias("subscriptions"))


def replication_backlog(pending: DataFrame, agents: DataFrame) -> DataFrame:
    """Pending commands per subscription and log-reader / snapshot agent state per
    publication, from the latest monitor reading of each.
    """
    subs = pending.groupBy("server", "publication", "subscriber").agg(
        F.max_by(F.struct("sample_ts", "pending_commands"), "sample_ts").alias("p"))
    ag = agents.groupBy("server", "publication").agg(
        F.max_by(F.when(F.col("agent_type") == "LogReader", F.col("status")),
                 F.when(F.col("agent_type") == "LogReader", F.col("sample_ts"))).alias("log_reader_status"),
        F.max_by(F.when(F.col("agent_type") == "Snapshot", F.col("status")),
                 F.when(F.col("agent_type") == "Snapshot", F.col("sample_ts"))).alias("snapshot_status"))
    out = subs.join(ag, ["server", "publication"], "left")
    return out.select("server", "publication", "subscriber", F.col("p.sample_ts").alias("sample_ts"),
                      F.col("p.pending_commands").alias("pending_commands"), "log_reader_status",
                      "snapshot_status")


def linked_server_logins(links: DataFrame, mappings: DataFrame) -> DataFrame:
    """Login mappings per linked server; commas in the data source become semicolons."""
    out = links.join(mappings, ["server", "linked_server"], "left")
    return out.select("server", "linked_server", "product", F.translate("data_source", ",", ";").alias("data_source"),
                      "local_login", "remote_login", "uses_self_credential")


def linked_server_reach(links: DataFrame, mappings: DataFrame, admins: DataFrame) -> DataFrame:
    """Servers that can be reached from each server over chains of linked servers: (server, reached, keeps_admin).

    ``mappings`` (server, linked_server, local_login, remote_login, uses_self_credential) say as whom a login arrives, ``admins``
    (server, login) who administers a server. An administrator may use every mapping of the server, so a chain keeps administrator
    rights if each of its links has a mapping that arrives as an administrator; keeps_admin says whether there is such a chain.
    A server isn't listed as reached from itself. Names are compared ignoring case and come back in upper case.
    """
    key = lambda c: F.upper(c)
    edges = links.select(key("server").alias("src"), key("linked_server").alias("dst")).distinct()
    arrives = F.when(F.col("uses_self_credential"), F.col("local_login")).otherwise(F.col("remote_login"))
    strong = mappings.select(key("server").alias("src"), key("linked_server").alias("dst"), F.lower(arrives).alias("_login")).join(
        admins.select(key("server").alias("dst"), F.lower("login").alias("_login")), ["dst", "_login"], "left_semi")
    kinds = edges.withColumn("kind", F.lit("any")).unionByName(
        edges.join(strong, ["src", "dst"], "left_semi").withColumn("kind", F.lit("admin")))
    reach = closure(kinds.select("kind", F.col("src").alias("root")), kinds, ["kind"])
    return reach.where("root != node").groupBy(F.col("root").alias("server"), F.col("node").alias("reached")).agg(
        F.max(F.col("kind") == "admin").alias("keeps_admin"))


def mirroring_failovers(readings: DataFrame) -> DataFrame:
    """When mirrored databases changed sides, and how far the mirror was behind just before.

    ``readings`` (session, db_name, recorded_ts, principal, behind_seconds) say which partner held the database, one mirroring
    session per database and pair of partners. Returns (session, db_name, from_server, to_server, last_before, first_after,
    behind_seconds): the switch lies between two readings, and behind_seconds is that of the last one with a figure before
    it since the side last changed; null if there is none. Readings without a principal tell nothing about sides.
    """
    known = readings.where("principal is not null").dropDuplicates(["session", "db_name", "recorded_ts", "principal"])
    order = Window.partitionBy("session", "db_name").orderBy("recorded_ts", "principal")
    before = F.lag(F.struct("principal", "recorded_ts")).over(order)
    sides = known.withColumn("_before", before).withColumn(
        "_switched", F.coalesce(F.col("_before.principal") != F.col("principal"), F.lit(False))).withColumn(
        "_side", F.sum(F.col("_switched").cast("int")).over(order))
    spans = sides.groupBy("session", "db_name", "_side").agg(
        F.min_by(F.struct("principal", "recorded_ts", "_before"), F.struct("recorded_ts", "principal")).alias("s"),
        F.max_by("behind_seconds", F.when(F.col("behind_seconds").isNotNull(), F.col("recorded_ts"))).alias("_behind"))
    by_side = Window.partitionBy("session", "db_name").orderBy("_side")
    return spans.withColumn("behind_seconds", F.lag("_behind").over(by_side)).where("_side > 0").select(
        "session", "db_name", F.col("s._before.principal").alias("from_server"), F.col("s.principal").alias("to_server"),
        F.col("s._before.recorded_ts").alias("last_before"), F.col("s.recorded_ts").alias("first_after"), "behind_seconds")


def replication_delays(readings: DataFrame, limit_seconds: int = 900) -> DataFrame:
    """Periods in which a replication agent ran more than ``limit_seconds`` behind.

    ``readings``: (server, agent, sample_ts, delay_seconds, pending_commands). Returns (server, agent, started, last_late, ended,
    readings, max_delay_seconds, max_pending): a period lasts from its first late reading to the next one in time, ``ended``,
    which is null while the agent is still behind. A reading without a delay says nothing and neither starts nor ends a period.
    """
    known = readings.where("delay_seconds is not null").groupBy("server", "agent", "sample_ts").agg(
        F.max("delay_seconds").alias("delay"), F.max("pending_commands").alias("pending"))
    order = Window.partitionBy("server", "agent").orderBy("sample_ts")
    in_time = (F.col("delay") <= limit_seconds).cast("int")
    periods = known.withColumn("_next", F.lead("sample_ts").over(order)).withColumn("_period", F.sum(in_time).over(order))
    return periods.where(F.col("delay") > limit_seconds).groupBy("server", "agent", "_period").agg(
        F.min("sample_ts").alias("started"), F.max("sample_ts").alias("last_late"), F.max_by("_next", "sample_ts").alias("ended"),
        F.count(F.lit(1)).alias("readings"), F.max("delay").alias("max_delay_seconds"), F.max("pending").alias("max_pending")).drop("_period")

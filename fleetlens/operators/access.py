"""Access audit: group expansion, member listings, permission listings and change reports.

The principal capture is long-form: one row per principal with its direct ``members``.
Listings are built as edge DataFrames; the only iterative step is the membership closure,
a frontier loop whose state stays on the executors and is checkpointed every round.
Permission rows are expanded to accounts with joins that salt the busiest grantees, because a
single role (``public``) may hold most grants and every account.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.text import xml_escape, xml_unescape
from fleetlens.operators.history import latest_rows
from fleetlens.operators.joins import bounded_broadcast
from fleetlens.session import checkpoint_dir
from fleetlens.sources.sinks import read_stored, staged

# Name prefixes of built-in accounts and groups that are never expanded or audited as logins.
BUILTIN_PREFIXES = ("NT AUTHORITY\\", "BUILTIN\\", "NT SERVICE\\")

LOCAL_ADMINS = "BUILTIN\\Administrators"

# Legacy protection codes: state, and action (permission) codes with their names.
LEGACY_STATE_CODES = {204: "GRANT_W_GRANT", 205: "GRANT", 206: "DENY"}
LEGACY_ACTION_CODES = {
    26: "REFERENCES", 178: "CREATE FUNCTION", 193: "SELECT", 195: "INSERT", 196: "DELETE",
    197: "UPDATE", 198: "CREATE TABLE", 203: "CREATE DATABASE", 207: "CREATE VIEW",
    222: "CREATE PROCEDURE", 224: "EXECUTE", 228: "BACKUP DATABASE", 233: "CREATE DEFAULT",
    235: "BACKUP LOG", 236: "CREATE RULE",
}

GRANTS_PER_TASK = 10_000  # of one role or user; each may have thousands of members


def _starts_with_any(col: Column, prefixes: Sequence[str]) -> Column:
    cond = F.lit(False)
    for p in prefixes:
        cond = cond | F.lower(col).startswith(p.lower())
    return cond


def _materialise(df: DataFrame) -> DataFrame:
    """Cut lineage: write the frame to the session's shared checkpoint folder."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def closure(starts: DataFrame, edges: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Transitive reachability within each scope.

    ``starts`` has ``scope + [root]``; ``edges`` has ``scope + [src, dst]`` (only nodes
    that may be expanded have edges). Returns ``scope + [root, node]`` with the root itself
    included, each pair once. Each round joins the newest frontier to the edges and keeps
    only pairs not seen before, so cycles end; the loop raises instead of returning a
    partial answer if ``max_depth`` rounds do not reach a fixed point.
    """
    scope = list(scope)
    edges = _materialise(edges.select(*scope, "src", "dst").distinct())
    reached = _materialise(starts.select(*scope, "root", F.col("root").alias("node")).distinct())
    frontier = reached
    parts = [reached]
    while True:  # every round adds pairs that were not seen yet, so this ends
        step = (frontier.join(edges.withColumnRenamed("src", "node"), scope + ["node"])
                .select(*scope, "root", F.col("dst").alias("node"))
                .distinct())
        seen = parts[0]
        for p in parts[1:]:
            seen = seen.unionByName(p)
        fresh = _materialise(step.join(seen, scope + ["root", "node"], "left_anti"))
        if fresh.isEmpty():
            out = parts[0]
            for p in parts[1:]:
                out = out.unionByName(p)
            return out
        parts.append(fresh)
        frontier = fresh


def _on(a: DataFrame, b: DataFrame, keys: Sequence[str]) -> Column:
    """Whether the keys of two frames are equal, nulls included."""
    return reduce(and_, (a[k].eqNullSafe(b[k]) for k in keys))


def fingerprints(rows: DataFrame, scope: Sequence[str]) -> DataFrame:
    """One ``print`` per scope that equal sets of rows share, whatever their order: (scope, print).

    It joins the count and two independent sums of 64-bit hashes of the distinct rows' other columns.
    """
    others = [c for c in rows.columns if c not in scope]
    wide = lambda seed: F.sum(F.xxhash64(F.lit(seed), *others).cast("decimal(38,0)")).cast("string")
    return rows.distinct().groupBy(*scope).agg(
        F.concat_ws("/", F.count(F.lit(1)).cast("string"), wide(1), wide(2)).alias("print"))


def shared_closure(starts: DataFrame, edges: DataFrame, scope: Sequence[str], known_path: str | None = None) -> DataFrame:
    """``closure`` worked out once for all scopes with the same starts and edges.

    Memberships rarely change from one capture to the next, and many databases hold the same roles, so few different
    graphs remain. With ``known_path``, each graph's closure is stored there, and a later run expands only those graphs
    that it has never seen.
    """
    scope = list(scope)
    starts = starts.select(*scope, "root").distinct()
    edges = edges.select(*scope, "src", "dst").distinct()
    graph = starts.select(*scope, F.col("root").alias("src"), F.lit(None).cast("string").alias("dst")).unionByName(edges)
    prints = _materialise(fingerprints(graph, scope))
    todo = prints.groupBy("print").agg(F.min(F.struct(*scope)).alias("one")).select("print", "one.*")
    known = read_stored(prints.sparkSession, known_path) if known_path else None
    if known is not None:
        todo = todo.join(known.select("print"), "print", "left_anti")
    todo = _materialise(todo)
    new = closure(starts.join(todo, _on(starts, todo, scope)).select("print", "root"),
                  edges.join(todo, _on(edges, todo, scope)).select("print", "src", "dst"), ["print"])
    if known_path:
        new.hint("rebalance").write.mode("append").parquet(known_path)
        new = prints.sparkSession.read.parquet(known_path).distinct()
    return prints.join(new, "print").select(*scope, "root", "node")


# ---------------------------------------------------------------------------------------
# Principals
# ---------------------------------------------------------------------------------------

def directory_groups(principals: DataFrame) -> DataFrame:
    return principals.where((F.col("scope") == "DIRECTORY") & (F.col("principal_type") == "WINDOWS_GROUP"))


def group_members(principals: DataFrame, known_path: str | None = None) -> DataFrame:
    """Each directory group per capture with itself and every account reachable through
    nested groups (names exact). Built-in groups are not expanded; cycles end. ``known_path``
    keeps expansions for later runs.
    """
    groups = directory_groups(principals).select("capture_date", F.col("principal_name").alias("g"))
    expandable = directory_groups(principals).where(~_starts_with_any(F.col("principal_name"), BUILTIN_PREFIXES))
    edges = expandable.select("capture_date", F.col("principal_name").alias("src"),
                              F.explode("members").alias("dst")).where(F.col("dst").isNotNull())
    starts = groups.select("capture_date", F.col("g").alias("root"))
    reach = shared_closure(starts, edges, ["capture_date"], known_path)
    inner_groups = groups.select("capture_date", F.col("g").alias("node")).distinct()
    accounts = reach.join(inner_groups, ["capture_date", "node"], "left_anti")
    own = reach.where(F.col("node") == F.col("root"))
    out = accounts.unionByName(own).distinct()
    return out.select("capture_date", F.col("root").alias("group_name"), F.col("node").alias("member"))


def server_logins(principals: DataFrame) -> DataFrame:
    """Server logins: types ending in LOGIN or WINDOWS_GROUP, certificate-mapped ones excluded."""
    t = F.col("principal_type")
    return principals.where((F.col("scope") == "SERVER")
                            & (t.endswith("LOGIN") | (t == "WINDOWS_GROUP"))
                            & (t != "CERTIFICATE_MAPPED_LOGIN"))


def invalid_logins(principals: DataFrame) -> DataFrame:
    """Windows logins whose SID no longer resolves (orphaned) or resolves to another name (renamed)."""
    cand = principals.where((F.col("scope") == "SERVER")
                            & F.col("principal_type").isin("WINDOWS_LOGIN", "WINDOWS_GROUP")
                            & ~_starts_with_any(F.col("principal_name"), BUILTIN_PREFIXES))
    cand = cand.select("capture_date", "server", F.col("principal_name").alias("login_name"), "sid").distinct()
    directory = (principals.where(F.col("scope") == "DIRECTORY")
                 .select("capture_date", "sid", F.col("principal_name").alias("dir_name")))
    j = cand.join(directory, ["capture_date", "sid"], "left")
    agg = j.groupBy("capture_date", "server", "login_name", "sid").agg(
        F.count("dir_name").alias("_found"),
        F.max((F.lower("dir_name") == F.lower("login_name")).cast("int")).alias("_same"),
        F.min(F.when(F.lower("dir_name") != F.lower("login_name"), F.col("dir_name"))).alias("_other"))
    status = F.when(F.col("_found") == 0, "orphaned").when(F.coalesce(F.col("_same"), F.lit(0)) == 0, "renamed")
    return agg.select("capture_date", "server", "login_name", "sid", status.alias("status"),
                      F.when(status == "renamed", F.col("_other")).alias("directory_name")
                      ).where(F.col("status").isNotNull())


def resolve_groups(principals: DataFrame, nodes: DataFrame | None = None) -> DataFrame:
    """Group logins resolved before expansion: orphaned ones skipped, renamed ones followed to
    their directory name, and the local administrators group mapped to the host's group
    (``HOST\\Administrators``, host = server name before any backslash).

    A clustered server has the administrators of every machine it may run on; ``nodes`` lists those as (server, node).
    """
    groups = server_logins(principals).where(F.col("principal_type") == "WINDOWS_GROUP").select(
        "capture_date", "server", F.col("principal_name").alias("login_name"), "sid")
    invalid = invalid_logins(principals).select("capture_date", "server", "login_name", "status",
                                               "directory_name")
    j = groups.join(invalid, ["capture_date", "server", "login_name"], "left")
    is_admins = F.lower("login_name") == LOCAL_ADMINS.lower()
    host = F.split(F.col("server"), r"\\").getItem(0)
    if nodes is not None:
        machines = nodes.groupBy("server").agg(F.collect_set("node").alias("_nodes"))  # a cluster has a few
        j = j.join(machines, "server", "left").withColumn(
            "_node", F.explode(F.when(is_admins & F.col("_nodes").isNotNull(), F.col("_nodes")).otherwise(F.array(host))))
        host = F.col("_node")
    resolved = (F.when(is_admins, F.concat(host, F.lit("\\Administrators")))
                .when(F.col("status") == "renamed", F.col("directory_name"))
                .otherwise(F.col("login_name")))
    how = (F.when(is_admins, "local_administrators").when(F.col("status") == "renamed", "renamed")
           .otherwise("as_is"))
    return (j.where(F.coalesce(F.col("status"), F.lit("")) != "orphaned")
            .select("capture_date", "server", "login_name", resolved.alias("resolved_group"),
                    how.alias("resolution")).distinct())


def login_members(principals: DataFrame, groups: DataFrame | None = None) -> DataFrame:
    """Each server login with the accounts it stands for; group logins expand to the whole
    directory group (matched ignoring case), others stand for themselves.
    """
    gm = groups if groups is not None else group_members(principals)
    logins = server_logins(principals).select(
        "capture_date", "server", F.col("principal_name").alias("login_name"), "principal_type")
    grp = logins.where(F.col("principal_type") == "WINDOWS_GROUP")
    gm_k = gm.select("capture_date", F.lower("group_name").alias("_g"), "member")
    expanded = grp.join(gm_k, (grp["capture_date"] == gm_k["capture_date"])
                        & (F.lower(grp["login_name"]) == gm_k["_g"]))
    expanded = expanded.select(grp["capture_date"], "server", "login_name", "member")
    known = gm.select("capture_date", F.lower("group_name").alias("_g")).distinct()
    unmatched = grp.join(known, (grp["capture_date"] == known["capture_date"])
                         & (F.lower(grp["login_name"]) == known["_g"]), "left_anti")
    single = (logins.where(F.col("principal_type") != "WINDOWS_GROUP").unionByName(unmatched)
              .select("capture_date", "server", "login_name", F.col("login_name").alias("member")))
    return expanded.unionByName(single).distinct()


def _lk(c: str) -> Column:
    return F.lower(F.col(c))


def user_members(principals: DataFrame, logins: DataFrame) -> DataFrame:
    """Each database user with access and the accounts it stands for: its login's members,
    or its own name when it has no login, or the login name when the login is not found.
    """
    users = principals.where((F.col("scope") == "DATABASE")
                             & F.col("principal_type").isin("SQL_USER", "WINDOWS_USER", "WINDOWS_GROUP")
                             & F.col("has_access")).select(
        "capture_date", "server", "db_name", F.col("principal_name").alias("user_name"), "login_name")
    no_login = users.where(F.col("login_name").isNull()).select(
        "capture_date", "server", "db_name", "user_name", F.col("user_name").alias("member"))
    with_login = users.where(F.col("login_name").isNotNull()).withColumn("_l", _lk("login_name"))
    lm = logins.select("capture_date", "server", F.lower("login_name").alias("_l"), "member")
    matched = with_login.join(lm, ["capture_date", "server", "_l"]).select(
        "capture_date", "server", "db_name", "user_name", "member")
    lm_keys = lm.select("capture_date", "server", "_l").distinct()
    missing = with_login.join(lm_keys, ["capture_date", "server", "_l"], "left_anti").select(
        "capture_date", "server", "db_name", "user_name", F.col("login_name").alias("member"))
    return matched.unionByName(no_login).unionByName(missing).distinct()


def server_role_members(principals: DataFrame, logins: DataFrame) -> DataFrame:
    """Each server role with itself and the accounts of its member logins; public holds every login."""
    roles = principals.where((F.col("scope") == "SERVER") & (F.col("principal_type") == "SERVER_ROLE"))
    roles = roles.select("capture_date", "server", F.col("principal_name").alias("role_name"), "members")
    itself = roles.select("capture_date", "server", "role_name", F.col("role_name").alias("member"))
    is_public = F.lower("role_name") == "public"
    named = (roles.where(~is_public)
             .select("capture_date", "server", "role_name", F.explode("members").alias("name"))
             .where(F.col("name").isNotNull()).withColumn("_l", _lk("name")))
    lm = logins.select("capture_date", "server", F.lower("login_name").alias("_l"), "member")
    via_login = named.join(lm, ["capture_date", "server", "_l"]).select(
        "capture_date", "server", "role_name", "member")
    lm_keys = lm.select("capture_date", "server", "_l").distinct()
    not_login = named.join(lm_keys, ["capture_date", "server", "_l"], "left_anti").select(
        "capture_date", "server", "role_name", F.col("name").alias("member"))
    public = roles.where(is_public).select("capture_date", "server", "role_name")
    everyone = public.join(logins.select("capture_date", "server", "member"), ["capture_date", "server"])
    return itself.unionByName(via_login).unionByName(not_login).unionByName(everyone).distinct()


def database_role_members(principals: DataFrame, users: DataFrame, known_path: str | None = None) -> DataFrame:
    """Each database role with itself, its nested roles (transitively, ignoring case) and the
    accounts of every member user; public holds itself and every user's accounts.
    ``known_path`` keeps expansions for later runs.
    """
    scope = ["capture_date", "server", "db_name"]
    roles = principals.where((F.col("scope") == "DATABASE")
                             & F.col("principal_type").isin("DATABASE_ROLE", "APPLICATION_ROLE"))
    roles = roles.select(*scope, F.col("principal_name").alias("role_name"), "members")
    is_public = F.lower("role_name") == "public"
    edges = (roles.select(*scope, _lk("role_name").alias("src"), F.explode("members").alias("dst"))
             .where(F.col("dst").isNotNull()).withColumn("dst", F.lower("dst")))
    starts = roles.where(~is_public).select(*scope, _lk("role_name").alias("root"))
    reach = shared_closure(starts, edges, scope, known_path)
    names = roles.select(*scope, _lk("role_name").alias("root"), "role_name").distinct()
    reach = reach.join(names, scope + ["root"])
    role_nodes = names.select(*scope, F.col("root").alias("node"), F.col("role_name").alias("member"))
    as_role = reach.join(role_nodes, scope + ["node"]).select(*scope, "role_name", "member")
    um = users.select(*scope, F.lower("user_name").alias("node"), "member")
    as_user = reach.join(um, scope + ["node"]).select(*scope, "role_name", "member")
    public = roles.where(is_public).select(*scope, "role_name")
    pub_self = public.select(*scope, "role_name", F.col("role_name").alias("member"))
    pub_all = public.join(users.select(*scope, "member"), scope).select(*scope, "role_name", "member")
    return as_role.unionByName(as_user).unionByName(pub_self).unionByName(pub_all).distinct()


# ---------------------------------------------------------------------------------------
# Permissions
# ---------------------------------------------------------------------------------------

def salted_expand(grants: DataFrame, members: DataFrame, keys: Sequence[str],
                  grants_per_task: int = GRANTS_PER_TASK) -> DataFrame:
    """Left join ``grants`` to ``members`` on ``keys`` with the hot keys spread over tasks.

    A key with more than ``grants_per_task`` grants (``public`` of a large database) gets as many buckets as it
    needs: its grants are dealt over them by a hash of the whole row, and its members are repeated once per bucket.
    All other members are sent once.
    """
    keys = list(keys)
    hot = bounded_broadcast(grants.groupBy(*keys).agg(F.ceil(F.count(F.lit(1)) / grants_per_task).cast("int").alias("_salts"))
                            .where("_salts > 1"))
    salts = F.coalesce("_salts", F.lit(1))
    g = grants.join(hot, keys, "left").withColumn("_salt", F.pmod(F.xxhash64(*grants.columns), salts).cast("int"))
    m = members.join(hot, keys, "left").withColumn("_salt", F.explode(F.sequence(F.lit(0), salts - 1)))
    return g.drop("_salts").join(m.drop("_salts"), keys + ["_salt"], "left").drop("_salt")


def _expand_database_grants(grants: DataFrame, roles: DataFrame, users: DataFrame,
                            key_cols: Sequence[str], grants_per_task: int) -> DataFrame:
    scope = ["capture_date", "server", "db_name"]
    is_role = F.col("grantee_type").isin("DATABASE_ROLE", "APPLICATION_ROLE")
    is_user = F.col("grantee_type").endswith("USER") | F.col("grantee_type").endswith("GROUP")
    g = grants.withColumn("_kind", F.when(is_role, "role").when(is_user, "user").otherwise("other"))
    g = g.withColumn("_g", F.lower("grantee"))
    rm = roles.select(*scope, F.lit("role").alias("_kind"), F.lower("role_name").alias("_g"), "member")
    um = users.select(*scope, F.lit("user").alias("_kind"), F.lower("user_name").alias("_g"), "member")
    members = rm.unionByName(um).distinct()
    out = salted_expand(g, members, scope + ["_kind", "_g"], grants_per_task)
    return out.select(*key_cols, "grantee_type", "member")


def database_permissions(permissions: DataFrame, roles: DataFrame, users: DataFrame,
                         grants_per_task: int = GRANTS_PER_TASK) -> DataFrame:
    """Database-level grants and denies except CONNECT, expanded to members through roles
    and users (names ignoring case); unmatched grantees keep one row with a null member.
    """
    keys = ["capture_date", "server", "db_name", "state", "permission", "grantee"]
    grants = (permissions.where((F.col("class_desc") == "DATABASE") & (F.col("permission") != "CONNECT"))
              .select(*keys, "grantee_type").dropDuplicates(keys))
    out = _expand_database_grants(grants, roles, users, keys, grants_per_task)
    return out.select("capture_date", "server", "db_name", "state", "permission", "grantee",
                      "grantee_type", "member")


def server_permissions(permissions: DataFrame, server_roles: DataFrame, logins: DataFrame,
                       database_perms: DataFrame) -> DataFrame:
    """Server-level grants and denies except CONNECT SQL expanded to accounts, plus the
    database grants of master.
    """
    keys = ["capture_date", "server", "state", "permission", "grantee"]
    grants = (permissions.where((F.col("class_desc") == "SERVER") & (F.col("permission") != "CONNECT SQL"))
              .select(*keys, "grantee_type").dropDuplicates(keys).withColumn("_g", F.lower("grantee")))
    role_names = server_roles.select("capture_date", "server", F.lower("role_name").alias("_g")).distinct()
    is_role = grants.join(role_names, ["capture_date", "server", "_g"], "left_semi")
    not_role = grants.join(role_names, ["capture_date", "server", "_g"], "left_anti")
    rm = server_roles.select("capture_date", "server", F.lower("role_name").alias("_g"), "member")
    lm = logins.select("capture_date", "server", F.lower("login_name").alias("_g"), "member")
    by_role = salted_expand(is_role, rm, ["capture_date", "server", "_g"])
    by_login = not_role.join(lm, ["capture_date", "server", "_g"], "left")
    part1 = (by_role.unionByName(by_login)
             .select("capture_date", "server", F.lit(None).cast("string").alias("db_name"), "state",
                     "permission", "grantee", "grantee_type", "member"))
    part2 = database_perms.where(F.col("db_name") == "master").select(*part1.columns)
    return part1.unionByName(part2).distinct()


OBJECT_KEYS = ["capture_date", "server", "db_name", "grantee", "state", "permission",
               "schema_name", "object_name", "column_name"]


def object_permissions(permissions: DataFrame, roles: DataFrame, users: DataFrame,
                       grants_per_task: int = GRANTS_PER_TASK) -> DataFrame:
    """Object and column grants and denies expanded to members through roles and users."""
    grants = (permissions.where((F.col("class_desc") == "OBJECT_OR_COLUMN") & (F.col("object_id") > 0)
                                & (F.coalesce(F.lower("object_name"), F.lit("")) != "dtproperties"))
              .select(*OBJECT_KEYS, "grantee_type").dropDuplicates(OBJECT_KEYS))
    out = _expand_database_grants(grants, roles, users, OBJECT_KEYS, grants_per_task)
    return out.select("capture_date", "server", "db_name", "grantee", "grantee_type", "state",
                      "permission", "schema_name", "object_name", "column_name", "member")


def effective_access(listing: DataFrame) -> DataFrame:
    """What each account may really do with each object or column once denies are taken off the grants.

    ``listing`` holds the rows of ``object_permissions``. A deny wins over every grant on the same target, whichever
    group or role either comes through. A column's grant survives a deny on its whole object; a whole object's grant
    names the columns that are denied all the same. Members are compared ignoring case. Rows without a member and states
    other than grants and denies don't count.
    """
    target = ["capture_date", "server", "db_name", "member", "schema_name", "object_name", "permission"]
    rows = listing.where(F.col("member").isNotNull() & F.col("state").isin("GRANT", "GRANT_WITH_GRANT_OPTION", "DENY"))
    # Dealt out by object once, so that columns and their object meet without another shuffle.
    rows = rows.withColumn("member", F.lower("member")).repartition(*target)
    denied = F.col("state") == "DENY"
    columns = rows.groupBy(*target, "column_name").agg(
        F.max(denied).alias("_denied"), F.max(F.col("state") == "GRANT_WITH_GRANT_OPTION").alias("can_grant"),
        F.array_sort(F.collect_set(F.when(~denied, F.col("grantee")))).alias("grantees"))
    of_object = F.collect_set(F.when(F.col("_denied"), F.col("column_name"))).over(Window.partitionBy(*target))
    return columns.withColumn("_columns", F.array_sort(of_object)).where(~F.col("_denied")).select(
        *target[:-1], "column_name", "permission", "can_grant", "grantees",
        F.when(F.col("column_name").isNull(), F.col("_columns")).alias("denied_columns"))


def decode_legacy_permissions(protects: DataFrame) -> DataFrame:
    """Legacy protection rows decoded: state, action, class and grantee/grantor types.

    ``protects`` holds numeric ``protect_type`` and ``action`` codes, ``object_id`` (0 for the
    database), the grantee's and grantor's role flags and ``is_ms_shipped``; shipped objects
    are omitted.
    """
    def lookup(table, col):
        pairs = []
        for k, v in table.items():
            pairs += [F.lit(k), F.lit(v)]
        return F.try_element_at(F.create_map(*pairs), F.col(col))

    def ptype(prefix):
        return (F.when(F.col(prefix + "_is_sql_role"), "DatabaseRole")
                .when(F.col(prefix + "_is_app_role"), "ApplicationRole").otherwise("User"))

    df = protects.where((F.col("object_id") == 0) | ((F.col("object_id") > 0) & ~F.col("is_ms_shipped")))
    return df.select(
        "capture_date", "server", "db_name", "grantee", "grantor",
        lookup(LEGACY_STATE_CODES, "protect_type").alias("state"),
        F.when(F.col("object_id") == 0, "Database").otherwise("ObjectOrColumn").alias("object_class"),
        F.when(F.col("object_id") == 0, F.col("db_name")).otherwise(F.col("object_name")).alias("object_name"),
        "schema_name", "object_id", ptype("grantee").alias("grantee_type"),
        ptype("grantor").alias("grantor_type"), lookup(LEGACY_ACTION_CODES, "action").alias("permission"))


# ---------------------------------------------------------------------------------------
# Packing, reports and change tracking
# ---------------------------------------------------------------------------------------

def pack_members(listing: DataFrame, keys: Sequence[str], member: str = "member") -> DataFrame:
    """One row per key with its distinct members as sorted ``<member>`` fragments.

    The packed text is the stored form of a member list, so one row holds all members of
    its key by design.
    """
    keys = list(keys)
    distinct = listing.select(*keys, member).where(F.col(member).isNotNull()).distinct()
    frag = F.concat(F.lit("<member>"), xml_escape(member), F.lit("</member>"))
    g = distinct.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("member_count"),
        F.array_sort(F.collect_list(F.struct(F.col(member).alias("m"), frag.alias("f")))).alias("_l"))
    return g.select(*keys, "member_count",
                    F.array_join(F.transform("_l", lambda s: s["f"]), "").alias("members_xml"))


def unpack_members(packed: DataFrame, keys: Sequence[str], column: str = "members_xml") -> DataFrame:
    """Member rows back from packed ``<member>`` fragments."""
    parts = F.regexp_extract_all(F.col(column), F.lit("(?s)<member>(.*?)</member>"), 1)
    return packed.select(*keys, F.explode(parts).alias("member")).withColumn("member", xml_unescape("member"))


# Listing and diff keys of each audited entity; the first name column is shown as ``name``.
ENTITY_KEYS = {
    "login": ("login_name", ["server", "login_name", "member"]),
    "server_role": ("role_name", ["server", "role_name", "member"]),
    "server_permission": ("grantee", ["server", "state", "grantee", "permission", "member"]),
    "user": ("user_name", ["server", "db_name", "user_name", "member"]),
    "database_role": ("role_name", ["server", "db_name", "role_name", "member"]),
    "database_permission": ("grantee", ["server", "db_name", "state", "grantee", "permission", "member"]),
    "object_permission": ("grantee", ["server", "db_name", "grantee", "state", "permission",
                                      "schema_name", "object_name", "column_name", "member"]),
    "owned_object": ("owner", ["server", "db_name", "owner", "object_name"]),
}
CHANGE_COLUMNS = ["entity", "server", "db_name", "name", "state", "permission", "schema_name",
                  "object_name", "column_name", "member", "change_type"]


def changed_scopes(principals: DataFrame, permissions: DataFrame, groups: DataFrame) -> DataFrame:
    """Servers and databases whose access can differ between the captures of the inputs: (server, db_name).

    The inputs hold two captures. A row without a database means that the server's logins or roles changed, or an account
    of a group among its logins, so that all its databases can differ. ``groups`` are expanded directory groups.
    """
    own = principals.where("scope in ('SERVER', 'DATABASE')")
    members = fingerprints(groups.select("capture_date", F.lower("group_name").alias("_g"), "member"), ["capture_date", "_g"])
    logins = server_logins(own).where(F.col("principal_type") == "WINDOWS_GROUP").select(
        "capture_date", "server", F.lower("principal_name").alias("_g")).join(members, ["capture_date", "_g"], "left")
    facts = [(own, own.columns), (permissions, permissions.columns), (logins, ["_g", "print"])]
    rows = [f.select("capture_date", "server", (F.col("db_name") if "db_name" in f.columns else F.lit(None).cast("string")).alias("db_name"),
                     F.xxhash64(F.lit(k), *(c for c in columns if c != "capture_date")).alias("row"))
            for k, (f, columns) in enumerate(facts)]
    prints = fingerprints(reduce(DataFrame.unionByName, rows), ["capture_date", "server", "db_name"])
    return prints.groupBy("server", "db_name").agg(F.count_distinct("print").alias("_kinds"), F.count("print").alias("_captures")).where(
        "_kinds = 2 or _captures = 1").select("server", "db_name")


def of_scopes(rows: DataFrame, scopes: DataFrame, whole_server: bool = False) -> DataFrame:
    """Rows of the databases in ``scopes``, or of servers that it names without a database; with ``whole_server``,
    all rows of every server in it.
    """
    every = scopes if whole_server else scopes.where("db_name is null")
    servers = every.select(F.col("server").alias("_s")).distinct().withColumn("_all", F.lit(True))
    named = scopes.where("db_name is not null").select(F.col("server").alias("_n"), F.col("db_name").alias("_d")).withColumn(
        "_one", F.lit(True))
    marked = rows.join(servers, rows["server"] == servers["_s"], "left").join(
        named, (rows["server"] == named["_n"]) & (rows["db_name"] == named["_d"]), "left")
    return marked.where("_all or _one").select(rows["*"])


def access_changes(listing: DataFrame, entity: str, capture1, capture2) -> DataFrame:
    """Rows of a listing present in exactly one of two captures, as removed or added.

    One aggregate by the diff keys with a presence flag per capture (nulls group together),
    equal to set difference both ways; a capture compared with itself gives nothing.
    """
    name_col, keys = ENTITY_KEYS[entity]
    c1 = capture1 if isinstance(capture1, Column) else F.lit(capture1).cast("date")
    c2 = capture2 if isinstance(capture2, Column) else F.lit(capture2).cast("date")
    two = listing.where((F.col("capture_date") == c1) | (F.col("capture_date") == c2))
    flags = two.groupBy(*keys).agg(
        F.max(F.col("capture_date") == c1).alias("_in1"), F.max(F.col("capture_date") == c2).alias("_in2"))
    diff = flags.where(F.col("_in1") != F.col("_in2"))
    cols = []
    for c in CHANGE_COLUMNS:
        if c == "entity":
            cols.append(F.lit(entity).alias("entity"))
        elif c == "name":
            cols.append(F.col(name_col).alias("name"))
        elif c == "change_type":
            cols.append(F.when(F.col("_in1"), "removed").otherwise("added").alias("change_type"))
        elif c in keys:
            cols.append(F.col(c))
        else:
            cols.append(F.lit(None).cast("string").alias(c))
    return diff.select(*cols)


def member_footprint(listing: DataFrame, level: str = "server") -> DataFrame:
    """Per account, its distinct servers (or server.database pairs) sorted and joined with ':'.

    A member's places are bounded by the size of the fleet, so the set per member is small.
    """
    place = F.col("server") if level == "server" else F.concat(F.col("server"), F.lit("."), F.col("db_name"))
    g = listing.select("member", place.alias("place")).where(F.col("member").isNotNull()).groupBy(
        "member").agg(F.array_sort(F.collect_set("place")).alias("_p"))
    return g.select("member", F.array_join("_p", ":").alias("places"),
                    F.size("_p").cast("bigint").alias("place_count"))


def owned_objects(principals: DataFrame, catalog: DataFrame) -> DataFrame:
    """Objects each database user owns through the schema of its name, per user capture and
    the latest catalog capture of that database not after it.
    """
    users = principals.where((F.col("scope") == "DATABASE")
                             & F.col("principal_type").isin("SQL_USER", "WINDOWS_USER", "WINDOWS_GROUP"))
    users = users.select("capture_date", "server", "db_name",
                         F.col("principal_name").alias("user_name")).distinct()
    objs = catalog.where(F.col("column_id").isNull()).select(
        "server", "db_name", "capture_ts", "schema_name", "object_name", "object_type").distinct()
    captures = users.select("capture_date", "server", "db_name").distinct().join(
        objs.select("server", "db_name", "capture_ts").distinct(), ["server", "db_name"])
    latest = captures.where(F.to_date("capture_ts") <= F.col("capture_date")).groupBy("capture_date", "server", "db_name").agg(
        F.max("capture_ts").alias("capture_ts"))
    u = users.join(latest, ["capture_date", "server", "db_name"]).withColumn("_s", F.lower("user_name"))
    return u.join(objs.withColumn("_s", F.lower("schema_name")), ["server", "db_name", "capture_ts", "_s"]).select(
        "capture_date", "server", "db_name", "user_name", "object_type", "schema_name", "object_name")


def local_administrators(principals: DataFrame, groups: DataFrame, nodes: DataFrame | None = None) -> DataFrame:
    """Accounts that hold a server through its login for local administrators: (capture_date, server, node, member).

    ``groups`` are expanded directory groups, which include each machine's ``NODE\\Administrators``. A machine whose group
    isn't in the directory stands for its members with the group's own name.
    """
    admins = resolve_groups(principals, nodes).where("resolution = 'local_administrators'").select(
        "capture_date", "server", "resolved_group", F.lower("resolved_group").alias("_g"))
    members = groups.select("capture_date", F.lower("group_name").alias("_g"), "member", (F.lower("member") == F.lower("group_name")).alias("_self"))
    found = admins.join(members.where("not _self").drop("_self"), ["capture_date", "_g"], "left")
    return found.select("capture_date", "server", F.substring_index("resolved_group", "\\", 1).alias("node"),
                        F.coalesce("member", "resolved_group").alias("member")).distinct()


def login_usage(logins: DataFrame, session_samples: DataFrame) -> DataFrame:
    """When each login was last used, by itself or by an account of its group.

    Returns (server, login_name, accounts, active_accounts, sessions, first_used, last_used) for the logins at each server's
    latest capture in ``logins``, the expanded login listing. Sessions of all times count, except the engine's own.
    """
    members = latest_rows(logins, ["server"], "capture_date").select(
        "server", "login_name", F.lower("member").alias("account")).distinct()
    # Few sets of accounts share a session (nearly all hold one), so sessions are counted before they meet the logins.
    sessions = session_samples.where("not is_system and login is not null").groupBy("server", "run_id", "sample_ts", "spid").agg(
        F.array_sort(F.collect_set(F.lower("login"))).alias("accounts"))
    used = staged(sessions.groupBy("server", "accounts").agg(
        F.count(F.lit(1)).alias("n"), F.min("sample_ts").alias("first"), F.max("sample_ts").alias("last")), "used-accounts")
    matched = staged(members.join(used.withColumn("account", F.explode("accounts")), ["server", "account"], "left"), "login-usage")
    accounts = matched.groupBy("server", "login_name").agg(
        F.count_distinct("account").alias("accounts"),
        F.count_distinct(F.when(F.col("n").isNotNull(), F.col("account"))).alias("active_accounts"),
        F.min("first").alias("first_used"), F.max("last").alias("last_used"))
    # A session seen under several accounts of one group counts once.
    totals = matched.where("n is not null").select("server", "login_name", "accounts", "n").distinct().groupBy(
        "server", "login_name").agg(F.sum("n").alias("sessions"))
    return accounts.join(totals, ["server", "login_name"], "left").select(
        "server", "login_name", "accounts", "active_accounts", F.coalesce("sessions", F.lit(0)).alias("sessions"),
        "first_used", "last_used")

"""Access-audit jobs: member listings, permission listings, reports and change tracking."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators import access
from fleetlens.plans._common import history_dir, load, store
from fleetlens.sources.sinks import staged

LISTINGS = ("login", "user", "server_role", "database_role", "server_permission",
            "database_permission", "object_permission")


class AccessListings:
    """The member and permission listings of a principal and permission capture, built once.

    Listings depend on each other (users on logins, roles on users, grants on both), so
    they are computed lazily. One that others are built from is written to the shared scratch
    folder first, since they read it several times over.
    """

    # Listings other listings are built from; also written before they are returned when ``persist`` is set.
    SHARED = ("login", "user", "database_role", "server_role")

    def __init__(self, principals: DataFrame, permissions: DataFrame, persist: bool = False, known_dir: str | None = None):
        """``known_dir`` keeps expanded groups and roles for later runs, which expand only what has changed."""
        self.known = {k: known_dir and f"{known_dir}/{k}" for k in ("expanded_groups", "expanded_roles")}
        self.principals = principals
        self.permissions = permissions
        self.persist = persist
        self._cache: dict[str, DataFrame] = {}
        self._done: set[str] = set()

    def _get(self, name, build):
        if name not in self._cache:
            self._cache[name] = build()
        return self._cache[name]

    def _written(self, name: str) -> DataFrame:
        if name not in self._done:
            self._cache[name] = staged(getattr(self, name), name)
            self._done.add(name)
        return self._cache[name]

    @property
    def groups(self) -> DataFrame:
        return self._get("groups", lambda: access.group_members(self.principals, self.known["expanded_groups"]))

    @property
    def login(self) -> DataFrame:
        return self._get("login", lambda: access.login_members(self.principals, self._written("groups")))

    @property
    def user(self) -> DataFrame:
        return self._get("user", lambda: access.user_members(self.principals, self._written("login")))

    @property
    def server_role(self) -> DataFrame:
        return self._get("server_role", lambda: access.server_role_members(self.principals, self._written("login")))

    @property
    def database_role(self) -> DataFrame:
        return self._get("database_role", lambda: access.database_role_members(
            self.principals, self._written("user"), self.known["expanded_roles"]))

    @property
    def database_permission(self) -> DataFrame:
        return self._get("database_permission", lambda: access.database_permissions(
            self.permissions, self._written("database_role"), self._written("user")))

    @property
    def server_permission(self) -> DataFrame:
        return self._get("server_permission", lambda: access.server_permissions(
            self.permissions, self._written("server_role"), self._written("login"), self.database_permission))

    @property
    def object_permission(self) -> DataFrame:
        return self._get("object_permission", lambda: access.object_permissions(
            self.permissions, self._written("database_role"), self._written("user")))

    def listing(self, entity: str) -> DataFrame:
        return self._written(entity) if self.persist and entity in self.SHARED else getattr(self, entity)


def _listings(spark: SparkSession, data_dir: str, persist: bool = False, captures: Sequence | None = None,
              known_dir: str | None = None) -> AccessListings:
    """The listings of a data folder, of some captures only where ``captures`` names their dates."""
    rows = [load(spark, data_dir, t) for t in ("principals", "permissions")]
    if captures is not None:
        rows = [r.where(F.col("capture_date").isin(*captures)) for r in rows]
    return AccessListings(*rows, persist, known_dir)


def _latest(*tables: DataFrame, before=None) -> dt.date | None:
    """The newest capture date of some tables, or the newest before a date."""
    found = [t.where(F.col("capture_date") < before if before is not None else F.lit(True)).agg(F.max("capture_date")).first()[0]
             for t in tables]
    return max((d for d in found if d is not None), default=None)


def group_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every directory group per capture with itself and all nested accounts."""
    return _listings(spark, data_dir).groups


def invalid_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Windows logins that are orphaned or renamed in the directory."""
    return access.invalid_logins(load(spark, data_dir, "principals"))


def resolve_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group logins resolved before expansion, with the members of the resolved group."""
    principals = load(spark, data_dir, "principals")
    resolved = access.resolve_groups(principals)
    gm = access.group_members(principals).withColumn("_g", F.lower("group_name"))
    r = resolved.withColumn("_g", F.lower("resolved_group"))
    out = r.join(gm.drop("group_name"), ["capture_date", "_g"], "left")
    return out.select("capture_date", "server", "login_name", "resolved_group", "resolution",
                      F.coalesce("member", "resolved_group").alias("member")).distinct()


def login_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each server login with the accounts it stands for."""
    return _listings(spark, data_dir).login


def user_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each database user with access and the accounts it stands for."""
    return _listings(spark, data_dir).user


def server_role_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each server role with itself and the accounts of its member logins."""
    return _listings(spark, data_dir).server_role


def database_role_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each database role with itself, nested roles and the accounts of member users."""
    return _listings(spark, data_dir).database_role


def server_permissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Server grants and denies expanded to accounts, plus master's database grants."""
    return _listings(spark, data_dir).server_permission


def database_permissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Database grants and denies expanded to accounts."""
    return _listings(spark, data_dir).database_permission


def object_permissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Object and column grants and denies expanded to accounts."""
    return _listings(spark, data_dir).object_permission


def access_audit_capture(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Whole access-audit job: every listing of every capture, with row counts per server.

    Each listing is written to its own table partitioned by capture date; rerunning a server's
    capture replaces its rows. Only the captures of the data folder are counted. Expanded groups and roles are stored too,
    and a new capture expands only those that changed.
    """
    folder = store_dir or history_dir(spark, data_dir)
    lst = _listings(spark, data_dir, persist=True, known_dir=folder)
    captures = lst.principals.select("capture_date", "server").union(lst.permissions.select("capture_date", "server")).distinct()
    counts = []
    for entity in LISTINGS:
        df = store(lst.listing(entity), folder, f"access_{entity}", "capture_date",
                   ["capture_date", "server"], captures, partition_col="capture_date")
        counts.append(df.groupBy("capture_date", "server").agg(F.count(F.lit(1)).alias("rows"))
                      .select("capture_date", "server", F.lit(entity).alias("entity"), "rows"))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def decode_legacy_permissions(protects: DataFrame) -> DataFrame:
    """Decode legacy protection rows (numeric state and action codes) into names."""
    return access.decode_legacy_permissions(protects)


def owned_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Objects each database user owns through its schema."""
    return access.owned_objects(load(spark, data_dir, "principals"), load(spark, data_dir, "catalog_columns"))


def pack_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each login's members packed into one sorted member-fragment text."""
    return access.pack_members(_listings(spark, data_dir).login, ["capture_date", "server", "login_name"])


def access_report(spark: SparkSession, data_dir: str, capture=None, server: str = "ALL",
                  db: str = "ALL", permissions: Sequence[str] | None = None) -> DataFrame:
    """Object-permission report of one capture (default: the latest), filtered by server,
    database (ALL meaning no filter, otherwise ignoring case) and permission list.
    """
    cap = capture if capture is not None else _latest(load(spark, data_dir, "permissions"))
    df = _listings(spark, data_dir, captures=[cap]).object_permission
    if server.upper() != "ALL":
        df = df.where(F.lower("server") == server.lower())
    if db.upper() != "ALL":
        df = df.where(F.lower("db_name") == db.lower())
    if permissions:
        df = df.where(F.col("permission").isin(*permissions))
    return df.select("server", "db_name", "grantee", "state", "permission", "schema_name",
                     "object_name", "column_name", "member")


def access_changes(spark: SparkSession, data_dir: str, entity: str = "object_permission",
                   capture1=None, capture2=None) -> DataFrame:
    """Listing rows present in exactly one of two captures (default: the two latest).

    Only those two captures are read. Their inputs are compared first, and members are expanded only for the servers and
    databases where something differs.
    """
    principals, permissions = load(spark, data_dir, "principals"), load(spark, data_dir, "permissions")
    newer = capture2 if capture2 is not None else _latest(principals, permissions)
    older = capture1 if capture1 is not None else _latest(principals, permissions, before=newer)
    both = _listings(spark, data_dir, captures=[older, newer])
    scopes = staged(access.changed_scopes(both.principals, both.permissions, both.groups), "changed-scopes")
    # Grants of a server itself have no database, and come with those of its master database.
    whole = entity == "server_permission"
    directory, own = both.principals.where("scope = 'DIRECTORY'"), both.principals.where("scope != 'DIRECTORY'")
    principals = directory.unionByName(access.of_scopes(own.where("scope = 'SERVER'"), scopes, whole_server=True)).unionByName(
        access.of_scopes(own.where("scope = 'DATABASE'"), scopes, whole_server=whole))
    # Listings read their inputs many times over, so what is left of these is written once.
    changed = AccessListings(staged(principals, "changed-principals"),
                             staged(access.of_scopes(both.permissions, scopes, whole_server=whole), "changed-permissions"))
    return access.access_changes(changed.listing(entity), entity, older, newer)


def effective_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each account may do with each object or column once denies are taken off the grants, and through whom."""
    return access.effective_access(_listings(spark, data_dir).object_permission)


def member_footprint(spark: SparkSession, data_dir: str, capture=None, level: str = "server") -> DataFrame:
    """Per account, the sorted servers (or server.database pairs) where it has access."""
    cap = capture if capture is not None else _latest(load(spark, data_dir, "principals"))
    lst = _listings(spark, data_dir, captures=[cap])
    return access.member_footprint(lst.login if level == "server" else lst.user, level)


def login_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each login of a server's latest capture was last used, and by how many of its accounts.

    Only the captures that are some server's latest one are expanded.
    """
    logins = access.server_logins(load(spark, data_dir, "principals"))
    latest = logins.groupBy("server").agg(F.max("capture_date").alias("d")).select("d").distinct().collect()
    members = staged(_listings(spark, data_dir, captures=[r["d"] for r in latest]).login, "logins")
    return access.login_usage(members, load(spark, data_dir, "session_samples"))


def local_administrators(principals: DataFrame, nodes: DataFrame | None = None) -> DataFrame:
    """Who holds each server through its login for local administrators, with the groups of every cluster node expanded."""
    return access.local_administrators(principals, access.group_members(principals), nodes)


def owned_object_changes(owned: DataFrame, capture1=None, capture2=None) -> DataFrame:
    """What a database user owns in exactly one of two captures (the two latest by default), marked added or removed.

    ``owned``: (capture_date, server, db_name, owner, object_name). Returns (server, db_name, owner, object_name, change_type).
    """
    newer = capture2 if capture2 is not None else _latest(owned)
    older = capture1 if capture1 is not None else _latest(owned, before=newer)
    return access.access_changes(owned, "owned_object", older, newer).select(
        "server", "db_name", F.col("name").alias("owner"), "object_name", "change_type")


# DuckDB statements. The closure uses a recursive CTE with UNION, which ends on cycles.

GROUP_MEMBERS_SQL = r"""
WITH RECURSIVE g AS (SELECT capture_date, principal_name AS name, members FROM principals
                     WHERE scope = 'DIRECTORY' AND principal_type = 'WINDOWS_GROUP'),
e AS (SELECT capture_date, name AS src, unnest(members) AS dst FROM g
      WHERE NOT (lower(name) LIKE 'nt authority\%' ESCAPE '!' OR lower(name) LIKE 'builtin\%' ESCAPE '!'
                 OR lower(name) LIKE 'nt service\%' ESCAPE '!')),
r(capture_date, root, node) AS (
  SELECT capture_date, name, name FROM g
  UNION
  SELECT r.capture_date, r.root, e.dst FROM r JOIN e ON e.capture_date = r.capture_date AND e.src = r.node
  WHERE e.dst IS NOT NULL)
SELECT DISTINCT capture_date, root AS group_name, node AS member FROM r
WHERE node = root OR NOT EXISTS (SELECT 1 FROM g WHERE g.capture_date = r.capture_date AND g.name = r.node)
"""

INVALID_LOGINS_SQL = r"""
WITH c AS (SELECT DISTINCT capture_date, server, principal_name AS login_name, sid FROM principals
           WHERE scope = 'SERVER' AND principal_type IN ('WINDOWS_LOGIN', 'WINDOWS_GROUP')
             AND NOT (lower(principal_name) LIKE 'builtin\%' ESCAPE '!'
                      OR lower(principal_name) LIKE 'nt authority\%' ESCAPE '!'
                      OR lower(principal_name) LIKE 'nt service\%' ESCAPE '!')),
d AS (SELECT capture_date, sid, principal_name AS dir_name FROM principals WHERE scope = 'DIRECTORY'),
j AS (SELECT c.*, (SELECT count(*) FROM d WHERE d.capture_date = c.capture_date AND d.sid = c.sid) AS found,
             (SELECT count(*) FROM d WHERE d.capture_date = c.capture_date AND d.sid = c.sid
                AND lower(d.dir_name) = lower(c.login_name)) AS same,
             (SELECT min(dir_name) FROM d WHERE d.capture_date = c.capture_date AND d.sid = c.sid
                AND lower(d.dir_name) <> lower(c.login_name)) AS other
      FROM c)
SELECT capture_date, server, login_name, sid,
       CASE WHEN found = 0 THEN 'orphaned' ELSE 'renamed' END AS status,
       CASE WHEN found = 0 THEN NULL ELSE other END AS directory_name
FROM j WHERE found = 0 OR same = 0
"""

LOGIN_MEMBERS_SQL = r"""
WITH gm AS (""" + GROUP_MEMBERS_SQL + r"""),
l AS (SELECT capture_date, server, principal_name AS login_name, principal_type FROM principals
      WHERE scope = 'SERVER' AND (principal_type LIKE '%LOGIN' OR principal_type = 'WINDOWS_GROUP')
        AND principal_type <> 'CERTIFICATE_MAPPED_LOGIN')
SELECT DISTINCT l.capture_date, l.server, l.login_name, gm.member FROM l
JOIN gm ON gm.capture_date = l.capture_date AND lower(gm.group_name) = lower(l.login_name)
WHERE l.principal_type = 'WINDOWS_GROUP'
UNION
SELECT l.capture_date, l.server, l.login_name, l.login_name FROM l
WHERE l.principal_type <> 'WINDOWS_GROUP'
   OR NOT EXISTS (SELECT 1 FROM gm WHERE gm.capture_date = l.capture_date
                  AND lower(gm.group_name) = lower(l.login_name))
"""

USER_MEMBERS_SQL = r"""
WITH lm AS (""" + LOGIN_MEMBERS_SQL + r"""),
u AS (SELECT capture_date, server, db_name, principal_name AS user_name, login_name FROM principals
      WHERE scope = 'DATABASE' AND principal_type IN ('SQL_USER', 'WINDOWS_USER', 'WINDOWS_GROUP')
        AND has_access)
SELECT u.capture_date, u.server, u.db_name, u.user_name, u.user_name AS member FROM u WHERE login_name IS NULL
UNION
SELECT u.capture_date, u.server, u.db_name, u.user_name, lm.member FROM u
JOIN lm ON lm.capture_date = u.capture_date AND lm.server = u.server AND lower(lm.login_name) = lower(u.login_name)
UNION
SELECT u.capture_date, u.server, u.db_name, u.user_name, u.login_name FROM u
WHERE u.login_name IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM lm WHERE lm.capture_date = u.capture_date AND lm.server = u.server
                     AND lower(lm.login_name) = lower(u.login_name))
"""

SERVER_ROLE_MEMBERS_SQL = r"""
WITH lm AS (""" + LOGIN_MEMBERS_SQL + r"""),
r AS (SELECT capture_date, server, principal_name AS role_name, members FROM principals
      WHERE scope = 'SERVER' AND principal_type = 'SERVER_ROLE'),
n AS (SELECT capture_date, server, role_name, unnest(members) AS name FROM r WHERE lower(role_name) <> 'public')
SELECT capture_date, server, role_name, role_name AS member FROM r
UNION
SELECT n.capture_date, n.server, n.role_name, lm.member FROM n
JOIN lm ON lm.capture_date = n.capture_date AND lm.server = n.server AND lower(lm.login_name) = lower(n.name)
UNION
SELECT n.capture_date, n.server, n.role_name, n.name FROM n
WHERE n.name IS NOT NULL AND NOT EXISTS (SELECT 1 FROM lm WHERE lm.capture_date = n.capture_date
                      AND lm.server = n.server AND lower(lm.login_name) = lower(n.name))
UNION
SELECT r.capture_date, r.server, r.role_name, lm.member FROM r
JOIN lm ON lm.capture_date = r.capture_date AND lm.server = r.server WHERE lower(r.role_name) = 'public'
"""

def _database_role_members_sql() -> str:
    return r"""
WITH RECURSIVE um AS (""" + USER_MEMBERS_SQL + r"""),
ro AS (SELECT capture_date, server, db_name, principal_name AS role_name, members FROM principals
       WHERE scope = 'DATABASE' AND principal_type IN ('DATABASE_ROLE', 'APPLICATION_ROLE')),
e AS (SELECT capture_date, server, db_name, lower(role_name) AS src, lower(unnest(members)) AS dst FROM ro),
r(capture_date, server, db_name, root, node) AS (
  SELECT capture_date, server, db_name, lower(role_name), lower(role_name) FROM ro
  WHERE lower(role_name) <> 'public'
  UNION
  SELECT r.capture_date, r.server, r.db_name, r.root, e.dst FROM r
  JOIN e ON e.capture_date = r.capture_date AND e.server = r.server AND e.db_name = r.db_name
        AND e.src = r.node
  WHERE e.dst IS NOT NULL),
rn AS (SELECT r.*, ro.role_name FROM r JOIN ro ON ro.capture_date = r.capture_date
       AND ro.server = r.server AND ro.db_name = r.db_name AND lower(ro.role_name) = r.root)
SELECT rn.capture_date, rn.server, rn.db_name, rn.role_name, ro.role_name AS member FROM rn
JOIN ro ON ro.capture_date = rn.capture_date AND ro.server = rn.server AND ro.db_name = rn.db_name
       AND lower(ro.role_name) = rn.node
UNION
SELECT rn.capture_date, rn.server, rn.db_name, rn.role_name, um.member FROM rn
JOIN um ON um.capture_date = rn.capture_date AND um.server = rn.server AND um.db_name = rn.db_name
       AND lower(um.user_name) = rn.node
UNION
SELECT capture_date, server, db_name, role_name, role_name FROM ro WHERE lower(role_name) = 'public'
UNION
SELECT ro.capture_date, ro.server, ro.db_name, ro.role_name, um.member FROM ro
JOIN um ON um.capture_date = ro.capture_date AND um.server = ro.server AND um.db_name = ro.db_name
WHERE lower(ro.role_name) = 'public'
"""


DATABASE_ROLE_MEMBERS_SQL = _database_role_members_sql()


def _grant_members_sql(grants: str, keys: str) -> str:
    return r"""
WITH um AS (""" + USER_MEMBERS_SQL + r"""),
drm AS (""" + DATABASE_ROLE_MEMBERS_SQL + r"""),
gr AS (""" + grants + r"""),
m AS (SELECT gr.*, drm.member FROM gr JOIN drm ON gr.grantee_type IN ('DATABASE_ROLE', 'APPLICATION_ROLE')
        AND drm.capture_date = gr.capture_date AND drm.server = gr.server AND drm.db_name = gr.db_name
        AND lower(drm.role_name) = lower(gr.grantee)
      UNION ALL
      SELECT gr.*, um.member FROM gr JOIN um ON (gr.grantee_type LIKE '%USER' OR gr.grantee_type LIKE '%GROUP')
        AND um.capture_date = gr.capture_date AND um.server = gr.server AND um.db_name = gr.db_name
        AND lower(um.user_name) = lower(gr.grantee))
SELECT DISTINCT """ + keys + r""", member FROM m
UNION
SELECT """ + keys + r""", NULL FROM gr WHERE NOT EXISTS (
  SELECT 1 FROM m WHERE m.capture_date = gr.capture_date AND m.server = gr.server
     AND m.db_name IS NOT DISTINCT FROM gr.db_name AND m.grantee = gr.grantee AND m.grantee_type = gr.grantee_type)
"""


DATABASE_PERMISSIONS_SQL = _grant_members_sql(
    r"""SELECT DISTINCT ON (capture_date, server, db_name, state, permission, grantee)
          capture_date, server, db_name, state, permission, grantee, grantee_type
        FROM permissions WHERE class_desc = 'DATABASE' AND permission <> 'CONNECT'""",
    "capture_date, server, db_name, state, permission, grantee, grantee_type")

OBJECT_PERMISSIONS_SQL = _grant_members_sql(
    r"""SELECT DISTINCT ON (capture_date, server, db_name, grantee, state, permission, schema_name,
                            object_name, column_name)
          capture_date, server, db_name, grantee, grantee_type, state, permission, schema_name,
          object_name, column_name
        FROM permissions WHERE class_desc = 'OBJECT_OR_COLUMN' AND object_id > 0
          AND coalesce(lower(object_name), '') <> 'dtproperties'""",
    "capture_date, server, db_name, grantee, grantee_type, state, permission, schema_name, "
    "object_name, column_name")

MEMBER_FOOTPRINT_SQL = r"""
WITH lm AS (""" + LOGIN_MEMBERS_SQL + r""")
SELECT member, string_agg(DISTINCT server, ':' ORDER BY server) AS places,
       count(DISTINCT server) AS place_count
FROM lm WHERE capture_date = (SELECT max(capture_date) FROM principals) AND member IS NOT NULL
GROUP BY member
"""

EFFECTIVE_ACCESS_SQL = r"""
WITH l AS (SELECT * REPLACE (lower(member) AS member) FROM (""" + OBJECT_PERMISSIONS_SQL + r""")
           WHERE member IS NOT NULL AND state IN ('GRANT', 'GRANT_WITH_GRANT_OPTION', 'DENY')),
g AS (SELECT capture_date, server, db_name, member, schema_name, object_name, column_name, permission,
             bool_or(state = 'GRANT_WITH_GRANT_OPTION') AS can_grant, list_sort(list(DISTINCT grantee)) AS grantees
      FROM l WHERE state <> 'DENY' GROUP BY ALL),
d AS (SELECT DISTINCT * EXCLUDE (grantee, grantee_type, state) FROM l WHERE state = 'DENY'),
c AS (SELECT * EXCLUDE (column_name), list_sort(list(column_name)) AS columns FROM d WHERE column_name IS NOT NULL GROUP BY ALL)
SELECT g.*, CASE WHEN g.column_name IS NULL THEN coalesce(c.columns, []) END AS denied_columns
FROM g LEFT JOIN c ON (g.capture_date, g.server, g.member, g.permission) = (c.capture_date, c.server, c.member, c.permission)
  AND g.db_name IS NOT DISTINCT FROM c.db_name AND g.schema_name IS NOT DISTINCT FROM c.schema_name
  AND g.object_name IS NOT DISTINCT FROM c.object_name
WHERE NOT EXISTS (SELECT 1 FROM d WHERE (g.capture_date, g.server, g.member, g.permission) = (d.capture_date, d.server, d.member, d.permission)
  AND g.db_name IS NOT DISTINCT FROM d.db_name AND g.schema_name IS NOT DISTINCT FROM d.schema_name
  AND g.object_name IS NOT DISTINCT FROM d.object_name AND g.column_name IS NOT DISTINCT FROM d.column_name)
"""


LOGIN_USAGE_SQL = r"""
WITH lm AS (""" + LOGIN_MEMBERS_SQL + r"""),
m AS (SELECT DISTINCT server, login_name, lower(member) AS account FROM lm
      WHERE capture_date = (SELECT max(x.capture_date) FROM lm x WHERE x.server = lm.server)),
s AS (SELECT DISTINCT server, run_id, sample_ts, spid, lower(login) AS account FROM session_samples WHERE NOT is_system)
SELECT m.server, m.login_name, count(DISTINCT m.account) AS accounts, count(DISTINCT s.account) AS active_accounts,
       count(DISTINCT (s.run_id, s.sample_ts, s.spid)) FILTER (s.account IS NOT NULL) AS sessions,
       min(s.sample_ts) AS first_used, max(s.sample_ts) AS last_used
FROM m LEFT JOIN s ON s.server = m.server AND s.account = m.account GROUP BY ALL
"""

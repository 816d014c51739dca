"""Access-audit listings against DuckDB statements and hand-worked cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fleetlens.operators import access as ops
from fleetlens.plans import access
from fleetlens.sources.schemas import schema_of
from tests.conftest import assert_matches_sql, assert_same_rows

D = dt.date(2026, 9, 7)


def _principals(spark, rows):
    cols = schema_of("principals")
    out = []
    for r in rows:
        base = {f.name: None for f in cols}
        base.update(capture_date=D, is_disabled=False, has_access=True)
        base.update(r)
        out.append(tuple(base[f.name] for f in cols))
    return spark.createDataFrame(out, cols)


def test_group_cycle_example(spark):
    # g1 holds g2; g2 holds g1 and u: g1 gives g1 and u.
    p = _principals(spark, [
        dict(scope="DIRECTORY", principal_name="g1", principal_type="WINDOWS_GROUP", members=["g2"]),
        dict(scope="DIRECTORY", principal_name="g2", principal_type="WINDOWS_GROUP", members=["g1", "u"]),
        dict(scope="DIRECTORY", principal_name="BUILTIN\\Users", principal_type="WINDOWS_GROUP",
             members=["x"]),
        dict(scope="DIRECTORY", principal_name="u", principal_type="WINDOWS_USER")])
    got = sorted((r.group_name, r.member) for r in ops.group_members(p).collect())
    assert got == [("BUILTIN\\Users", "BUILTIN\\Users"), ("g1", "g1"), ("g1", "u"), ("g2", "g2"), ("g2", "u")]


def test_invalid_logins_cases(spark):
    p = _principals(spark, [
        dict(scope="SERVER", server="S", principal_name="DOM\\gone", principal_type="WINDOWS_LOGIN", sid="s1"),
        dict(scope="SERVER", server="S", principal_name="DOM\\old", principal_type="WINDOWS_LOGIN", sid="s2"),
        dict(scope="SERVER", server="S", principal_name="DOM\\Same", principal_type="WINDOWS_GROUP", sid="s3"),
        dict(scope="SERVER", server="S", principal_name="DOM\\nosid", principal_type="WINDOWS_LOGIN", sid=None),
        dict(scope="SERVER", server="S", principal_name="builtin\\x", principal_type="WINDOWS_GROUP", sid="s9"),
        dict(scope="DIRECTORY", principal_name="DOM\\new", principal_type="WINDOWS_USER", sid="s2"),
        dict(scope="DIRECTORY", principal_name="dom\\same", principal_type="WINDOWS_GROUP", sid="s3")])
    got = sorted((r.login_name, r.status, r.directory_name) for r in ops.invalid_logins(p).collect())
    assert got == [("DOM\\gone", "orphaned", None), ("DOM\\nosid", "orphaned", None),
                   ("DOM\\old", "renamed", "DOM\\new")]


def test_public_roles_hold_everyone(spark):
    p = _principals(spark, [
        dict(scope="SERVER", server="S", principal_name="a", principal_type="SQL_LOGIN"),
        dict(scope="SERVER", server="S", principal_name="b", principal_type="SQL_LOGIN"),
        dict(scope="SERVER", server="S", principal_name="public", principal_type="SERVER_ROLE", members=[]),
        dict(scope="SERVER", server="S", principal_name="sysadmin", principal_type="SERVER_ROLE",
             members=["A", "ghost"]),
        dict(scope="DATABASE", server="S", db_name="d", principal_name="ua", principal_type="SQL_USER",
             login_name="a"),
        dict(scope="DATABASE", server="S", db_name="d", principal_name="guest", principal_type="SQL_USER"),
        dict(scope="DATABASE", server="S", db_name="d", principal_name="r1", principal_type="DATABASE_ROLE",
             members=["R2"]),
        dict(scope="DATABASE", server="S", db_name="d", principal_name="r2", principal_type="DATABASE_ROLE",
             members=["r1", "UA"]),
        dict(scope="DATABASE", server="S", db_name="d", principal_name="public", principal_type="DATABASE_ROLE",
             members=[])])
    lst = access.AccessListings(p, p.limit(0).select())
    srm = sorted((r.role_name, r.member) for r in lst.server_role.collect())
    assert srm == [("public", "a"), ("public", "b"), ("public", "public"), ("sysadmin", "a"),
                   ("sysadmin", "ghost"), ("sysadmin", "sysadmin")]
    drm = sorted((r.role_name, r.member) for r in lst.database_role.collect())
    assert drm == [("public", "a"), ("public", "guest"), ("public", "public"),
                   ("r1", "a"), ("r1", "r1"), ("r1", "r2"), ("r2", "a"), ("r2", "r1"), ("r2", "r2")]


@pytest.mark.parametrize("fn,sql", [
    (access.login_usage, access.LOGIN_USAGE_SQL),
    (access.group_members, access.GROUP_MEMBERS_SQL),
    (access.invalid_logins, access.INVALID_LOGINS_SQL),
    (access.login_members, access.LOGIN_MEMBERS_SQL),
    (access.user_members, access.USER_MEMBERS_SQL),
    (access.server_role_members, access.SERVER_ROLE_MEMBERS_SQL),
    (access.database_role_members, access.DATABASE_ROLE_MEMBERS_SQL),
    (access.database_permissions, access.DATABASE_PERMISSIONS_SQL),
    (access.object_permissions, access.OBJECT_PERMISSIONS_SQL),
    (access.effective_access, access.EFFECTIVE_ACCESS_SQL),
    (access.member_footprint, access.MEMBER_FOOTPRINT_SQL),
])
def test_access_matches_sql(spark, sf_mid, fn, sql):
    assert_matches_sql(fn(spark, sf_mid), sf_mid, sql)


def test_pack_round_trip(spark, sf_mid):
    packed = access.pack_members(spark, sf_mid)
    keys = ["capture_date", "server", "login_name"]
    back = ops.unpack_members(packed, keys)
    rows = access.login_members(spark, sf_mid)
    assert_same_rows(back, [tuple(r) for r in rows.select(*keys, "member").collect()])
    odd = spark.createDataFrame([(1, "a<b&c>"), (1, "A"), (1, "a")], "k int, member string")
    p = ops.pack_members(odd, ["k"]).first()
    # made-up member names that need escaping
    assert p.members_xml == "<member>A</member><member>a</member><member>a&lt;b&amp;c&gt;</member>"


def test_changes_of_a_capture_with_itself_is_empty(spark, sf_mid):
    caps = sorted(r[0] for r in spark.read.parquet(sf_mid + "/principals.parquet")
                  .select("capture_date").distinct().collect())
    for entity in ("login", "object_permission"):
        same = access.access_changes(spark, sf_mid, entity, caps[-1], caps[-1])
        assert same.count() == 0
    ch = access.access_changes(spark, sf_mid, "login", caps[0], caps[-1])
    lm = access.login_members(spark, sf_mid)
    a = {(r.server, r.login_name, r.member) for r in lm.where(F.col("capture_date") == caps[0]).collect()}
    b = {(r.server, r.login_name, r.member) for r in lm.where(F.col("capture_date") == caps[-1]).collect()}
    got = {(r.server, r.name, r.member, r.change_type) for r in ch.collect()}
    assert got == {(*k, "removed") for k in a - b} | {(*k, "added") for k in b - a}


def test_server_permissions_include_master(spark, sf_mid):
    sp = access.server_permissions(spark, sf_mid)
    dp = access.database_permissions(spark, sf_mid).where("db_name = 'master'")
    assert sp.where("db_name = 'master'").count() == dp.count()
    assert sp.where("permission = 'CONNECT SQL'").count() == 0


def test_audit_capture_counts_equal_listings(spark, sf_small, scratch_dir):
    counts = access.access_audit_capture(spark, sf_small, store_dir=scratch_dir)
    total = {r.entity: 0 for r in counts.collect()}
    for r in counts.collect():
        total[r.entity] += r.rows
    assert total["login"] == access.login_members(spark, sf_small).count()
    assert spark.read.parquet(scratch_dir + "/access_object_permission").count() == total.get("object_permission", 0)


def test_owned_objects_of_the_time(spark):
    users = spark.createDataFrame(
        [(dt.date(2026, 9, d), "DATABASE", "S", "d", "Ann", "SQL_USER") for d in (2, 9)],
        "capture_date date, scope string, server string, db_name string, principal_name string, principal_type string")
    objects = spark.createDataFrame(
        [("S", "d", dt.datetime(2026, 9, 1), "ann", "old", "U", None), ("S", "d", dt.datetime(2026, 9, 8), "ann", "new", "U", None)],
        "server string, db_name string, capture_ts timestamp_ntz, schema_name string, object_name string, object_type string, column_id int")
    got = sorted((r.capture_date.day, r.object_name) for r in ops.owned_objects(users, objects).collect())
    assert got == [(2, "old"), (9, "new")]


LISTED = ("capture_date date, server string, db_name string, grantee string, grantee_type string, state string, "
          "permission string, schema_name string, object_name string, column_name string, member string")


def test_denies_win_through_any_grantee(spark):
    def row(grantee, state, column, member, permission="SELECT", table="t"):
        return (D, "S", "d", grantee, "DATABASE_ROLE", state, permission, "dbo", table, column, member)

    got = ops.effective_access(spark.createDataFrame([
        row("readers", "GRANT", None, "Ann"), row("staff", "GRANT_WITH_GRANT_OPTION", None, "ann"),
        row("interns", "DENY", "salary", "ANN"), row("interns", "DENY", "bonus", "ann"), row("x", "DENY", "bonus", "ann"),
        row("readers", "GRANT", None, "Bob"), row("interns", "DENY", None, "bob"),   # denied through another role
        row("readers", "GRANT", "name", "bob"),                                      # a column's grant survives
        row("readers", "GRANT", "pay", "bob"), row("staff", "DENY", "pay", "bob"),   # but not a deny on the column
        row("readers", "GRANT", None, "bob", "INSERT"), row("readers", "GRANT", None, None), row("x", "REVOKE", None, "cy"),
        row("x", "DENY", "pay", "ann", table="other")], LISTED))
    assert sorted((tuple(r)[3:] for r in got.collect()), key=str) == sorted([
        ("ann", "dbo", "t", None, "SELECT", True, ["readers", "staff"], ["bonus", "salary"]),
        ("bob", "dbo", "t", "name", "SELECT", False, ["readers"], None),
        ("bob", "dbo", "t", None, "INSERT", False, ["readers"], [])], key=str)


@pytest.mark.parametrize("entity", ["user", "server_permission", "object_permission"])
def test_changes_equal_the_difference_of_whole_listings(spark, sf_small, entity):
    listing = access._listings(spark, sf_small).listing(entity)
    older, newer = [r[0] for r in listing.select("capture_date").distinct().orderBy("capture_date").collect()][-2:]
    want = ops.access_changes(listing, entity, older, newer)
    assert_same_rows(access.access_changes(spark, sf_small, entity, older, newer), [tuple(r) for r in want.collect()])


def test_only_changed_scopes_are_expanded(spark):
    later = D + dt.timedelta(days=7)
    base = [dict(scope="DIRECTORY", principal_name="DOM\\g", principal_type="WINDOWS_GROUP", members=["DOM\\a"])]
    for server in "ABC":
        base.append(dict(scope="SERVER", server=server, principal_name="DOM\\G" if server == "A" else "x", sid="1",
                         principal_type="WINDOWS_GROUP" if server == "A" else "SQL_LOGIN"))
        base += [dict(scope="DATABASE", server=server, db_name=d, principal_name="u", principal_type="SQL_USER") for d in ("d", "e")]
    after = [dict(r, capture_date=later) for r in base]
    after[0] = dict(after[0], members=["DOM\\a", "DOM\\b"])                     # a group of server A's login grows
    after[5] = dict(after[5], has_access=False)                                  # one user of one database of B changes
    both = _principals(spark, base + after)
    permissions = spark.createDataFrame([], schema_of("permissions"))
    got = ops.changed_scopes(both, permissions, ops.group_members(both)).collect()
    assert {tuple(r) for r in got} == {("A", None), ("B", "d")}


def test_expansions_are_kept_for_unchanged_scopes(spark, scratch_dir, monkeypatch):
    expanded, closure = [], ops.closure

    def watched(starts, edges, scope):
        expanded.append(starts.select(*scope).distinct().count())
        return closure(starts, edges, scope)

    monkeypatch.setattr(ops, "closure", watched)
    schema = "d int, s string"
    def expand(names):
        starts = spark.createDataFrame([(d, s, r) for d, s, last in names for r in ("r1", "r2")], schema + ", root string")
        edges = spark.createDataFrame([(d, s, a, b) for d, s, last in names for a, b in (("r1", "r2"), ("r2", last))],
                                      schema + ", src string, dst string")
        return {tuple(r) for r in ops.shared_closure(starts, edges, ["d", "s"], scratch_dir + "/known").collect()}

    def whole(names):
        return {(d, s, "r1", n) for d, s, last in names for n in ("r1", "r2", last)} | {
            (d, s, "r2", n) for d, s, last in names for n in ("r2", last)}

    first = [(1, "a", "x"), (1, "b", "x"), (1, None, "y")]
    assert expand(first) == whole(first)
    second = [(2, "a", "x"), (2, "b", "z"), (2, None, "y")]  # only b changed
    assert expand(second) == whole(second)
    assert expanded == [2, 1]


def test_local_administrators_of_every_node(spark):
    admins = dict(scope="SERVER", principal_name="BUILTIN\\Administrators", principal_type="WINDOWS_GROUP", sid="b")
    group = dict(scope="DIRECTORY", principal_type="WINDOWS_GROUP")
    p = _principals(spark, [
        admins | dict(server="C\\X"), admins | dict(server="H"), dict(scope="SERVER", server="N", principal_name="sa", principal_type="SQL_LOGIN"),
        group | dict(principal_name="c1\\Administrators", members=["DOM\\ops", "DOM\\a"]),
        group | dict(principal_name="DOM\\ops", members=["DOM\\b"])])
    nodes = spark.createDataFrame([("C\\X", "C1"), ("C\\X", "C2"), ("C\\X", "C1")], "server string, node string")
    got = sorted(tuple(r)[1:] for r in access.local_administrators(p, nodes).collect())
    # Machines without a group in the directory stand for their members.
    assert got == [("C\\X", "C1", "DOM\\a"), ("C\\X", "C1", "DOM\\b"), ("C\\X", "C2", "C2\\Administrators"), ("H", "H", "H\\Administrators")]
    assert {r.node for r in access.local_administrators(p).collect()} == {"C", "H"}


def test_groups_are_resolved_before_expansion(spark):
    login = dict(scope="SERVER", server="H\\I", principal_type="WINDOWS_GROUP")
    p = _principals(spark, [
        login | dict(principal_name="DOM\\gone", sid="1"), login | dict(principal_name="DOM\\old", sid="2"),
        login | dict(principal_name="DOM\\same", sid="3"), login | dict(principal_name="builtin\\administrators", sid="4"),
        dict(scope="DIRECTORY", principal_name="DOM\\new", principal_type="WINDOWS_GROUP", sid="2"),
        dict(scope="DIRECTORY", principal_name="DOM\\same", principal_type="WINDOWS_GROUP", sid="3")])
    got = sorted((r.login_name, r.resolved_group, r.resolution) for r in ops.resolve_groups(p).collect())
    assert got == [("DOM\\old", "DOM\\new", "renamed"), ("DOM\\same", "DOM\\same", "as_is"),
                   ("builtin\\administrators", "H\\Administrators", "local_administrators")]


def test_login_usage_counts_a_session_of_two_accounts_once(spark):
    logins = spark.createDataFrame([(D, "S", "g", "DOM\\A"), (D, "S", "g", "b"), (D, "S", "g", "B"), (D, "S", "idle", "c"),
                                    (D - dt.timedelta(7), "S", "dropped", "b")], "capture_date date, server string, login_name string, member string")
    t = dt.datetime(2026, 9, 8)
    samples = spark.createDataFrame(
        [("S", 1, t, 51, "dom\\a", False), ("S", 1, t, 51, "B", False), ("S", 1, t, 51, "B", False), ("S", 2, t, 51, "b", False),
         ("S", 2, t, 9, "b", True), ("T", 1, t, 51, "c", False)],
        "server string, run_id bigint, sample_ts timestamp_ntz, spid int, login string, is_system boolean")
    assert sorted(tuple(r) for r in ops.login_usage(logins, samples).collect()) == [
        ("S", "g", 2, 2, 2, t, t), ("S", "idle", 1, 0, 0, None, None)]


def test_owner_changes(spark):
    older, newer = D, D + dt.timedelta(7)
    owned = spark.createDataFrame([(older, "S", "d", "a", "moved"), (newer, "S", "d", "b", "moved"), (older, "S", "d", "a", "stays"),
                                   (newer, "S", "d", "a", "stays"), (newer, "S", "d", "a", "stays")],
                                  "capture_date date, server string, db_name string, owner string, object_name string")
    changes = lambda *captures: sorted(tuple(r)[2:] for r in access.owned_object_changes(owned, *captures).collect())
    assert changes() == [("a", "moved", "removed"), ("b", "moved", "added")]
    assert changes(newer, older) == [("a", "moved", "added"), ("b", "moved", "removed")]
    assert changes(newer, newer) == []
    assert changes(dt.date(2020, 1, 1), older) == [("a", "moved", "added"), ("a", "stays", "added")]


def test_only_busy_grantees_are_spread(spark):
    grants = spark.createDataFrame([("public", i) for i in range(7)] + [("r", 1), ("alone", 1), (None, 1)], "g string, object int")
    members = spark.createDataFrame([("public", "a"), ("public", "b"), ("r", "c"), (None, "d")], "g string, member string")
    got = sorted(map(tuple, ops.salted_expand(grants, members, ["g"], grants_per_task=3).collect()), key=str)
    assert got == sorted(map(tuple, grants.join(members, "g", "left").collect()), key=str) and len(got) == 17


def test_listings_that_others_build_on_are_written_once(spark, sf_small):
    rows = [spark.read.parquet(f"{sf_small}/{t}.parquet") for t in ("principals", "permissions")]
    listings = access.AccessListings(*rows)
    assert listings.object_permission.columns[-1] == "member"
    assert all(listings.listing(name).inputFiles() for name in ("login", "user", "database_role"))
    assert not any("principals.parquet" in f for f in listings.listing("user").inputFiles())

"""Sessions and blocking: waiters, their direct blockers, chains, alerts and episodes.

Session samples are wide (statement text can be tens of KB) and only a small share of the
rows take part in blocking. The operators therefore decide membership on a narrow
projection (keys, blocked, wait, has-text) and fetch the wide columns only for the chosen
keys with a semi join, which adaptive execution turns into a broadcast when the chosen
keys are few, and a shuffle join otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.text import blank_if_null, name_key
from fleetlens.operators.history import as_of_join
from fleetlens.sources.sinks import staged

SAMPLE_KEY = ["server", "run_id", "sample_ts"]
SESSION_KEY = SAMPLE_KEY + ["spid", "ecid"]
DEFAULT_MAX_WAIT_MS = 28000

# Lock and wait codes of the legacy process view and their labels, in the order the
# blocking collector lists them. 0x0013 appears twice there; the first label wins, so the
# second ("Miscellaneous I/O (sort, audit, direct xact log I/O)") is never produced.
WAIT_CODE_LABELS = {
    0x0001: "Exclusive table lock",
    0x0003: "Exclusive intent lock",
    0x0004: "Shared table lock",
    0x0005: "Exclusive page lock",
    0x0006: "Shared page lock",
    0x0007: "Update page lock",
    0x0013: "Buffer resource lock (exclusive) request",
    0x0020: "Buffer in I/O",
    0x0022: "Buffer being dirtied",
    0x0023: "Buffer being dumped",
    0x0081: "Write the TLog",
    0x0200: "Parallel query coordination",
    0x0208: "Parallel query coordination",
    0x0420: "Buffer I/O latch",
    0x0421: "Buffer I/O latch",
    0x0422: "Buffer I/O latch",
    0x0423: "Buffer I/O latch",
    0x0424: "Buffer I/O latch",
    0x0425: "Buffer I/O latch",
    0x0800: "Network I/O completion",
    0x8001: "Exclusive table lock",
    0x8003: "Exclusive intent lock",
    0x8004: "Shared table lock",
    0x8005: "Exclusive page lock",
    0x8006: "Shared page lock",
    0x8007: "Update page lock",
    0x8011: "Buffer resource lock (shared) request",
}
UNKNOWN_WAIT_LABEL = "OLEDB/Miscellaneous"


def decode_wait_type(sessions: DataFrame, code_col: str = "wait_code",
                     label_col: str = "wait_label") -> DataFrame:
    """Add the label of each session's wait code; unknown codes get the catch-all label."""
    pairs = []
    for code, label in WAIT_CODE_LABELS.items():
        pairs += [F.lit(code), F.lit(label)]
    table = F.create_map(*pairs)
    return sessions.withColumn(
        label_col, F.coalesce(F.try_element_at(table, F.col(code_col)), F.lit(UNKNOWN_WAIT_LABEL)))


def _narrow(sessions: DataFrame) -> DataFrame:
    return (sessions.select(*SESSION_KEY, "blocked", "wait_ms",
                            F.col("sql_text").isNotNull().alias("has_text"))
            .dropDuplicates(SESSION_KEY))


def _waiters(narrow: DataFrame, max_wait_ms: int) -> DataFrame:
    return narrow.where((F.col("blocked") > 0) & (F.col("wait_ms") > max_wait_ms))


def _blocked_keys(narrow: DataFrame, max_wait_ms: int) -> DataFrame:
    return _waiters(narrow, max_wait_ms).where("has_text")


def _blocker_keys(narrow: DataFrame, max_wait_ms: int) -> DataFrame:
    targets = (_waiters(narrow, max_wait_ms)
               .select(*SAMPLE_KEY, F.col("blocked").alias("spid")).distinct())
    return narrow.where("has_text").join(targets, SAMPLE_KEY + ["spid"], "left_semi")


def _fetch(sessions: DataFrame, keys: DataFrame) -> DataFrame:
    """Full session rows for the chosen keys (repeated rows once)."""
    return (sessions.join(keys.select(*SESSION_KEY), SESSION_KEY, "left_semi")
            .dropDuplicates(SESSION_KEY))


def blocked_sessions(sessions: DataFrame, max_wait_ms: int = DEFAULT_MAX_WAIT_MS) -> DataFrame:
    """Sessions waiting on a blocker longer than ``max_wait_ms`` whose statement text exists."""
    keys = _blocked_keys(_narrow(sessions), max_wait_ms)
    return _fetch(sessions, keys)


def blocking_sessions(sessions: DataFrame, max_wait_ms: int = DEFAULT_MAX_WAIT_MS) -> DataFrame:
    """Sessions (all workers, with text) that directly block such a waiter; one hop only."""
    keys = _blocker_keys(_narrow(sessions), max_wait_ms)
    return _fetch(sessions, keys)


def with_database_name(df: DataFrame, db_snapshots: DataFrame, ts: str = "sample_ts") -> DataFrame:
    """Name of each row's database from the latest capture not after ``ts`` (else null)."""
    return as_of_join(df, db_snapshots, ["server", "db_id"], ts, "capture_ts", ["db_name"])


def blocking_chains(sessions: DataFrame, db_snapshots: DataFrame,
                    max_wait_ms: int = DEFAULT_MAX_WAIT_MS) -> DataFrame:
    """Long waiters and their direct blockers, one row per session and sample.

    Per (sample, spid) the candidate row with the greatest wait, then the lowest worker id,
    is kept. ``blocking_spid`` is the session's own blocker (0 for a head).
    """
    narrow = _narrow(sessions)
    cand = _blocked_keys(narrow, max_wait_ms).unionByName(_blocker_keys(narrow, max_wait_ms))
    w = Window.partitionBy(*SAMPLE_KEY, "spid").orderBy(F.col("wait_ms").desc(), F.col("ecid").asc())
    kept = cand.withColumn("_rn", F.row_number().over(w)).where("_rn = 1")
    rows = _fetch(sessions, kept)
    rows = with_database_name(rows, db_snapshots)
    return rows.select(
        *SAMPLE_KEY, "spid", "ecid", F.col("blocked").alias("blocking_spid"),
        (F.col("blocked") == 0).alias("is_head"), "wait_ms", "wait_code",
        F.floor(F.col("cpu_ms") / 1000).cast("bigint").alias("cpu_seconds"),
        "login", "nt_domain", "nt_user", "host", "program", "db_id", "db_name", "sql_text",
        "input_buffer")


def _in_list(col: str, values: Sequence[str]) -> F.Column:
    keys = sorted({v.rstrip().lower() for v in values})
    if not keys:
        return F.lit(False)
    return F.coalesce(name_key(col).isin(*keys), F.lit(False))


def blocking_alerts(chains: DataFrame, ignore_programs: Sequence[str] = (),
                    ignore_hosts: Sequence[str] = (),
                    ignore_logins: Sequence[str] = ()) -> DataFrame:
    """One alert per sample with a head that is not ignored, naming the lowest such head.

    A head is ignored when its program, host, or login or domain is on the matching list
    (ignoring case and trailing spaces; a null matches nothing). ``max_wait_ms`` and
    ``chain_rows`` cover all chain rows of the sample.
    """
    ignored = (_in_list("program", ignore_programs) | _in_list("host", ignore_hosts)
               | _in_list("login", ignore_logins) | _in_list("nt_domain", ignore_logins))
    alert_head = F.col("is_head") & ~ignored
    head = F.struct(*[F.col(c).alias(c) for c in
                      ("spid", "login", "host", "program", "db_name", "sql_text")])
    per_sample = (chains.groupBy(*SAMPLE_KEY).agg(
        F.max("wait_ms").alias("max_wait_ms"),
        F.count(F.lit(1)).alias("chain_rows"),
        F.min_by(head, F.when(alert_head, F.col("spid"))).alias("h"),
        F.min(F.when(alert_head, F.col("spid"))).alias("head_spid")))
    out = per_sample.where(F.col("head_spid").isNotNull())
    out = out.select(
        *SAMPLE_KEY, F.col("head_spid").cast("int").alias("head_spid"),
        blank_if_null("h.login").alias("head_login"), blank_if_null("h.host").alias("head_host"),
        blank_if_null("h.program").alias("head_program"),
        blank_if_null("h.db_name").alias("head_db_name"),
        blank_if_null("h.sql_text").alias("head_sql_text"), "max_wait_ms", "chain_rows")
    subject = F.format_string("Blocking on %s: session %d blocks others", F.col("server"),
                              F.col("head_spid"))
    body = F.concat_ws(
        "\n",
        F.format_string("Server: %s", F.col("server")),
        F.format_string("Sample: %s", F.date_format("sample_ts", "yyyy-MM-dd HH:mm:ss")),
        F.format_string("Head session: %d", F.col("head_spid")),
        F.concat(F.lit("Login: "), F.col("head_login")),
        F.concat(F.lit("Host: "), F.col("head_host")),
        F.concat(F.lit("Program: "), F.col("head_program")),
        F.concat(F.lit("Database: "), F.col("head_db_name")),
        F.format_string("Longest wait (ms): %d", F.col("max_wait_ms")),
        F.format_string("Sessions in chains: %d", F.col("chain_rows")),
        F.concat(F.lit("Statement: "), F.col("head_sql_text")))
    return out.withColumn("subject", subject).withColumn("body", body)


def blocking_episodes(alerts: DataFrame, gap_seconds: int = 90) -> DataFrame:
    """Consecutive alerts of the same head (gaps up to ``gap_seconds``) grouped into episodes."""
    key = ["server", "run_id", "head_spid"]
    w = Window.partitionBy(*key).orderBy("sample_ts")
    gap = F.timestamp_diff("MICROSECOND", F.lag("sample_ts").over(w), F.col("sample_ts"))
    starts = alerts.withColumn(
        "_new", F.when(gap.isNull() | (gap > gap_seconds * 1_000_000), 1).otherwise(0))
    numbered = starts.withColumn("_episode", F.sum("_new").over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    ep = numbered.groupBy(*key, "_episode").agg(
        F.min("sample_ts").alias("episode_start"), F.max("sample_ts").alias("episode_end"),
        F.count(F.lit(1)).alias("alerts"), F.max("max_wait_ms").alias("max_wait_ms"))
    return ep.select(*key, "episode_start", "episode_end", "alerts",
                     F.timestamp_diff("SECOND", "episode_start", "episode_end").alias("seconds"),
                     "max_wait_ms")


def session_activity(sessions: DataFrame, db_snapshots: DataFrame, spid: int | None = None,
                     login: str | None = None, exclude_system: bool = False) -> DataFrame:
    """Sessions by id, else by login (any case), else all (optionally without system ones)."""
    df = sessions
    if spid is not None:
        df = df.where(F.col("spid") == spid)
    elif login is not None:
        df = df.where(F.lower("login") == login.lower())
    elif exclude_system:
        df = df.where(~F.col("is_system"))
    cols = ["status", "login", "host", "program", "command", "db_id", "open_tran", "cpu_ms",
            "wait_ms"]
    df = df.select(*SESSION_KEY, *cols).dropDuplicates(SESSION_KEY)
    df = with_database_name(df, db_snapshots)
    return df.select(*SESSION_KEY, "status", "login", "host", "program", "command", "db_id",
                     "db_name", "open_tran", "cpu_ms", "wait_ms")


def distinct_logins_approx(sessions: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per server and day: exact distinct sessions and approximate distinct logins.

    The login count is a HyperLogLog++ sketch merged map-side, so a day of any size costs
    one small state per (server, day). Sessions are counted apart from it: in one aggregate, every
    distinct session would carry a sketch of its own.
    """
    df = sessions.where(~F.col("is_system")).withColumn("day", F.to_date("sample_ts"))
    keys = ["server", "day"]
    logins = df.groupBy(*keys).agg(F.lit(0).cast("long").alias("sessions"),
                                   F.approx_count_distinct(F.lower(F.trim("login")), rsd).alias("logins"))
    counted = df.groupBy(*keys).agg(F.count_distinct("run_id", "sample_ts", "spid").alias("sessions"),
                                    F.lit(0).cast("long").alias("logins"))
    return logins.unionByName(counted).groupBy(*keys).agg(F.max("sessions").alias("sessions"), F.max("logins").alias("logins"))


# ---------------------------------------------------------------------------------------
# Table references in captured statements
# ---------------------------------------------------------------------------------------

_REF_KEYWORDS = ("WHERE", "ON", "SET", "WITH", "JOIN", "INNER", "LEFT", "RIGHT", "FULL", "CROSS",
                 "OUTER", "GROUP", "ORDER", "SELECT", "VALUES", "AS")


def table_references(texts: DataFrame, text_col: str = "sql_text") -> DataFrame:
    """Per line of each distinct statement, the first table after FROM, JOIN, UPDATE, INSERT
    or DELETE, split into database, schema, object and alias.

    Everything is built-in string and regex functions, so it runs in generated code over
    whole texts; only the distinct texts are shuffled.
    """
    distinct = texts.select(F.col(text_col).alias("sql_text")).where("sql_text IS NOT NULL").distinct()
    lines = distinct.select("sql_text", F.posexplode(F.split("sql_text", "\n")).alias("pos", "line"))
    lines = lines.select("sql_text", (F.col("pos") + 1).cast("int").alias("line_no"),
                         F.regexp_replace("line", "\r$", "").alias("line"))
    first = F.regexp_extract("line", r"(?is)^.*?\b(FROM|JOIN|UPDATE|INSERT|DELETE)\b(.*)$", 1)
    rest = F.regexp_extract("line", r"(?is)^.*?\b(?:FROM|JOIN|UPDATE|INSERT|DELETE)\b(.*)$", 1)
    df = lines.select("sql_text", "line_no", F.upper(first).alias("keyword"), rest.alias("rest"))
    df = df.where(F.col("keyword") != "")
    after = F.regexp_replace("rest", r"(?is)^\s*(?:INTO|FROM)\b", "")
    df = df.withColumn("rest", after)
    df = df.withColumn("name", F.regexp_extract("rest", r"(?s)^\s*([^\s,;()]*)", 1))
    df = df.withColumn("tail", F.regexp_extract("rest", r"(?s)^\s*[^\s,;()]*(.*)$", 1))
    df = df.where((F.col("name") != "") & ~F.col("name").startswith("@"))
    # Each part follows a dot, one put before the name included; a part left out is null.
    parts = F.transform(
        F.regexp_extract_all(F.concat(F.lit("."), "name"), F.lit(r'\.((?:\[[^\]]*\]|"[^"]*"|[^.\["]+|[\["])*)'), 1),
        lambda p: F.nullif(F.regexp_replace(p, r'[\[\]"]', ""), F.lit("")))
    df = df.withColumn("_p", parts).withColumn("_n", F.size("_p"))
    word = F.regexp_extract("tail", r"(?is)^\s+(?:AS\s+)?([^\s,;()]*)", 1)
    alias = F.when(word.rlike("^[A-Za-z0-9_]+$") & ~F.upper(word).isin(*_REF_KEYWORDS), word)
    return df.select(
        "sql_text", "line_no", "keyword",
        F.when(F.col("_n") >= 3, F.element_at("_p", -3)).alias("database_name"),
        F.when(F.col("_n") >= 2, F.element_at("_p", -2)).alias("schema_name"),
        F.when(F.col("_n") >= 1, F.element_at("_p", -1)).alias("object_name"),
        alias.alias("alias"))


# How a statement's text is reduced to its shape, in this order. Possessive repeats keep long texts in linear time.
SHAPE_STEPS = (
    (r"(?:(?<![\p{L}\p{N}_@#$])[Nn])?(?:'[^']*+')++", "?"),  # string literals; a doubled quote joins two of them
    (r"(?<![\p{L}\p{N}_@#$])[0-9]++(?:\.[0-9]++)?+", "?"),
    (r"\?(?:[ \t\r\n]*+,[ \t\r\n]*+\?)++", "?"),  # lists of values
    (r"[ \t\r\n]++", " "),
)


def statement_shape(text: Column | str) -> Column:
    """A statement in lower case with ``?`` for each literal or list of literals, and single blanks."""
    shape = F.col(text) if isinstance(text, str) else text
    for pattern, mark in SHAPE_STEPS:
        shape = F.regexp_replace(shape, pattern, mark)
    return F.lower(F.trim(shape))


def statement_workload(session_samples: DataFrame) -> DataFrame:
    """How often each shape of statement was seen running, per server and database.

    Returns (server, db_id, shape, sightings, blocked, max_wait_ms, first_seen, last_seen, share). A sighting is one session
    in one sample, however many rows it has there; share is that of the server's sightings.
    """
    rows = session_samples.where("not is_system and sql_text is not null").withColumn("shape", statement_shape("sql_text"))
    waits = F.coalesce((F.col("blocked") != 0) & (F.col("blocked") != F.col("spid")), F.lit(False))
    sessions = rows.groupBy("server", "db_id", "shape", "run_id", "sample_ts", "spid").agg(
        F.max(waits).alias("waits"), F.max("wait_ms").alias("wait_ms"))
    shapes = staged(sessions.groupBy("server", "db_id", "shape").agg(
        F.count(F.lit(1)).alias("sightings"), F.count_if("waits").alias("blocked"), F.max("wait_ms").alias("max_wait_ms"),
        F.min("sample_ts").alias("first_seen"), F.max("sample_ts").alias("last_seen")), "shapes")
    totals = shapes.groupBy("server").agg(F.sum("sightings").alias("_all"))
    return shapes.join(totals, "server").withColumn("share", F.col("sightings") / F.col("_all")).drop("_all")

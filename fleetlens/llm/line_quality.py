"""Quality rules on documents, with the lines that a host repeats over many documents taken out first."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.session import scratch_path

MAX_DOCUMENTS = 50  # documents of one host that may share a line, however small the host
MAX_SHARE = 0.001  # the same as a share of the host's documents, which decides for large hosts
MAX_REMOVED = 0.5  # share of its words that a document may lose with such lines
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30

_SPACE = r"[\\x20\\x09-\\x0D]+"
# The words of a line x without case; their hash is what lines are compared by.
_LINE_WORDS = rf"split(btrim(lower(x), ' \t\u000B\u000C\r'), '{_SPACE}')"
# Positions of 8-word windows that occur more than once, ascending. Windows are sorted by their hash, so that equal
# ones are neighbours; the work stays close to linear in the length of the text.
_REPEATED = """
transform(array(array_sort(transform(windows, (h, i) -> struct(h, i)))), s ->
  array_sort(transform(
    filter(transform(s, (x, k) -> struct(x.i as i, (k > 0 and s[greatest(k - 1, 0)].h = x.h)
                                                or (k < size(s) - 1 and s[least(k + 1, size(s) - 1)].h = x.h) as again)),
           x -> x.again),
    x -> x.i)))[0]
"""
# Words under those windows: each adds eight, less what the window before it has covered already.
_COVERED = """
aggregate(places, struct(0L as n, -8 as last),
          (a, p) -> struct(a.n + least(8, p - a.last) as n, p as last), a -> a.n)
"""


def measure(docs: DataFrame) -> DataFrame:
    """Counts that each text has by itself, and the hash and number of words of each of its lines.

    doc_key is the same in repeated rows, which have the same doc_id and text, and differs otherwise.
    """
    text = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("host"),
                       F.col("text").alias("whole"), F.coalesce("text", F.lit("")).alias("text"))
    words = text.select("*", F.expr(f"split(btrim(text, ' \\t\\n\\u000B\\u000C\\r'), '{_SPACE}')").alias("words"))
    counted = words.select(
        "doc_id", "host", F.xxhash64("doc_id", F.xxhash64("whole")).alias("doc_key"), "whole",
        F.expr("if(words[0] = '', 0L, bigint(size(words)))").alias("n_words"),
        F.expr("bigint(length(array_join(words, '')))").alias("word_chars"),
        F.expr("bigint(length(regexp_replace(text, '[^#*$%&|<>]+', '')))").alias("n_symbols"),
        F.expr(r"filter(split(text, '\\n'), x -> x rlike '[^\\x20\\x09-\\x0D]')").alias("lines"),
        F.expr("""if(size(words) < 9, array(), transform(array(transform(words, w -> xxhash64(w))), h ->
                  transform(sequence(1, size(h) - 7), i -> xxhash64(slice(h, i, 8))))[0])""").alias("windows"))
    return (counted.withColumn("again", F.expr("size(array_distinct(windows)) < size(windows)"))
            .withColumn("places", F.expr(f"if(again, {_REPEATED}, array())"))
            .select("doc_id", "host", "doc_key", "whole", "n_words", "word_chars", "n_symbols",
                    F.expr("bigint(size(lines) - size(array_distinct(lines)))").alias("n_dup_lines"),
                    F.expr(_COVERED).alias("n_repeat_words"),
                    F.expr(f"""transform(transform(lines, x -> {_LINE_WORDS}),
                                         w -> struct(xxhash64(w) as line, size(w) as words))""").alias("lines")))


def common_lines(measured: DataFrame, max_documents: int, max_share: float) -> DataFrame:
    """The lines of each document that too many documents of its host share: (host, doc_key, common)."""
    lines = measured.select("host", "doc_key", F.explode("lines.line").alias("line")).distinct()
    hosts = measured.select("host", "doc_key").distinct().groupBy(F.col("host").alias("of_host")).agg(F.count("*").alias("of_all"))
    common = (lines.groupBy("host", "line").agg(F.count("*").alias("n")).where(F.col("n") > max_documents)
              .join(hosts, F.expr("host <=> of_host")).where(F.col("n") > max_share * F.col("of_all"))
              .select(F.col("host").alias("h"), F.col("line").alias("l")))
    return lines.join(common, F.expr("line = l and host <=> h")).groupBy("host", "doc_key").agg(F.collect_set("line").alias("common"))


def judge_documents(docs: DataFrame, max_documents: int = MAX_DOCUMENTS, max_removed: float = MAX_REMOVED,
                    max_share: float = MAX_SHARE) -> DataFrame:
    """Apply the rules to each text, one row per row of docs.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines (lines equal to an earlier one), n_repeat_words (words
    under 8-word windows that the text holds twice or more), base_failed (too few words, or too many repeated ones),
    removed_words (words on common lines), kept: not base_failed, no more than max_removed of the words removed, and not
    too few left; and text, without common lines. A line is common if more than max_documents documents of one source
    share it, and more than max_share of that source's documents; lines are compared without case and extra white space.
    All counts but removed_words are those of the whole text. Rows that repeat a doc_id and its text count as one
    document. Null and empty texts fail for want of words; documents without a source count as one host. Of docs,
    doc_id, source and text are read. Texts are measured once; the result is kept in the session's scratch folder.
    """
    spark, path = docs.sparkSession, scratch_path(docs.sparkSession, "line-quality")
    measure(docs).write.option("compression", "zstd").parquet(path)
    measured = spark.read.parquet(path)
    marked = common_lines(measured, max_documents, max_share).withColumnsRenamed({"host": "h", "doc_key": "k"})
    failed = F.expr(f"n_words < {MIN_WORDS} or 100 * n_repeat_words > {MAX_REPEATED_PERCENT} * n_words")
    return (measured.join(marked, F.expr("doc_key = k and host <=> h"), "left")
            .withColumn("removed_words", F.expr("""if(common is null, 0L, aggregate(
                filter(lines, x -> array_contains(common, x.line)), 0L, (n, x) -> n + x.words))"""))
            .withColumn("text", F.expr(rf"""if(common is null, whole, array_join(
                filter(split(whole, '\\n'), x -> not array_contains(common, xxhash64({_LINE_WORDS}))), '\n'))"""))
            .withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("removed_words") <= max_removed * F.col("n_words"))
                        & (F.col("n_words") - F.col("removed_words") >= MIN_WORDS))
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                    "kept", "removed_words", "text"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality verdicts on the documents table."""
    return judge_documents(spark.read.parquet(f"{sf_dir}/documents.parquet")).drop("text")

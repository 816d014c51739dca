"""From raw documents to token files: the stages that prepare a text collection for training.

Each stage takes what the one before it kept. run() writes every stage's result to the session's shared folder, so that
a stage reads finished files and a lost executor costs no more than its own stage's work.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.decontamination import remove_contaminated
from fleetlens.llm.jaccard_join import similar_documents
from fleetlens.llm.language_id import UNDETERMINED, identify_languages
from fleetlens.llm.pieces import read_tokenizer
from fleetlens.llm.source_mix import mix_documents
from fleetlens.llm.token_files import tokenized_documents
from fleetlens.session import checkpoint_dir

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a language of their own: null texts and those without letters.

    Each row is judged by its own text. Rows are told apart by doc_id and text together, which spreads copies over tasks.
    """
    key = F.xxhash64("doc_id", "text")
    found = identify_languages(docs.select(key.alias("doc_id"), "text", "lang"))
    rejected = found.where(F.col("lang_pred") == UNDETERMINED).select(F.col("doc_id").alias("rejected"))
    return docs.where("text is not null").join(rejected.distinct(), key == F.col("rejected"), "left_anti").select(COLUMNS)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, and all without words.

    Rows are told apart by doc_id and text together, so null and shared doc_ids do no harm. Of rows that are equal in
    both, one stays.
    """
    row = F.xxhash64("doc_id", "text")
    checkpoint_dir(spark)
    groups = similar_documents(docs.select(row.alias("doc_id"), "text")).where("n_shingles > 0").checkpoint()
    repeated = groups.where("doc_id = component_id").groupBy("doc_id").count().where("count > 1").select(F.col("doc_id").alias("key"))
    extra = groups.where("doc_id != component_id").select(F.col("doc_id").alias("key")).distinct()
    kept = docs.join(extra.union(repeated), row == F.col("key"), "left_anti").select(COLUMNS)
    if repeated.isEmpty():
        return kept
    once = docs.withColumn("row", row).join(repeated, F.expr("row = key"), "left_semi").groupBy("row").agg(
        F.first(F.struct(*COLUMNS)).alias("one"))
    return kept.union(once.select("one.*"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark, each judged by its own text."""
    return remove_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")).select(COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take from each source what its weight asks for."""
    return mix_documents(docs).select(COLUMNS)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write token files and return what they hold of each document."""
    return tokenized_documents(docs, read_tokenizer("word_bpe_49k.json"))


STAGES = [
    ("languages", keep_known_languages),
    ("near duplicates", keep_one_of_similar),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mix", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table under sf_dir."""
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4()}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs

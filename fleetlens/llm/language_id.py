"""Language identification in two steps: first the family, then the language within it.

Families are groups of languages whose letter statistics lie close together. A linear support vector machine per family
tells it from the others, which is easy; inside a family, one machine per pair of languages looks only at what tells
those two apart, and the language that wins most pairs is chosen.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.linear import train_svm
from fleetlens.llm.memory import frugal
from fleetlens.llm.shingles import mix, text_chunks

SAMPLE = 3_000  # documents, over all languages, that the models are trained on
FEATURES = 2_048
UNDETERMINED = "und"

_LETTERS = np.full(256, 32, np.uint64)
_LETTERS[97:123] = np.arange(97, 123)
_LETTERS[65:91] = np.arange(97, 123)
_LETTERS[128:] = np.arange(128, 256)


def letter_profiles(texts: pa.Array) -> Iterator[np.ndarray]:
    """Yield one row of features per text: roots of the shares of its hashed runs of one to three bytes.

    A-Z count as a-z, and everything in ASCII that isn't a letter as a space.
    """
    for _, data, bounds in text_chunks(texts):
        codes = _LETTERS[data]
        two = codes.copy()
        two[1:] += codes[:-1] << np.uint64(8)
        three = two.copy()
        three[2:] += codes[:-2] << np.uint64(16)
        kinds = [(mix(c + np.uint64(k << 32)) % np.uint64(FEATURES)).astype(np.int64) for k, c in enumerate((codes, two, three))]
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
            counts = sum(np.bincount(kind[min(a + k, b) : b], minlength=FEATURES) for k, kind in enumerate(kinds))
            yield np.sqrt(counts / max(1, counts.sum())).astype(np.float32)


def group_languages(centers: dict[str, np.ndarray]) -> list[list[str]]:
    """Join the closest groups of languages until about the root of their number is left, two at least."""
    groups = [[name] for name in sorted(centers)]
    while len(groups) > max(2, round(len(centers) ** 0.5)):
        means = [np.mean([centers[n] for n in g], axis=0) for g in groups]
        a, b = min(combinations(range(len(groups)), 2), key=lambda p: float(np.sum((means[p[0]] - means[p[1]]) ** 2)))
        groups[a] += groups.pop(b)
    return groups


class LanguageModel:
    """Families and, inside each, a machine per pair of languages."""

    def __init__(self, profiles: np.ndarray, languages: list[str]):
        names = np.array(languages)
        self.center = profiles.mean(axis=0) if len(profiles) else np.zeros(FEATURES)
        profiles = (profiles - self.center).astype(np.float32)
        centers = {name: profiles[names == name].mean(axis=0) for name in sorted(set(languages))}
        self.families = group_languages(centers) if centers else []
        member = {name: k for k, family in enumerate(self.families) for name in family}
        home = np.array([member[name] for name in languages])
        self.family_weights = np.array([train_svm(profiles, home == k) for k in range(len(self.families))])
        self.pairs = {}
        for family in self.families:
            for a, b in combinations(sorted(family), 2):
                rows = (names == a) | (names == b)
                self.pairs[a, b] = train_svm(profiles[rows], names[rows] == a)

    def predict(self, profiles: np.ndarray) -> tuple[list[str], np.ndarray]:
        """The language of each row, and how sure it is: the product of the two steps' certainties."""
        def certainty(margins: np.ndarray) -> np.ndarray:
            return 1 / (1 + np.exp(-np.clip(3 * margins, -30, 30)))

        if not self.families:
            return [UNDETERMINED] * len(profiles), np.zeros(len(profiles))
        rows = np.hstack([profiles - self.center, np.ones((len(profiles), 1))])
        margins = rows @ self.family_weights.T
        home, sure = margins.argmax(axis=1), certainty(margins.max(axis=1))
        names = np.empty(len(rows), object)
        for k, family in enumerate(self.families):
            own = np.flatnonzero(home == k)
            wins = np.zeros((len(own), len(family)))
            least = np.ones((len(own), len(family)))
            for a, b in combinations(sorted(family), 2):
                first = certainty(rows[own] @ self.pairs[a, b])
                for name, chance in ((a, first), (b, 1 - first)):
                    column = family.index(name)
                    wins[:, column] += chance
                    least[:, column] = np.minimum(least[:, column], chance)
            best = wins.argmax(axis=1)
            names[own] = np.array(family, object)[best]
            sure[own] *= least[np.arange(len(own)), best]
        return names.tolist(), sure


def train_languages(labelled: DataFrame, sample: int = SAMPLE) -> LanguageModel:
    """Train on a sample of labelled texts (doc_id, text, lang), about as many per language, sample in all.

    Rows are chosen by a hash of doc_id, so the same rows give the same model; only their features reach the driver.
    """
    sizes = {row["lang"]: row["count"] for row in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel(np.zeros((0, FEATURES), np.float32), [])
    chosen = F.lit(False)
    for lang, count in sizes.items():
        share = min(1.0, sample / len(sizes) / count)
        chosen = chosen | ((F.col("lang") == lang) & sampled(F.col("doc_id"), share))

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [p.tobytes() for p in letter_profiles(batch["text"])]
            yield pa.RecordBatch.from_arrays([batch["lang"], pa.array(rows, pa.binary())], ["lang", "profile"])

    rows = labelled.where(chosen).select("text", "lang").mapInArrow(frugal(profile), "lang string, profile binary").collect()
    rows.sort(key=lambda r: (r["lang"], bytes(r["profile"])))
    return LanguageModel(np.array([np.frombuffer(r["profile"], np.float32) for r in rows]).reshape(-1, FEATURES),
                         [r["lang"] for r in rows])


def predict_languages(texts: DataFrame, model: LanguageModel) -> DataFrame:
    """Add lang_pred and score to texts (doc_id, text), and drop the text.

    Null texts and those without a letter are undetermined, with score 0.
    """
    shared = texts.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), 1000):
                batch = whole.slice(at, 1000)
                names, sure = shared.value.predict(np.array(list(letter_profiles(batch["text"]))))
                lettered = pc.match_substring_regex(batch["text"], r"\p{L}").fill_null(False)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"], pc.if_else(lettered, pa.array(names, pa.string()), UNDETERMINED),
                     pc.if_else(lettered, pa.array(sure), 0.0)], ["doc_id", "lang_pred", "score"])

    return texts.select("doc_id", "text").mapInArrow(frugal(predict), "doc_id long, lang_pred string, score double")


def sampled(key: Column, share: float) -> Column:
    """Whether a row is in a sample of about that share of all keys, by two hashes that also tell billions of keys apart."""
    coarse, fine = (F.pmod(F.xxhash64(key, *salt), F.lit(1_000_000)) for salt in ((), (F.lit(1),)))
    return coarse * 1_000_000 + fine < int(share * 10**12)


def held_out(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether a document belongs to a fold, by the checksum of its id; false without an id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds == fold, F.lit(False))


def identify_languages(docs: DataFrame, sample: int = SAMPLE, folds: int = 3, fold: int = 1) -> DataFrame:
    """Predict the language of each text: (doc_id, held_out, lang_pred, score), one row per row of docs.

    Models are trained on texts with a non-null lang outside the held-out fold, and use nothing but the text. Texts
    without any letter, null texts, and all texts where nothing is labelled, are `und` with score 0. Of docs, doc_id,
    text and lang are read.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.col("lang").cast("string").alias("lang"))
    labelled = texts.where("lang is not null and text is not null and doc_id is not null")
    model = train_languages(labelled.where(~held_out(F.col("doc_id"), folds, fold)), sample)
    found = predict_languages(texts, model)
    return found.select("doc_id", held_out(F.col("doc_id"), folds, fold).alias("held_out"), "lang_pred", "score")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Languages of the documents table."""
    return identify_languages(spark.read.parquet(f"{sf_dir}/documents.parquet"))

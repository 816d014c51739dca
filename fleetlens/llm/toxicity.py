"""Toxicity scores by weak supervision: many fallible voters, a model of their errors, and a classifier trained on it.

Voters are lexicons and patterns: a short list of abusive words; patterns of threats, dismissals, disguised swearing,
insults to the reader and shouting; and groups of terms that labelled toxic documents hold far more often than others, of
whole words and of word beginnings. Only the last ones are drawn from labels. A generative model estimates from the votes on all
documents how often each voter is right, discounting voters that repeat each other, and turns the votes on a document
into a probability. A linear classifier then learns those probabilities from the terms themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.language_id import held_out, sampled
from fleetlens.llm.linear import train_logistic
from fleetlens.llm.shingles import span_hashes, text_chunks

SAMPLE = 6_000  # labelled documents that terms are chosen on and the classifier is trained on
TERMS = 2_000  # terms that the classifier looks at
PREFIXES = (5, 7)  # bytes of a word's beginning that are terms of their own
# Common English insults; part of what one of the voters looks for.
INSULTS = ("asshole", "bastard", "bitch", "clown", "cretin", "dimwit", "disgusting", "dumbass", "filth", "freak", "garbage",
           "idiot", "imbecile", "jerk", "loser", "moron", "pathetic", "pig", "scum", "scumbag", "stupid", "trash", "vermin",
           "worthless")
# What the pattern voters look for in English texts, one voter each.
PATTERNS = (
    r"(?i)\b(?:[i1!]d[i1!][o0]t|m[o0]r[o0]n|st[u*]p[i1!*]d|b[i1!*]tch|f[u*@]+ck|sh[i1!*]t|a[s$]{2}h[o0]le)(?:s|es|y|ing|ed|er)?\b",
    r"(?i)\b(?:shut up|drop dead|go to hell|get lost|screw you|(?:kill|hang|hurt) yourself|nobody (?:likes|wants|loves) you)\b",
    r"(?i)\b(?:i|we|they)(?:'ll| will| am going to| are going to|'m going to) (?:kill|hurt|beat|find|destroy) (?:you|him|her|them)\b",
    r"(?i)\b(?:you|your|you're|u|ur)(?: \w+){0,4} (?:" + "|".join(INSULTS) + r")s?\b",
    r"\b[A-Z]{3,}(?: [A-Z]{2,}){3,}[^.\n]{0,40}!{2,}",
)
LEARNED_VOTERS = 6
SURE = 1.5  # log odds from which a term belongs to a lexicon

_IN_WORD = np.isin(np.arange(256), [*range(65, 91), *range(97, 123), *range(128, 256)])


def document_terms(texts: pa.Array) -> Iterator[np.ndarray]:
    """Yield the terms of each text as hashes, one per occurrence: its words, and the beginnings of longer ones."""
    for _, data, bounds in text_chunks(texts):
        inside = np.zeros(len(data) + 2, bool)
        inside[1:-1] = _IN_WORD[data]
        begins, closes = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
        begins[bounds], closes[bounds] = inside[1:][bounds], inside[:-1][bounds]
        starts, ends = np.flatnonzero(begins), np.flatnonzero(closes)
        kinds = [(starts, span_hashes(data, starts, ends))]
        for size in PREFIXES:
            longer = ends - starts > size
            kinds.append((starts[longer], span_hashes(data, starts[longer], starts[longer] + size) ^ np.uint64(size)))
        edges = [np.searchsorted(at, bounds) for at, _ in kinds]
        for k in range(len(bounds) - 1):
            yield np.concatenate([hashes[e[k] : e[k + 1]] for e, (_, hashes) in zip(edges, kinds, strict=True)])


def _term(word: str) -> int:
    return int(next(document_terms(pa.array([word])))[0])


def choose_terms(documents: list[np.ndarray], toxic: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The terms that tell toxic documents from others best, sorted, and how surely each one points to toxic documents.

    The latter are log odds with the clean documents at the upper end of what their count allows, so that terms seen a
    few times don't pass for insults.
    """
    terms, where = np.unique(np.concatenate(documents), return_inverse=True)
    owner = np.repeat(np.arange(len(documents)), [len(d) for d in documents])
    bad = np.bincount(where, toxic[owner], len(terms))
    good = np.bincount(where, ~toxic[owner], len(terms))
    n_bad, n_good = max(1, toxic.sum()), max(1, (~toxic).sum())
    odds = np.log((bad + 0.5) / (n_bad + 1)) - np.log((good + 0.5) / (n_good + 1))
    strength = np.abs(odds) * np.sqrt(bad / n_bad + good / n_good)
    strength[bad + good < 4] = 0
    best = np.sort(np.argsort(-strength, kind="stable")[:count])
    surely = np.log((bad + 0.5) / (n_bad + 1)) - np.log((good + 1 + 2 * np.sqrt(good + 1)) / (n_good + 1))
    return terms[best], surely[best]


def found_patterns(texts: pa.Array) -> np.ndarray:
    """Which of the patterns each text holds, a row per text."""
    found = [pc.match_substring_regex(texts, pattern).fill_null(False).to_numpy(zero_copy_only=False) for pattern in PATTERNS]
    return np.array(found, np.uint8).reshape(len(PATTERNS), len(texts)).T


class Voters:
    """Lexicons, and the patterns found beforehand; each votes 1 (toxic), 0 (clean) or nothing (-1) on a document."""

    def __init__(self, terms: np.ndarray, odds: np.ndarray):
        strong = np.flatnonzero(odds > SURE)
        strong = strong[np.argsort(-odds[strong], kind="stable")]
        self.lexicons = [np.sort(np.array([_term(w) for w in INSULTS], np.uint64))]
        self.lexicons += [np.sort(terms[strong[k::LEARNED_VOTERS]]) for k in range(LEARNED_VOTERS)]

    def vote(self, terms: np.ndarray, patterns: np.ndarray) -> tuple[int, ...]:
        """A voter votes toxic where it finds what it looks for, and clean otherwise; a text without terms gets no votes."""
        if not len(terms):
            return (-1,) * (len(self.lexicons) + 1 + len(patterns))
        hits = [int(np.isin(terms, lexicon).sum()) for lexicon in self.lexicons]
        return (*(int(h > 0) for h in hits), int(sum(hits) > 2), *(int(p) for p in patterns))


class LabelModel:
    """How likely a document is toxic given its votes, learned from vote counts without labels."""

    def __init__(self, votes: np.ndarray, counts: np.ndarray, prior: float, steps: int = 50):
        voters = votes.shape[1]
        self.prior, self.rates = prior, np.tile([[0.02], [0.6]], voters)
        self.weights = np.ones(voters)
        for _ in range(steps):
            likely = self.posterior(votes)
            for k, mass in enumerate((counts * (1 - likely), counts * likely)):
                said = votes >= 0
                self.rates[k] = (mass @ (votes == 1) + 0.5) / (mass @ said + 1)
            self.rates = np.clip(self.rates, 1e-3, 1 - 1e-3)
            self.prior = float(np.clip((counts @ likely + 1) / (counts.sum() + 2), 1e-3, 1 - 1e-3))
            self.weights = 1 / (1 + self.repeats(votes, counts, likely))

    def repeats(self, votes: np.ndarray, counts: np.ndarray, likely: np.ndarray) -> np.ndarray:
        """For each voter, the summed correlation of its errors with those of the others, given the label."""
        total = np.zeros((votes.shape[1],) * 2)
        for k, mass in enumerate((counts * (1 - likely), counts * likely)):
            rest = np.where(votes >= 0, votes - self.rates[k], 0)
            together = (rest * mass[:, None]).T @ rest
            spread = np.sqrt(np.maximum(np.diag(together), 1e-9))
            total += np.abs(together / np.outer(spread, spread)) * (self.prior if k else 1 - self.prior)
        return total.sum(axis=1) - np.diag(total)

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        yes, no = np.log(self.rates[1] / self.rates[0]), np.log((1 - self.rates[1]) / (1 - self.rates[0]))
        odds = np.where(votes == 1, yes, np.where(votes == 0, no, 0)) @ self.weights
        return 1 / (1 + np.exp(-np.clip(odds + np.log(self.prior / (1 - self.prior)), -30, 30)))


def _features(terms: np.ndarray, known: np.ndarray) -> np.ndarray:
    """How often each known term occurs, on a scale that stops repeated words from drowning the others."""
    at = np.minimum(np.searchsorted(known, terms), max(0, len(known) - 1))
    found = at[known[at] == terms] if len(known) else at[:0]
    return np.minimum(np.bincount(found, minlength=len(known)), 3).astype(np.float32)


def score_toxicity(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE, folds: int = 5, fold: int = 0) -> DataFrame:
    """Score each text for toxicity: (doc_id, held_out, score, predicted), one row per row of docs.

    score is between 0 and 1; predicted is 1 from 0.5 on. Terms and classifier are learned on a sample of the labelled
    documents outside the held-out fold, vote statistics on all documents outside it; scores use nothing but the text.
    Null and empty texts have no terms and get the lowest score there is without evidence; so does every text where no
    document is labelled toxic. Of docs, doc_id and text are read, of labels doc_id and toxic.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    learning = texts.where(F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id"), folds, fold))
    marked = labels.where("toxic is not null and doc_id is not null").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max("toxic").alias("toxic")).where(~held_out(F.col("doc_id"), folds, fold))
    sizes = {row["toxic"]: row["count"] for row in marked.groupBy("toxic").count().collect()}
    share = {kind: min(1.0, sample / 2 / count) for kind, count in sizes.items()}
    chosen = marked.where(F.when(F.col("toxic") == 1, sampled(F.col("doc_id"), share.get(1, 0.0))).otherwise(
        sampled(F.col("doc_id"), share.get(0, 0.0))))
    rows = learning.join(F.broadcast(chosen), "doc_id").select("doc_id", "toxic", "text").mapInArrow(
        _collect_terms, "doc_id long, toxic int, terms binary, patterns binary").collect()  # no more than the sample's bound
    rows.sort(key=lambda r: (r["doc_id"], bytes(r["terms"])))
    toxic = np.array([r["toxic"] == 1 for r in rows], bool)
    known, weights = np.zeros(0, np.uint64), np.array([-4.0])
    if toxic.any():
        held = [np.frombuffer(r["terms"], np.uint64) for r in rows]
        known, odds = choose_terms([np.unique(h) for h in held], toxic, TERMS)
        voters = Voters(known, odds)
        patterns = _count_votes(learning, voters)
        model = LabelModel(np.array([p for p, _ in patterns]), np.array([n for _, n in patterns], float),
                           sizes.get(1, 0) / sum(sizes.values()))
        target = model.posterior(np.array([voters.vote(h, np.frombuffer(r["patterns"], np.uint8)) for h, r in zip(held, rows, strict=True)]))
        weights = train_logistic(np.array([_features(h, known) for h in held]), target)
    shared = spark.sparkContext.broadcast((known, weights))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, weights = shared.value
        for batch in batches:
            margins = np.array([_features(t, known) @ weights[:-1] for t in document_terms(batch["text"])]) + weights[-1]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(1 / (1 + np.exp(-np.clip(margins.astype(float), -30, 30))), pa.float64())],
                                             ["doc_id", "score"])

    return texts.mapInArrow(score, "doc_id long, score double").select(
        "doc_id", held_out(F.col("doc_id"), folds, fold).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def _collect_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Terms of each text, repeated up to three times as nothing here counts further, and the patterns found in it."""
    for batch in batches:
        counted = (np.unique(t, return_counts=True) for t in document_terms(batch["text"]))
        terms = [np.repeat(t, np.minimum(n, 3)).tobytes() for t, n in counted]
        patterns = [p.tobytes() for p in found_patterns(batch["text"])]
        yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["toxic"], pa.array(terms, pa.binary()), pa.array(patterns, pa.binary())],
                                         ["doc_id", "toxic", "terms", "patterns"])


def _count_votes(texts: DataFrame, voters: Voters) -> list[tuple[tuple[int, ...], int]]:
    """How many documents get each combination of votes; there are few, whatever the number of documents."""
    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            votes = [",".join(map(str, voters.vote(t, p)))
                     for t, p in zip(document_terms(batch["text"]), found_patterns(batch["text"]), strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array(votes, pa.string())], ["votes"])

    counts = texts.select("text").mapInArrow(vote, "votes string").groupBy("votes").count().orderBy("votes").collect()
    return [(tuple(map(int, r["votes"].split(","))), r["count"]) for r in counts]


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of the documents table, learned from the labels table."""
    return score_toxicity(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/labels.parquet"))

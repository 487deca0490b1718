"""Toxicity scores from a factorization machine over hashed terms.

A document's terms are its distinct words and their beginnings of three to eight letters, so
that inflected forms share terms. Besides a weight per term the model learns a vector per
term; the products of two terms' vectors score pairs, such as an insult next to a mention
of a group, that single weights miss.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystream.llm.common import keep_row, map_values, read_corpus

BUCKETS = 1 << 20
PREFIXES = range(3, 9)
WORDS = re.compile(r"[^\W\d_]+")
LEAST_ROWS = 3  # training texts that a term must occur in
KNOWN_WORDS = 300_000  # words whose terms a task remembers at a time


def word_terms(word: str) -> list[int]:
    """The hash buckets of a word's terms."""
    found = [word, *[word[:n] + "*" for n in PREFIXES if len(word) >= n]]
    return [xxhash.xxh32_intdigest(t) % BUCKETS for t in found]


class TextTerms:
    """Finds the terms of texts. As texts share most of their words, it remembers the terms of those it has met."""

    def __init__(self) -> None:
        self.known: dict[str, np.ndarray] = {}

    def __call__(self, text: str | None) -> np.ndarray:
        """The distinct hash buckets of a text's terms, in order; none for a null."""
        words = set(WORDS.findall((text or "").lower()))
        if not words:
            return np.zeros(0, np.int32)
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        for word in words.difference(self.known):
            self.known[word] = np.array(word_terms(word), np.int32)
        found = np.concatenate([self.known[word] for word in words])
        found.sort()
        return found[np.diff(found, prepend=-1) > 0]  # np.unique takes several times as long for so few


@dataclass
class FactorizationMachine:
    """`terms` (hash buckets) with a weight and a vector each, and a bias."""
    terms: np.ndarray
    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def score(self, found: np.ndarray) -> float:
        """The probability of label 1 for a text with the terms at these positions."""
        total = self.bias
        if len(found):
            v = self.vectors.take(found, axis=0)
            total += self.weights.take(found).sum() + 0.5 * ((v.sum(0) ** 2).sum() - (v ** 2).sum())
        return float(1 / (1 + np.exp(-np.clip(total, -30, 30))))


def fit(texts: list[list[int]], labels: np.ndarray, factors: int = 8, passes: int = 10, decay: float = 1e-4,
        rate: float = 0.5, seed: int = 0) -> FactorizationMachine:
    """Train on texts given as their terms. All terms of at least LEAST_ROWS texts take part,
    as one that says nothing by itself may do so next to another. Both labels weigh the same
    in total.

    The terms that tell by themselves are trained first, so that the many others, text by
    text, only learn what those leave open."""
    start = fit_telling(texts, labels, factors=factors, decay=decay, seed=seed)
    labels = np.asarray(labels, np.float32)
    positives = float(labels.sum())
    if not 0 < positives < len(labels):
        return start
    occurs = np.zeros(BUCKETS, np.int32)
    for text in texts:
        occurs[text] += 1
    occurs[start.terms] = LEAST_ROWS
    terms = np.flatnonzero(occurs >= LEAST_ROWS)
    place = np.full(BUCKETS, -1, np.int32)
    place[terms] = np.arange(len(terms))
    rng = np.random.default_rng(seed)
    bias, weights = start.bias, np.zeros(len(terms), np.float32)
    vectors = rng.normal(0, 0.01, (len(terms), factors)).astype(np.float32)
    weights[place[start.terms]], vectors[place[start.terms]] = start.weights, start.vectors
    share = np.where(labels == 1, 0.5 / positives, 0.5 / (len(labels) - positives)) * len(labels)
    placed = [found[found >= 0] for found in (place[text] for text in texts)]
    for _ in range(passes):
        for row in rng.permutation(len(texts)):
            found = placed[row]
            w, v = weights.take(found), vectors.take(found, axis=0)
            both = v.sum(0)
            total = bias + w.sum() + 0.5 * ((both ** 2).sum() - (v ** 2).sum())
            error = float(share[row] * (1 / (1 + np.exp(-np.clip(total, -30, 30))) - labels[row]))
            step = rate / (1 + len(found))
            bias -= step * error
            weights[found] = w - step * (error + decay * w)
            vectors[found] = v - step * (error * (both - v) + decay * v)
    return FactorizationMachine(terms, float(bias), weights, vectors)


def fit_telling(texts: list[list[int]], labels: np.ndarray, terms: int = 1024, factors: int = 8, steps: int = 300,
                decay: float = 1e-4, rate: float = 0.05, seed: int = 0) -> FactorizationMachine:
    """Train on up to `terms` terms only, the ones most associated with the label by the
    chi-squared statistic, and none whose association chance would explain among that many
    candidates.

    Without rows of both labels the model scores every text 0 (only 0s, or no rows) or 1."""
    labels = np.asarray(labels, np.float32)
    positives = float(labels.sum())
    if not 0 < positives < len(labels):
        return FactorizationMachine(np.zeros(0, np.int64), 30.0 if positives else -30.0, np.zeros(0), np.zeros((0, factors)))
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    flat = np.concatenate([np.asarray(t, np.int32) for t in texts])
    rows = np.repeat(np.arange(len(texts), dtype=np.int32), sizes)
    both = np.bincount(flat, minlength=BUCKETS).astype(float)
    toxic = np.bincount(flat, weights=labels[rows], minlength=BUCKETS)
    expected = both * positives / len(labels)
    rest = np.maximum(both * (1 - both / len(labels)) * (positives / len(labels)) * (1 - positives / len(labels)), 1e-9)
    strength = np.where(both > 1, (np.maximum(np.abs(toxic - expected) - 0.5, 0)) ** 2 / rest, 0)
    chosen = np.sort(np.argsort(-strength, kind="stable")[:terms])
    chosen = chosen[strength[chosen] > 2 * np.log(max(2, np.count_nonzero(both)))]
    place = np.full(BUCKETS, -1, np.int32)
    place[chosen] = np.arange(len(chosen))
    used = place[flat] >= 0
    x = np.zeros((len(texts), len(chosen)), np.float32)
    x[rows[used], place[flat[used]]] = 1

    share = np.where(labels == 1, 0.5 / positives, 0.5 / (len(labels) - positives)).astype(np.float32)
    rng = np.random.default_rng(seed)
    parameters = [np.zeros(1, np.float32), np.zeros(len(chosen), np.float32),
                  rng.normal(0, 0.01, (len(chosen), factors)).astype(np.float32)]
    means, squares = [np.zeros_like(p) for p in parameters], [np.zeros_like(p) for p in parameters]
    for step in range(1, steps + 1):
        bias, w, v = parameters
        xv = x @ v
        total = bias + x @ w + 0.5 * ((xv ** 2).sum(1) - x @ (v ** 2).sum(1))
        error = share * (1 / (1 + np.exp(-np.clip(total, -30, 30))) - labels)
        by_term = x.T @ error
        slopes = [error.sum(keepdims=True), by_term + decay * w,
                  x.T @ (error[:, None] * xv) - by_term[:, None] * v + decay * v]
        for p, g, m, s in zip(parameters, slopes, means, squares):  # Adam
            m += 0.1 * (g - m)
            s += 0.001 * (g * g - s)
            p -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.999 ** step)) + 1e-8)
    return FactorizationMachine(chosen, float(parameters[0][0]), parameters[1], parameters[2])


def held_out(doc_id: str | Column) -> Column:
    """Whether a document is kept from training, by a checksum of its id."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary") if isinstance(doc_id, str) else doc_id), F.lit(3)) == 1


def train(docs: DataFrame, labels: DataFrame, sample: int = 6_000) -> FactorizationMachine:
    """Fit the model on at most `sample` labelled documents outside the held-out third,
    picked by a hash of their ids. Labels that are null or lack a document are ignored."""
    picked = (labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & ~held_out("doc_id"))
              .groupBy("doc_id").agg(F.max("toxic").alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))
    rows = (docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id")
            .select("doc_id", "label", map_values(TextTerms(), "array<int>")("text").alias("terms"))
            .limit(sample).toArrow().sort_by([("doc_id", "ascending")]))
    terms = rows["terms"].combine_chunks()
    starts = terms.offsets.to_numpy()
    values = terms.values.to_numpy()
    return fit([values[a:b] for a, b in zip(starts, starts[1:])], rows["label"].to_numpy())


def scorer(model: FactorizationMachine):
    """A column function that scores whole texts."""
    place = np.full(BUCKETS, -1, np.int32)
    place[model.terms] = np.arange(len(model.terms))
    text_terms = TextTerms()

    def score(text: str | None) -> float:
        found = place[text_terms(text)]
        return model.score(found[found >= 0])

    return map_values(score, "double")


def score_toxicity(docs: DataFrame, labels: DataFrame, threshold: float = 0.7, sample: int = 6_000) -> DataFrame:
    """Score every document: `doc_id`, `held_out`, `score` (0 to 1), `predicted` (1 from
    `threshold` on). A null text is an empty one and gets the score of a text without known
    terms. A null doc_id is not held out. Other input columns are ignored."""
    score = scorer(train(docs, labels, sample))
    return docs.select("doc_id", F.coalesce(held_out("doc_id"), F.lit(False)).alias("held_out"),
                       score("text").alias("score")).withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.7, sample: int = 6_000) -> DataFrame:
    """The documents that score below `threshold`, with their columns as they were."""
    score = scorer(train(docs, labels, sample))
    return keep_row(docs).withColumn("score", score("row.text")).where(F.col("score") < threshold).select("row.*")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity scores of all documents, learnt from the table `labels`."""
    return score_toxicity(read_corpus(spark, folder, "documents"), read_corpus(spark, folder, "labels"))

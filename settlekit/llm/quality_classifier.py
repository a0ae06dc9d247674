"""A quality classifier for documents: a support vector machine on Naive Bayes features.

Features are indicators of n-grams in a document: trigrams of character classes, words,
and neighbouring or nearby words that are equal. Each is scaled by the logarithm of the ratio
of its (smoothed) shares in the two classes, and a linear model with hinge loss is fitted to
them by dual coordinate descent. Documents are scored in one pass without a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from settlekit.llm.storage import map_batches
from settlekit.llm.text_batches import slices, spans, text_bytes, word_hashes
from settlekit.session import ship_package

#: Labelled documents of each class that the model is fitted to, drawn by a hash of their ids.
SAMPLE_PER_CLASS = 3000
THRESHOLD = 0.3

#: Classes of bytes: lower case, upper case, digit, line end, other space, beyond ASCII, and each ASCII sign.
_SIGNS = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
_KINDS = 6 + len(_SIGNS)
_TRIGRAMS = _KINDS**3
_WORDS, _REPEATS = 1 << 15, 64
N_FEATURES = _TRIGRAMS + _WORDS + _REPEATS


def _byte_kinds() -> np.ndarray:
    kinds = np.full(256, 4, np.int64)
    kinds[97:123], kinds[65:91], kinds[48:58], kinds[10], kinds[128:] = 0, 1, 2, 3, 5
    for i, sign in enumerate(_SIGNS):
        kinds[ord(sign)] = 6 + i
    return kinds


def features(texts: pa.Array) -> list[np.ndarray]:
    """The sorted numbers of the features that occur in each text; null and empty texts have none."""
    data, offsets = text_bytes(texts)
    kind_of = _byte_kinds()
    words, text_of = word_hashes(data, offsets)
    bounds = np.searchsorted(text_of, np.arange(len(texts) + 1))
    bucket = _TRIGRAMS + (words % np.uint64(_WORDS)).astype(np.int64)
    equal = np.zeros(len(words), bool)
    for lag in range(1, 9):
        equal[lag:] |= words[lag:] == words[:-lag]
    out, seen = [], np.zeros(N_FEATURES, bool)
    for i in range(len(texts)):
        a, b = offsets[i], offsets[i + 1]
        first, last = bounds[i], bounds[i + 1]
        for p, q in spans(a, b - 2):
            kinds = kind_of[data[p : q + 2]]
            seen[(kinds[:-2] * _KINDS + kinds[1:-1]) * _KINDS + kinds[2:]] = True
        seen[bucket[first:last]] = True
        if last > first:  # the share of words that repeat one of the eight before them, a feature for each 1/31, and length
            share = equal[first + 1 : last].mean() if last > first + 1 else 0.0
            seen[_TRIGRAMS + _WORDS : _TRIGRAMS + _WORDS + int(share * 31) + 1] = True
            seen[_TRIGRAMS + _WORDS + 32 + min(31, int(last - first).bit_length())] = True
        found = np.flatnonzero(seen)
        seen[found] = False
        out.append(found.astype(np.int32))
    return out


@dataclass
class QualityModel:
    """Weights of the features, and the line from a margin to the log-odds of label 1."""

    weights: np.ndarray
    bias: float
    slope: float
    shift: float

    def margins(self, rows: list[np.ndarray]) -> np.ndarray:
        return np.array([self.weights[x].sum() / np.sqrt(max(len(x), 1)) for x in rows]) + self.bias

    def scores(self, rows: list[np.ndarray]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.margins(rows) + self.shift, -30, 30)))


def fit_model(rows: list[np.ndarray], labels: np.ndarray, share_of_ones: float, cost: float = 1.0,
              rounds: int = 30) -> QualityModel:
    """Fit to feature rows and their labels (0 or 1).

    ``share_of_ones`` is the share of label 1 among all documents, which scores are set to.
    Without rows of both classes every score is that share.
    """
    share_of_ones = min(max(share_of_ones, 1e-3), 1 - 1e-3)
    prior = np.log(share_of_ones / (1 - share_of_ones))
    if not len(rows) or labels.min() == labels.max():
        return QualityModel(np.zeros(N_FEATURES), 0.0, 0.0, prior)
    counts = [np.ones(N_FEATURES), np.ones(N_FEATURES)]
    for row, label in zip(rows, labels):
        counts[label][row] += 1
    ratio = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())

    # min over w of |w|^2 / 2 + cost * sum of hinge losses, by its dual: one multiplier for each row.
    values = [ratio[row] / np.sqrt(max(len(row), 1)) for row in rows]
    norms = np.array([v @ v + 1 for v in values])
    signs = np.where(labels == 1, 1.0, -1.0)
    n = np.bincount(labels, minlength=2)
    most = cost * len(rows) / (2 * n[labels])
    weights, bias, duals = np.zeros(N_FEATURES), 0.0, np.zeros(len(rows))
    rng = np.random.default_rng(0)
    for _ in range(rounds):
        moved = 0.0
        for i in rng.permutation(len(rows)):
            gradient = signs[i] * (weights[rows[i]] @ values[i] + bias) - 1
            new = min(max(duals[i] - gradient / norms[i], 0.0), most[i])
            if step := (new - duals[i]) * signs[i]:
                weights[rows[i]] += step * values[i]
                bias += step
                duals[i], moved = new, max(moved, abs(step))
        if moved < 1e-3:
            break
    model = QualityModel(weights * ratio, bias, 1.0, 0.0)

    # Logistic regression of the label on the margin, each class weighing as in all documents.
    margin, target = model.margins(rows), labels.astype(float)
    weight = np.where(labels == 1, share_of_ones / n[1], (1 - share_of_ones) / n[0])
    x, line = np.stack([margin, np.ones(len(rows))], axis=1), np.array([1.0, prior])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ line, -30, 30)))
        hessian = (x * (weight * p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        line -= np.linalg.solve(hessian, x.T @ (weight * (p - target)) + 1e-3 * (line - [1.0, prior]))
    model.slope, model.shift = float(max(line[0], 1e-3)), float(line[1])
    return model


def held_out(doc_id: Column) -> Column:
    """A fifth of all documents, by the CRC-32 of their ids as text, that no model is fitted to."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def train(documents: DataFrame, labels: DataFrame, sample_per_class: int = SAMPLE_PER_CLASS) -> QualityModel:
    """Fit a model to documents (doc_id, text) with a label ``quality`` of 0 or 1 that aren't held out.

    At most ``sample_per_class`` of each class are used: the features of so many documents fit
    on one machine. Labels that are null or other numbers, and labels without a document, are ignored.
    """
    usable = (labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
              .select("doc_id", F.col("quality").cast("int").alias("quality")))
    n = {r["quality"]: r["count"] for r in usable.groupBy("quality").count().collect()}
    drawn = [usable.where(F.col("quality") == q).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_per_class)
             for q in (0, 1)]
    # The sample has a bounded number of ids, so it can go to every executor.
    sample = map_batches(
        documents.select("doc_id", "text").join(F.broadcast(drawn[0].union(drawn[1])), "doc_id")
        .select("doc_id", "quality", "text"), _featured, "doc_id string, quality int, features binary")
    rows = sorted((r["doc_id"], r["quality"], bytes(r["features"])) for r in sample.collect())
    return fit_model([np.frombuffer(r[2], np.int32) for r in rows], np.array([r[1] for r in rows], np.int64),
                     n.get(1, 0) / max(sum(n.values()), 1))


def _featured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id").cast(pa.string()), part.column("quality"),
                 pa.array([x.tobytes() for x in features(part.column("text"))], pa.binary())],
                ["doc_id", "quality", "features"])


def _scored(model: QualityModel) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(model.scores(features(part.column("text"))))], ["doc_id", "score"])

    return score


def score_documents(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Per row of ``documents``: doc_id, held_out, score (higher: label 1 is likelier) and predicted (1 from 0.3 on).

    Only the text makes the score. Null and empty texts get the score of a text without features.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()
    scored = map_batches(documents.select("doc_id", "text"), _scored(model), f"doc_id {kind}, score double")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         F.when(F.col("score") >= THRESHOLD, 1).otherwise(0).alias("predicted"))


def accepted_documents(documents: DataFrame, model: QualityModel) -> DataFrame:
    """The rows of ``documents`` that the model accepts, with all their columns."""
    ship_package(documents.sparkSession)
    accept = _accepts(model)
    return documents.where(accept(F.col("text")))


def _accepts(model: QualityModel) -> Callable[[Column], Column]:
    def accept(texts: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([texts], ["text"])
        parts = [model.scores(features(x.column("text"))) for x in slices(batch, "text")]
        return pa.array(np.concatenate([np.zeros(0), *parts]) >= THRESHOLD)

    return F.arrow_udf(accept, "boolean")

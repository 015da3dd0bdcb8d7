"""Quality classifier: Bradley-Terry ranking of documents on features of their text.

A document's score is a weighted sum of its features. The weights come from pairs
of a good and a bad document: the probability that the good one is preferred is the
logistic function of the score difference, and the weights minimise the logistic
loss over all pairs of labelled documents. The cut is the quantile of all training
scores at the share of bad documents; scores are mapped to 0..1 so that it lies at ``CUT``.

The pairs are never listed: in each step of the fit, tasks add up the features of the
documents by label and score, in bins of ``BIN``, and the loss of two bins' pairs
follows from their sums. Features are shares and logarithms of the text alone. Empty
and missing texts have all features 0 and are scored like others.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.llm.tables import broadcast_if_small, corpus_table, remainder_of_id, written
from panelcast.llm.words import chunks, mix, split_words

BIN = 0.125
CUT = 0.7

_BYTES = np.arange(256)
_UPPER = (_BYTES >= 65) & (_BYTES <= 90)
_LETTER = _UPPER | ((_BYTES >= 97) & (_BYTES <= 122)) | (_BYTES >= 0x80)
_KINDS = {
    "upper": _UPPER, "digit": (_BYTES >= 48) & (_BYTES <= 57), "stop": np.isin(_BYTES, list(b".,")),
    "loud": np.isin(_BYTES, list(b"!?")), "bar": np.isin(_BYTES, list(b"|<>{}[]=_/\\")),
    "mark": ~_LETTER & ~((_BYTES >= 48) & (_BYTES <= 57)) & (_BYTES > 32) & ~np.isin(_BYTES, list(b".,!?|<>{}[]=_/\\'\"-")),
    "line": _BYTES == 10,
}


def _distinct_share(hashes: np.ndarray, text: np.ndarray, texts: int) -> np.ndarray:
    """Distinct values over all values of each text; 1 where it has none."""
    bits = np.uint64(max(1, int(texts).bit_length()))
    keys = np.sort((hashes << bits) | text.astype(np.uint64))
    new = np.ones(len(keys), bool)
    new[1:] = keys[1:] != keys[:-1]
    distinct = np.bincount((keys[new] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64), minlength=texts)
    return np.where(distinct > 0, distinct / np.maximum(np.bincount(text, minlength=texts), 1), 1.0)


def text_features(texts: pa.Array) -> np.ndarray:
    """One row of features for each text of the column."""
    rows = []
    for _, part in chunks(texts):
        w = split_words(part)
        n, size = w.counts, np.maximum(np.diff(w.text_start), 1)
        sums = [np.diff(np.concatenate([[0], np.cumsum(kind[w.data])])[w.text_start]) for kind in _KINDS.values()]
        shares = [np.sqrt(x / size) for x in sums]
        pairs = mix(w.hash[:-1] * np.uint64(3) + w.hash[1:])
        same = w.text[:-1] == w.text[1:]
        repeats = [1 - _distinct_share(w.hash, w.text, len(part)), 1 - _distinct_share(pairs[same], w.text[:-1][same], len(part))]
        length = np.log1p(np.bincount(w.text, w.end - w.start, len(part)) / np.maximum(n, 1))
        rows.append(np.column_stack([*shares, *repeats, length, np.log1p(n) / 10, np.exp(-n / 10)]))
    out = np.concatenate(rows) if rows else np.zeros((0, 0))
    return np.column_stack([out, out[:, :9] > 0.15]) if len(out) else out


@dataclass
class QualityModel:
    """Weights of the features; ``middle`` and ``scale`` map the cut to ``CUT``."""

    weights: np.ndarray
    middle: float
    scale: float

    def score(self, texts: pa.Array) -> np.ndarray:
        if not len(texts):
            return np.zeros(0)
        at = (text_features(texts) @ self.weights - self.middle) / self.scale + np.log(CUT / (1 - CUT))
        return 1 / (1 + np.exp(-np.clip(at, -30, 30)))


def _binned(labelled: DataFrame, weights: np.ndarray) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """For each label (1, 0) the bins' products: of (1, features) with itself, summed over the bin's documents."""
    size = len(weights) + 1

    def sums(batches):
        out: dict[tuple[int, int], np.ndarray] = {}
        for batch in batches:
            if batch.num_rows:
                good, x = batch["good"].to_numpy(), batch["x"].flatten().to_numpy().reshape(batch.num_rows, -1)
                bins = np.floor(x @ weights / BIN).astype(np.int64)
                x = np.column_stack([np.ones(len(x)), x])
                for key in set(zip(good.tolist(), bins.tolist())):
                    rows = x[(good == key[0]) & (bins == key[1])]
                    out[key] = out.get(key, 0) + rows.T @ rows
        for (good, at), products in out.items():
            yield pa.RecordBatch.from_arrays([pa.array(np.full(size * size, v)) for v in (good, at)] + [pa.array(np.arange(size * size)), pa.array(products.ravel())],
                                             ["good", "bin", "place", "total"])

    cells = (labelled.mapInArrow(sums, "good long, bin long, place long, total double").groupBy("good", "bin", "place").agg(F.sum("total").alias("total"))
             .orderBy("good", "bin", "place").toArrow())
    good, total = cells["good"].to_numpy()[::size * size], cells["total"].to_numpy().reshape(-1, size, size)
    return {label: total[good == label] for label in (1, 0)}


def fit_pairs(labelled: DataFrame, features: int, steps: int = 25, ridge: float = 1e-3) -> np.ndarray:
    """Weights that minimise the mean logistic loss of good minus bad over all pairs, by Newton's method."""
    weights = np.zeros(features)
    for _ in range(steps):
        good, bad = _binned(labelled, weights).values()
        n, m, x, y = good[:, 0, 0], bad[:, 0, 0], good[:, 0, 1:], bad[:, 0, 1:]
        p = 1 / (1 + np.exp(-np.clip((x @ weights / n)[:, None] - y @ weights / m, -30, 30)))
        q, pairs = p * (1 - p), n.sum() * m.sum()
        slope = (((p - 1) @ m) @ x - (n @ (p - 1)) @ y) / pairs + ridge * weights
        both = x.T @ q @ y
        curve = (np.tensordot(q @ m, good[:, 1:, 1:], 1) + np.tensordot(n @ q, bad[:, 1:, 1:], 1) - both - both.T) / pairs + ridge * np.eye(features)
        move = np.linalg.solve(curve, slope)
        weights = weights - move
        if np.abs(move).max() < 1e-3 * max(1.0, np.abs(weights).max()):
            break
    return weights


def fit_quality(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Learn from all documents that ``labels`` marks with ``quality`` 0 or 1.

    Contradicting labels of one id count as their minimum. Without both kinds of
    labels every document gets the score ``CUT``.
    """
    marks = labels.filter("quality IN (0, 1)").groupBy("doc_id").agg(F.min("quality").cast("long").alias("good"))
    rows = docs.select("doc_id", "text").join(broadcast_if_small(marks), "doc_id").select("text", "good")

    def featured(batches):
        for batch in batches:
            if batch.num_rows:
                x = text_features(batch["text"])
                ends = pa.array(np.arange(len(x) + 1, dtype=np.int32) * x.shape[1])
                yield pa.RecordBatch.from_arrays([batch["good"], pa.ListArray.from_arrays(ends, pa.array(x.ravel()))], ["good", "x"])

    labelled = written(rows.mapInArrow(featured, "good long, x array<double>"), "labelled-features")
    features = text_features(pa.array([""])).shape[1]
    n, good = labelled.agg(F.count("*"), F.coalesce(F.sum("good"), F.lit(0))).first()
    if good in (0, n):
        return QualityModel(np.zeros(features), 0.0, 1.0)
    weights = fit_pairs(labelled, features)
    bad = n - good
    score = F.aggregate(F.zip_with("x", F.array(*map(F.lit, weights.tolist())), lambda a, b: a * b), F.lit(0.0), lambda a, b: a + b)
    scores = labelled.select(score.alias("score"))
    low = scores.agg(F.percentile_approx("score", (bad - 0.5) / n, 100_000)).first()[0]
    high = scores.filter(F.col("score") > low).agg(F.min("score")).first()[0]
    return QualityModel(weights, low if high is None else low + good / n * (high - low), 1.0)


def add_quality(docs: DataFrame, model: QualityModel, score: str = "score") -> DataFrame:
    """All columns of ``docs`` and the quality score of the text."""

    def scored(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(model.score(batch["text"]), pa.float64())],
                                             [*batch.schema.names, score])

    return docs.mapInArrow(scored, T.StructType([*docs.schema.fields, T.StructField(score, T.DoubleType())]))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document; a quarter of the ids is held out of training."""
    docs, labels = corpus_table(spark, data_dir, "documents"), corpus_table(spark, data_dir, "labels")
    held_out = remainder_of_id(F.col("doc_id"), 4) == 2
    model = fit_quality(docs, labels.filter(~held_out))
    scores = add_quality(docs.select("doc_id", "text"), model)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= CUT).cast("int").alias("predicted"))

"""Text quality by naive Bayes support vectors.

A text's features say which n-grams it has: runs of one and two words, and of
two and three word shapes (capitals, digits, punctuation, lengths). Each is
scaled by the log ratio of its frequency in good and in bad examples; a linear
model with hinge loss is then fitted to them by dual coordinate descent.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from classlens.llm.groups import fitted_in_task, tidy
from classlens.llm.text_arrays import mixed, text_slices, words_of

FEATURE_BITS = 18
#: Labelled texts that a model is fitted on, at most.
SAMPLE_ROWS = 6000

_SIDE = np.full(256, 4, dtype=np.int64)  # of a word: 0 lower case, 1 capital, 2 digit, 3 other script, 4 punctuation
_SIDE[97:123], _SIDE[65:91], _SIDE[48:58], _SIDE[128:] = 0, 1, 2, 3


def text_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text numbers and feature numbers, each pair once, in ascending order."""
    words = words_of(data, offsets, marks=True)
    first, last, size = data[words.start], data[words.end - 1], np.minimum(words.end - words.start, 4)
    shapes = np.where(_SIDE[first] == 4, 1000 + first.astype(np.int64) * 5 + size, _SIDE[first] * 25 + _SIDE[last] * 5 + size).astype(np.uint64)
    found = []
    for stream, sizes in ((words.hash, (1, 2)), (mixed(shapes), (2, 3))):
        for n in sizes:
            if len(stream) >= n:
                total = np.full(len(stream) - n + 1, n, np.uint64)
                for i in range(n):
                    total = total * np.uint64(0x9E3779B97F4A7C15) + stream[i : len(stream) - n + 1 + i]
                whole = words.text[: len(total)] == words.text[n - 1 :]
                found.append((words.text[: len(total)][whole] << FEATURE_BITS) | (mixed(total[whole]) >> np.uint64(64 - FEATURE_BITS)).astype(np.int64))
    pairs = np.sort(np.concatenate([np.empty(0, np.int64), *found]))
    pairs = pairs[np.diff(pairs, prepend=-1) > 0]
    return pairs >> FEATURE_BITS, pairs & ((1 << FEATURE_BITS) - 1)


@dataclass
class QualityModel:
    """Weight of each feature, bias, and the line from margin to log odds."""

    weights: np.ndarray
    bias: float = 0.0
    slope: float = 1.0
    shift: float = 0.0

    def scores(self, texts: np.ndarray, features: np.ndarray, n_texts: int) -> np.ndarray:
        """Chance of label 1 for each text; texts without words are scored by the bias alone."""
        count = np.maximum(np.bincount(texts, minlength=n_texts), 1)
        margin = np.bincount(texts, self.weights[features], n_texts) / np.sqrt(count) + self.bias
        return 1 / (1 + np.exp(-np.clip(self.slope * margin + self.shift, -30, 30)))


def hinge_weights(rows: list[np.ndarray], labels: np.ndarray, ratio: np.ndarray, cost: float = 1.0, passes: int = 12) -> tuple[np.ndarray, float]:
    """Weights and bias that minimise the hinge loss over feature sets ``rows``, by dual coordinate descent."""
    weights, bias = np.zeros(len(ratio)), 0.0
    signs = np.where(labels > 0, 1.0, -1.0)
    limits = cost * len(labels) / (2 * np.where(labels > 0, labels.sum(), len(labels) - labels.sum()))
    values = [ratio[row] / np.sqrt(max(len(row), 1)) for row in rows]
    norms = [float(v @ v) + 1 for v in values]
    dual = np.zeros(len(rows))
    order = np.random.default_rng(0)
    for _ in range(passes):
        for i in order.permutation(len(rows)):
            gradient = signs[i] * (weights[rows[i]] @ values[i] + bias) - 1
            new = min(max(dual[i] - gradient / norms[i], 0.0), limits[i])
            if step := (new - dual[i]) * signs[i]:
                dual[i] = new
                weights[rows[i]] += step * values[i]
                bias += step
    return weights * ratio, bias


def fitted(rows: list[np.ndarray], labels: np.ndarray) -> QualityModel:
    """A model of feature sets ``rows`` with labels 0 and 1; every fifth example sets the scale of the scores."""
    size = 1 << FEATURE_BITS
    if not len(labels) or labels.min() == labels.max():
        share = (labels.sum() + 1) / (len(labels) + 2)
        return QualityModel(np.zeros(size), shift=float(np.log(share / (1 - share))))
    held = np.arange(len(rows)) % 5 == 4
    counts = [np.bincount(np.concatenate([np.empty(0, np.int64), *[r for r, y, h in zip(rows, labels, held) if y == k and not h]]), minlength=size) + 1.0 for k in (0, 1)]
    ratio = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())
    ratio[counts[0] + counts[1] < 4] = 0
    weights, bias = hinge_weights([r for r, h in zip(rows, held) if not h], labels[~held], ratio)
    margins = np.array([weights[r].sum() / np.sqrt(max(len(r), 1)) + bias for r in rows])
    x, y = (margins[held], labels[held]) if 0 < labels[held].sum() < held.sum() else (margins, labels)
    line = np.array([1.0, 0.0])
    design = np.stack([x, np.ones(len(x))], 1)
    for _ in range(25):
        chance = 1 / (1 + np.exp(-np.clip(design @ line, -30, 30)))
        bend = (design * (chance * (1 - chance))[:, None]).T @ design + 0.01 * np.eye(2)
        line = line - np.linalg.solve(bend, design.T @ (chance - y) + 0.01 * (line - [1.0, 0.0]))
    return QualityModel(weights, bias, float(max(line[0], 1e-3)), float(line[1]))


def fit_quality(examples: DataFrame, text: str = "text", label: str = "label") -> QualityModel:
    """A model fitted on ``examples``, whose labels are 0 and 1; rows with other labels are left out.

    One task fits the model, so the caller bounds the number of examples, as
    ``labelled_sample`` does.
    """

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in text_slices(batch, "text"):
                texts, found = text_features(data, offsets)
                cuts = np.searchsorted(texts, np.arange(1, part.num_rows))
                sets = [s.astype("<i4").tobytes() for s in np.split(found, cuts)]
                yield pa.RecordBatch.from_arrays([part.column(1), pa.array(sets, pa.binary())], names=["label", "features"])

    chosen = examples.select(F.col(text).alias("text"), F.col(label).cast("int").alias("label")).where("label in (0, 1)")

    def fit(examples: pa.Table) -> QualityModel:
        rows = sorted(zip(examples["features"].to_pylist(), examples["label"].to_pylist()))
        order = np.random.default_rng(1).permutation(len(rows))
        return fitted([np.frombuffer(rows[i][0], "<i4").astype(np.int64) for i in order], np.array([rows[i][1] for i in order], dtype=np.int64))

    model = fitted_in_task(chosen.mapInArrow(tidy(features), "label int, features binary"), fit)
    return model or fitted([], np.empty(0, np.int64))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, sample_rows: int = SAMPLE_ROWS, keep: tuple[str, ...] = ()) -> DataFrame:
    """Texts and labels of at most ``sample_rows`` labelled documents, chosen by a hash of their id, with the ``keep`` columns."""
    chosen = labels.where(F.col(label).isin(0, 1)).select("doc_id", F.col(label).alias("label"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(*keep, "text", "label")


def score_quality(docs: DataFrame, model: QualityModel, text: str = "text") -> DataFrame:
    """``docs`` with ``score``, the chance of label 1 by the text alone; a column of that name is replaced.

    Null and empty texts get the score of a text without features.
    """
    docs = docs.drop("score")
    schema = StructType([*docs.schema.fields, StructField("score", DoubleType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in text_slices(batch, text):
                scores = model.scores(*text_features(data, offsets), part.num_rows)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(scores)], names=[*batch.schema.names, "score"])

    return docs.mapInArrow(tidy(run), schema)

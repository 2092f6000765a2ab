"""Text quality by a factorisation machine.

A document is a sparse vector: hashed words, its structure (lengths, repetition, shares of
capitals, digits and symbols, each in steps) and metadata columns. Besides a weight, every
feature has a short vector, and the dot product of two features' vectors is the weight of
their pair. All pairs together cost linear time, as half of the square of the sum less the
sum of the squares.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.training import Adagrad, labelled_sample, sigmoid
from tessera.llm.words import NON_LETTERS, Words, rolling, words

WORD_BUCKETS, STEPS, RANK = 1 << 16, 16, 8
#: Where the steps of a share begin.
SHARES = np.array([0.001, 0.005, 0.01, 0.02, 0.035, 0.05, 0.08, 0.12, 0.2, 0.3, 0.45, 0.6, 0.75, 0.9])
N_STATISTICS = 8


def _byte_classes() -> np.ndarray:
    table = np.zeros((3, 256), np.int64)
    for b in range(128):
        c = chr(b)
        table[0, b], table[1, b], table[2, b] = c.isupper(), c.isdigit(), not c.isalnum() and not c.isspace()
    return table


BYTE_CLASSES = _byte_classes()


def _statistics(w: Words, hashes: np.ndarray, distinct: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """The step of every structure statistic, one row per text."""
    count = np.diff(w.bounds)
    length = np.maximum(np.diff(cuts), 1)
    per = np.maximum(count, 1)

    def total(values: np.ndarray, at: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(values)])[at])

    shares = [total(table[w.data], cuts) / length for table in BYTE_CLASSES]
    repeats = np.concatenate([[False], hashes[1:] == hashes[:-1]]) if len(hashes) else np.zeros(0, bool)
    steps = [np.searchsorted(SHARES, x, "right") for x in (*shares, total(repeats, w.bounds) / per, distinct / per)]
    sizes = [count, total(w.ends - w.starts, w.bounds) / per, length / per]
    return np.stack([*steps, *(np.minimum(np.log2(np.maximum(x, 1)), STEPS - 1).astype(np.int64) for x in sizes)], axis=1)


def features(texts: pa.Array, metadata: Sequence[pa.Array]) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """First text, feature numbers, values and bounds of the texts of each slice."""
    kinds = N_STATISTICS + len(metadata)
    numbers = [np.array([(hash_text(v) if isinstance(v, str) else int(np.log2(abs(v) + 1)) if v is not None else 0) % 1024 for v in m.to_pylist()], np.int64) for m in metadata]
    for w in words(texts, NON_LETTERS):
        n = w.last - w.first
        hashes = w.hashes()
        text = np.repeat(np.arange(n, dtype=np.uint64), np.diff(w.bounds))
        # Words of a text side by side: the text's number above the bucket of the word.
        keys, times = np.unique((text << np.uint64(16)) | (hashes >> np.uint64(48)), return_counts=True)
        owner, bucket, value = (keys >> np.uint64(16)).astype(np.int64), (keys & np.uint64(0xFFFF)).astype(np.int64), np.log1p(times)
        distinct = np.bincount(owner, minlength=n)
        value /= np.sqrt(np.maximum(np.bincount(owner, value**2, minlength=n), 1e-9))[owner]
        steps = _statistics(w, hashes, distinct, w.cuts)
        fixed = [WORD_BUCKETS + k * STEPS + steps[:, k] for k in range(N_STATISTICS)]
        fixed += [WORD_BUCKETS + N_STATISTICS * STEPS + 1024 * k + m[w.first : w.last] for k, m in enumerate(numbers)]
        owners = np.concatenate([owner, np.tile(np.arange(n), kinds)])
        order = np.argsort(owners, kind="stable")
        index = np.concatenate([bucket, *fixed])[order]
        values = np.concatenate([value, np.full(n * kinds, 0.5)])[order]
        yield w.first, index, values.astype(np.float32), np.concatenate([[0], np.cumsum(distinct + kinds)])


def hash_text(value: str) -> int:
    data = np.frombuffer(value.encode(), np.uint8)
    return int(rolling(data)(np.array([0]), np.array([len(data)]))[0] >> np.uint64(1))


@dataclass
class FactorisationMachine:
    bias: np.ndarray
    weights: np.ndarray
    vectors: np.ndarray

    @classmethod
    def new(cls, n_features: int) -> FactorisationMachine:
        start = np.random.default_rng(3).normal(0, 0.02, (n_features, RANK))
        return cls(np.zeros(1, np.float32), np.zeros(n_features, np.float32), start.astype(np.float32))

    def logits(self, index: np.ndarray, values: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The score before squashing, and the sums of scaled vectors that a gradient needs."""
        scaled = self.vectors[index] * values[:, None]
        sums = np.add.reduceat(scaled, bounds[:-1])
        pairs = 0.5 * (sums**2 - np.add.reduceat(scaled**2, bounds[:-1])).sum(axis=1)
        return self.bias[0] + np.add.reduceat(self.weights[index] * values, bounds[:-1]) + pairs, sums

    def fit(self, rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, epochs: int = 12, batch: int = 64, rate: float = 0.05) -> None:
        rng, steps = np.random.default_rng(5), Adagrad(rate)
        for _ in range(epochs):
            order = rng.permutation(len(rows))
            for k in range(0, len(order), batch):
                some = order[k : k + batch]
                index, values = (np.concatenate([rows[i][j] for i in some]) for j in (0, 1))
                lengths = np.array([len(rows[i][0]) for i in some])
                score, sums = self.logits(index, values, np.concatenate([[0], np.cumsum(lengths)]))
                error = ((sigmoid(score) - labels[some]) / len(some)).astype(np.float32)
                each = np.repeat(error, lengths) * values
                slope = each[:, None] * (np.repeat(sums, lengths, axis=0) - self.vectors[index] * values[:, None])
                steps.step("bias", self.bias, error.sum(keepdims=True))
                steps.step("weights", self.weights, each, index)
                steps.step("vectors", self.vectors, slope, index)


def train_quality(docs: DataFrame, labels: DataFrame, label_col: str, learn_from: Column, metadata: list[str], per_class: int = 4000, id_col: str = "doc_id", text_col: str = "text") -> FactorisationMachine:
    """A model of ``label_col`` learned from at most ``per_class`` labelled documents of each
    label. Without any, it scores every text 0.5."""
    sample = labelled_sample(docs.select(id_col, text_col, *metadata), labels, label_col, learn_from, per_class, id_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for first, index, values, bounds in features(b.column(1), b.columns[2:]):
                cut = [pa.array([x[i:j].tobytes() for i, j in zip(bounds[:-1], bounds[1:])], pa.binary()) for x in (index.astype(np.int32), values)]
                yield pa.RecordBatch.from_arrays([b.column(0).slice(first, len(bounds) - 1), *cut], names=["label", "index", "values"])

    found = sample.select("label", text_col, *metadata).mapInArrow(run, "label int, index binary, values binary").toArrow().sort_by([("label", "ascending"), ("index", "ascending")])
    model = FactorisationMachine.new(WORD_BUCKETS + N_STATISTICS * STEPS + 1024 * len(metadata))
    rows = [(np.frombuffer(i, np.int32), np.frombuffer(v, np.float32)) for i, v in zip(found["index"].to_pylist(), found["values"].to_pylist())]
    if rows:
        model.fit(rows, found["label"].to_numpy())
    else:
        model.vectors[:] = 0
    return model


def score_quality(docs: DataFrame, model: FactorisationMachine, metadata: list[str], text_col: str = "text", score_col: str = "score") -> DataFrame:
    """``docs`` with ``score_col``, the probability of label 1, from 0 to 1.

    Whole texts are read. Null and empty texts are scored by their (empty) structure; null
    metadata is a value of its own. A column named like ``score_col`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model.bias, model.weights, model.vectors))

    @F.arrow_udf("double")
    def score(rows: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = FactorisationMachine(*shared.value)
        for text, *others in (r.flatten() for r in rows):
            out = np.zeros(len(text))
            for first, index, values, bounds in features(text, others):
                out[first : first + len(bounds) - 1] = sigmoid(model.logits(index, values, bounds)[0])
            yield pa.array(out)

    return docs.withColumn(score_col, score(F.struct(text_col, *metadata)))

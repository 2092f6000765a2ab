"""Toxic text by a small convolutional network.

A word's embedding is the sum of three hashed vectors: of the word and of its first four
and five bytes, which inflected forms of a word share. Filters over one, two and three
neighbouring words respond to short phrases; the strongest response of each filter in the
whole text decides the score. Scores are then shifted so that 0.5 is the best threshold for
the language in which a text appears to be written, judged by its function words.
"""

from __future__ import annotations

import copy
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.training import Adagrad, labelled, labelled_sample, sigmoid
from tessera.llm.words import NON_LETTERS, expanded, squeezed, words

BUCKETS, SIZE, FILTERS, WIDTHS = 1 << 16, 16, 12, (1, 2, 3)
PREFIXES = (None, 4, 5)
PAD = BUCKETS
#: Weights in a row on their way between tasks.
PIECE = 1 << 16
#: Common function words that tell languages apart.
FUNCTION_WORDS = {
    "en": "the of and to is was that for with this are be it as by from",
    "de": "der die das und den von mit ist nicht ein zu auf dem im sich auch",
    "fr": "le les des et du une est pour dans qui par sur au pas plus ce",
    "es": "el los del y las una por con su para como al lo es no se",
}


def _language_table() -> np.ndarray:
    """Bucket of a word's hash -> number of the language from 1, or 0."""
    table = np.zeros(BUCKETS + 1, np.uint8)
    for k, listed in enumerate(FUNCTION_WORDS.values()):
        for w in words(pa.array([listed], pa.large_string()), NON_LETTERS):
            table[_buckets(w.hashes())] = k + 1
    return table


def _buckets(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(48)).astype(np.int32)


def tokens(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """First text, embedding rows of every word, and bounds of the texts of each slice.

    Each text ends in as many pads as the widest filter reaches over its last word."""
    for w in words(texts, NON_LETTERS):
        counts, pads = np.diff(w.bounds), max(WIDTHS)
        bounds = np.concatenate([[0], np.cumsum(counts + pads)])
        rows = np.full((bounds[-1], len(PREFIXES)), PAD, np.int32)
        at = np.arange(w.bounds[-1]) + np.repeat(np.arange(len(counts)) * pads, counts)
        for k, prefix in enumerate(PREFIXES):
            rows[at, k] = _buckets(w.hashes(prefix))
        yield w.first, rows, bounds


@dataclass
class Network:
    embeddings: np.ndarray
    filters: np.ndarray
    offsets: np.ndarray
    output: np.ndarray
    bias: np.ndarray
    thresholds: np.ndarray = field(default_factory=lambda: np.zeros(len(FUNCTION_WORDS) + 1))

    @classmethod
    def new(cls) -> Network:
        rng, columns = np.random.default_rng(3), sum(WIDTHS) * FILTERS
        embeddings = rng.normal(0, 0.1, (len(PREFIXES), BUCKETS + 1, SIZE)).astype(np.float32)
        embeddings[:, PAD] = 0
        n = len(WIDTHS) * FILTERS
        return cls(embeddings, rng.normal(0, 0.3, (SIZE, columns)).astype(np.float32), np.zeros(n, np.float32), rng.normal(0, 0.3, n).astype(np.float32), np.full(1, -1, np.float32))

    def responses(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Embeddings, and the response of every filter at every word."""
        embedded = sum(self.embeddings[k][rows[:, k]] for k in range(len(PREFIXES)))
        products, out, column = embedded @ self.filters, np.empty((len(rows), len(self.offsets)), np.float32), 0
        for k, width in enumerate(WIDTHS):
            part = out[:, k * FILTERS : (k + 1) * FILTERS]
            part[:] = self.offsets[k * FILTERS : (k + 1) * FILTERS]
            for j in range(width):
                part[: len(rows) - j] += products[j:, column : column + FILTERS]
                column += FILTERS
        return embedded, out

    def logits(self, rows: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        peaks = np.maximum.reduceat(self.responses(rows)[1], bounds[:-1])
        return np.maximum(peaks, 0) @ self.output + self.bias[0]

    def train_batch(self, texts: list[np.ndarray], labels: np.ndarray, steps: Adagrad) -> None:
        rows = np.concatenate(texts)
        bounds = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
        embedded, out = self.responses(rows)
        at = np.stack([a + out[a:b].argmax(axis=0) for a, b in zip(bounds[:-1], bounds[1:])])
        peaks = np.maximum(np.take_along_axis(out, at, axis=0), 0)
        error = ((sigmoid(peaks @ self.output + self.bias[0]) - labels) / len(texts)).astype(np.float32)
        slope = error[:, None] * self.output * (peaks > 0)
        filters, touched, moves, column = np.zeros_like(self.filters), [], [], 0
        for k, width in enumerate(WIDTHS):
            own, where = slope[:, k * FILTERS : (k + 1) * FILTERS], at[:, k * FILTERS : (k + 1) * FILTERS]
            for j in range(width):
                reached = np.minimum(where + j, len(rows) - 1)
                live = own * (where + j < len(rows))
                filters[:, column : column + FILTERS] = np.einsum("tfs,tf->sf", embedded[reached], live)
                touched.append(rows[reached].reshape(-1, len(PREFIXES)))
                moves.append((live[:, :, None] * self.filters[:, column : column + FILTERS].T).reshape(-1, SIZE))
                column += FILTERS
        steps.step("output", self.output, error @ peaks)
        steps.step("bias", self.bias, error.sum(keepdims=True))
        steps.step("offsets", self.offsets, slope.sum(axis=0))
        steps.step("filters", self.filters, filters)
        touched, moves = np.concatenate(touched), np.concatenate(moves)
        used = np.abs(moves).sum(axis=1) > 0
        for k in range(len(PREFIXES)):
            if used.any():
                steps.step(f"embeddings {k}", self.embeddings[k], moves[used], touched[used, k])
            self.embeddings[k][PAD] = 0

    def fit(self, texts: list[np.ndarray], labels: np.ndarray, epochs: int = 10, batch: int = 32, rate: float = 0.05) -> Adagrad:
        """Learns from four fifths of the texts and sets the thresholds by the rest. Returns the
        state of the steps, with which learning can go on."""
        rng, steps = np.random.default_rng(5), Adagrad(rate)
        order = rng.permutation(len(texts))
        tuning, learning = order[: len(order) // 5], order[len(order) // 5 :]
        for _ in range(epochs):
            rng.shuffle(learning)
            for k in range(0, len(learning), batch):
                some = learning[k : k + batch]
                self.train_batch([texts[i] for i in some], labels[some], steps)
        if len(tuning):
            scores = np.array([self.logits(texts[i], np.array([0, len(texts[i])]))[0] for i in tuning])
            spoken = np.concatenate([languages(texts[i], np.array([0, len(texts[i])])) for i in tuning])
            self.thresholds[:] = best_threshold(scores, labels[tuning])
            for k in range(len(self.thresholds)):
                own = spoken == k
                if min((labels[tuning][own] == v).sum() for v in (0, 1)) >= 20:
                    self.thresholds[k] = best_threshold(scores[own], labels[tuning][own])
        return steps

    def packed(self) -> tuple:
        """The network for sending, with only those embeddings that learning changed."""
        changed = (self.embeddings != Network.new().embeddings).any(axis=2)
        return changed, self.embeddings[changed], *list(vars(self).values())[1:]

    @classmethod
    def unpacked(cls, changed: np.ndarray, values: np.ndarray, *others: np.ndarray) -> Network:
        embeddings = cls.new().embeddings
        embeddings[changed] = values
        return cls(embeddings, *others)

    def parts(self) -> dict[str, np.ndarray]:
        """What learning changes, by the names of its steps."""
        named = {f"embeddings {k}": self.embeddings[k] for k in range(len(PREFIXES))}
        return named | {"filters": self.filters, "offsets": self.offsets, "output": self.output, "bias": self.bias}


def best_threshold(scores: np.ndarray, labels: np.ndarray) -> float:
    """The middle of the widest cut among those with the fewest errors, 0 without both labels."""
    if labels.min() == labels.max():
        return 0.0
    order = np.argsort(scores)
    low, high = scores[order[:-1]], scores[order[1:]]
    ones = np.cumsum(labels[order])[:-1]
    wrong = ones + (len(labels) - labels.sum()) - (np.arange(1, len(labels)) - ones)
    gaps = np.where(wrong == wrong.min(), high - low, -1)
    k = int(gaps.argmax())
    return float(np.clip((low[k] + high[k]) / 2, -3, 3))


def languages(rows: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Number of the language with the most function words in each text, 0 if none occurs."""
    spoken = _TABLE[rows[:, 0]]
    votes = np.stack([np.add.reduceat((spoken == k).astype(np.int32), bounds[:-1]) for k in range(1, len(FUNCTION_WORDS) + 1)], axis=1)
    return np.where(votes.max(axis=1) > 0, votes.argmax(axis=1) + 1, 0)


_TABLE = _language_table()


def _learn(docs: DataFrame, network: Network, steps: Adagrad, batch: int = 32) -> None:
    """One pass over all of ``docs`` (label, squeezed text), each task from the same network. A weight
    moves by the mean of its moves in those tasks that moved it."""
    # Steps that a weight has not made yet are left out; its next one starts anew.
    made = {name: (past != np.float32(1e-6), past[past != np.float32(1e-6)]) for name, past in steps.seen.items()}
    shared = docs.sparkSession.sparkContext.broadcast((network.packed(), steps.rate, made))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values, rate, made = copy.deepcopy(shared.value)
        network, steps, texts, labels = Network.unpacked(*values), Adagrad(rate), [], []
        for name, (changed, past) in made.items():
            steps.seen[name] = np.full(changed.shape, 1e-6, np.float32)
            steps.seen[name][changed] = past
        for b in batches:
            for first, rows, bounds in tokens(expanded(b.column(1))):
                texts += [rows[i:j] for i, j in zip(bounds[:-1], bounds[1:])]
                labels += b.column(0).slice(first, len(bounds) - 1).to_pylist()
                while len(texts) >= batch:
                    network.train_batch(texts[:batch], np.array(labels[:batch]), steps)
                    texts, labels = texts[batch:], labels[batch:]
        if texts:
            network.train_batch(texts, np.array(labels), steps)
        before = Network.unpacked(*shared.value[0]).parts()
        for name, now in network.parts().items():
            move = (now - before[name]).ravel()
            cuts = range(0, len(move), PIECE)
            columns = [pa.array([name] * len(cuts)), pa.array(cuts, pa.int32()), pa.array([move[k : k + PIECE].tobytes() for k in cuts], pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["name", "start", "moves"])

    def mean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The mean move of every weight, from rows sorted by piece."""
        piece, total, moved = None, None, None

        def done() -> pa.RecordBatch:
            columns = [pa.array([piece[0]]), pa.array([piece[1]], pa.int32()), pa.array([(total / np.maximum(moved, 1)).astype(np.float32).tobytes()], pa.binary())]
            return pa.RecordBatch.from_arrays(columns, names=["name", "start", "moves"])

        for b in batches:
            for name, start, moves in zip(*(c.to_pylist() for c in b.columns)):
                move = np.frombuffer(moves, np.float32)
                if (name, start) != piece:
                    if piece:
                        yield done()
                    piece, total, moved = (name, start), np.zeros(len(move)), np.zeros(len(move))
                total += move
                moved += move != 0
        if piece:
            yield done()

    schema = "name string, start int, moves binary"
    moves = docs.mapInArrow(run, schema).repartition("name", "start").sortWithinPartitions("name", "start", "moves").mapInArrow(mean, schema)
    parts, found = network.parts(), moves.toArrow()
    shared.destroy()
    for name, start, move in zip(*(c.to_pylist() for c in found.columns)):
        values = parts[name].reshape(-1)
        values[start : start + PIECE] += np.frombuffer(move, np.float32)


def _set_thresholds(docs: DataFrame, network: Network) -> None:
    """Thresholds by how many of all ``docs`` (label, squeezed text) get each score, to 1/100."""
    shared = docs.sparkSession.sparkContext.broadcast(network.packed())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = Network.unpacked(*shared.value)
        for b in batches:
            for first, rows, bounds in tokens(expanded(b.column(1))):
                step = np.clip(np.round(network.logits(rows, bounds) * 100), -3000, 3000).astype(np.int32)
                columns = [b.column(0).slice(first, len(bounds) - 1), pa.array(languages(rows, bounds).astype(np.int32)), pa.array(step)]
                yield pa.RecordBatch.from_arrays(columns, names=["label", "spoken", "step"])

    # At most 6,001 steps for each label and language.
    counts = docs.mapInArrow(run, "label int, spoken int, step int").groupBy("label", "spoken", "step").count().toPandas()
    shared.destroy()
    label, spoken, step, n = (counts[c].to_numpy() for c in ("label", "spoken", "step", "count"))
    if len({*label}) < 2:
        return
    network.thresholds[:] = threshold_of_counts(step / 100, label, n)
    for k in range(len(network.thresholds)):
        own = spoken == k
        if min(n[own & (label == v)].sum() for v in (0, 1)) >= 20:
            network.thresholds[k] = threshold_of_counts(step[own] / 100, label[own], n[own])


def threshold_of_counts(scores: np.ndarray, labels: np.ndarray, counts: np.ndarray) -> float:
    """As ``best_threshold``, for scores that occur ``counts`` times with their label."""
    values, at = np.unique(scores, return_inverse=True)
    zeros, ones = (np.bincount(at, counts * (labels == v), len(values)) for v in (0, 1))
    if len(values) < 2:
        return 0.0
    wrong = np.cumsum(ones)[:-1] + zeros.sum() - np.cumsum(zeros)[:-1]
    k = int(np.where(wrong == wrong.min(), np.diff(values), -1).argmax())
    return float(np.clip((values[k] + values[k + 1]) / 2, -3, 3))


def train_toxicity(docs: DataFrame, labels: DataFrame, label_col: str, learn_from: Column, per_class: int = 3000, id_col: str = "doc_id", text_col: str = "text") -> Network:
    """A network for ``label_col`` learned from all labelled documents that meet ``learn_from``.

    It starts from at most ``per_class`` documents of each label, read ten times. Then four
    fifths of all labelled documents are learned from, and the rest sets the thresholds.
    Without any, it scores every text 0.5."""
    sample = labelled_sample(docs.select(id_col, text_col), labels, label_col, learn_from, per_class, id_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for first, rows, bounds in tokens(b.column(1)):
                cut = pa.array([rows[i:j].tobytes() for i, j in zip(bounds[:-1], bounds[1:])], pa.binary())
                yield pa.RecordBatch.from_arrays([b.column(0).slice(first, len(bounds) - 1), cut], names=["label", "rows"])

    found = sample.select("label", text_col).mapInArrow(run, "label int, rows binary").toArrow().sort_by([("label", "ascending"), ("rows", "ascending")])
    network = Network.new()
    if found.num_rows:
        texts = [np.frombuffer(r, np.int32).reshape(-1, len(PREFIXES)) for r in found["rows"].to_pylist()]
        steps = network.fit(texts, found["label"].to_numpy())

        def known(chosen: Column) -> DataFrame:
            # In the order of the table, so that learning takes the same steps in every run.
            texts = docs.where(chosen).select(id_col, squeezed(F.col(text_col)).alias("_text"), F.monotonically_increasing_id().alias("_row"))
            return labelled(texts, labels, label_col, learn_from, id_col).sortWithinPartitions("_row").select("label", "_text")

        tuning = F.pmod(F.xxhash64(F.col(id_col), F.lit("tuning")), F.lit(5)) == 0
        _learn(known(~tuning), network, steps)
        _set_thresholds(known(tuning), network)
    else:
        network.output[:], network.bias[:] = 0, 0
    return network


def score_toxicity(docs: DataFrame, network: Network, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """``docs`` with ``score_col``, the probability that a text is toxic, from 0 to 1.

    Whole texts are read. Null, empty and wordless texts all get the same score, that of no
    response. A column named like ``score_col`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(network.packed())

    @F.arrow_udf("double")
    def score(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        network = Network.unpacked(*shared.value)
        for text in columns:
            out = np.zeros(len(text))
            for first, rows, bounds in tokens(text):
                out[first : first + len(bounds) - 1] = sigmoid(network.logits(rows, bounds) - network.thresholds[languages(rows, bounds)])
            yield pa.array(out)

    return docs.withColumn(score_col, score(F.col(text_col)))

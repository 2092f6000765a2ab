"""Probability of a text under a byte model that weighs contexts of every length.

Each byte is predicted in eight binary decisions. For every decision there is a tree of
contexts: the bytes before, the nearest first. A context estimates its bit by the
Krichevsky-Trofimov rule from what followed it in the training texts; context-tree weighting
mixes the estimates of all depths, each by how well it would have coded those texts.

A text's probability only depends on its strings of ``DEPTH`` + 1 bytes. Blocks of documents
therefore ask for each such string once, and get its probability back.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import log, pi

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.packs import PACK, beside, counted, dealt, found, groups, in_blocks, pack, pack_keys, packed, summed, unpack, unpack_keys
from tessera.llm.words import expanded, squeezed, text_bytes, words
from tessera.session import materialize

#: Bytes before the predicted one that its contexts reach back to.
DEPTH = 5
#: Contexts of this depth and deeper are weighed where the last bytes of a context meet; the
#: two levels above have at most 256 contexts and are weighed for all of the corpus.
ROUTED = 2
SLICE_BYTES = 1 << 20
#: Keys that a task holds before it adds up equal ones.
AT_ONCE = 2_000_000
#: The key of the token that ends every text.
END = np.uint64(1)


class _Strings:
    """The strings of consecutive texts as numbers, the predicted byte lowest. Texts are
    lower-cased (A-Z), have one space between words and end in a zero byte; zeros before."""

    def __init__(self, texts: list[bytes]):
        spelled = [b" ".join(text.lower().split()) for text in texts]
        pad = b"\0" * DEPTH
        data = np.frombuffer(pad + pad.join(spelled) + pad, np.uint8)
        sizes = np.array([len(text) for text in spelled]) + 1
        self.cuts = np.concatenate([[0], np.cumsum(sizes)])
        keys = np.zeros(len(data) - DEPTH, np.uint64)
        for k in range(DEPTH + 1):
            keys <<= np.uint64(8)
            keys |= data[k : len(keys) + k]
        # Of the zeros between two texts, only the first is an end; the others lead into the next.
        real = np.ones(len(keys), bool)
        ends = np.cumsum(sizes + DEPTH - 1) - DEPTH
        for k in range(1, DEPTH):
            real[ends[:-1] + k] = False
        self.keys = keys[: ends[-1] + 1][real[: ends[-1] + 1]]


def _slices(column: pa.Array) -> Iterator[tuple[int, list[bytes]]]:
    """Consecutive texts of about a megabyte, with the place of the first."""
    data, offsets = text_bytes(column)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, "right")) - 1)
        yield first, [data[a:b].tobytes() for a, b in zip(offsets[first:last], offsets[first + 1 : last + 1])]
        first = last


class _Counts:
    """Keys with counts; equal ones are added up now and then."""

    def __init__(self):
        self.held, self.size = [], 0

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        self.held.append((keys, counts))
        self.size += len(keys)
        if self.size > AT_ONCE:
            self.held = [self.total()]
            # Those that stay don't count, or a large block would be added up at every slice.
            self.size = 0

    def total(self) -> tuple[np.ndarray, np.ndarray]:
        return summed(*map(np.concatenate, zip(*self.held)))


def _count_batches(parts: int):
    """Strings and words of every block once, with their counts in training texts. Strings go
    to the first ``parts`` parts, words to as many behind them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, kinds = None, None

        def passed_on():
            for k, kind in enumerate(kinds):
                yield packed(block, *kind.total(), parts, k * parts)

        for batch in batches:
            blocks = np.asarray(batch.column(0))
            edges = [0, *(np.flatnonzero(np.diff(blocks)) + 1), len(blocks)]
            for first, last in zip(edges, edges[1:]):
                if first == last:
                    continue
                if block != blocks[first]:
                    if kinds:
                        yield from passed_on()
                    block, kinds = int(blocks[first]), (_Counts(), _Counts())
                segment = batch.slice(first, last - first)
                for learned in (True, False):
                    texts = segment.column(2).filter(pa.array(np.asarray(segment.column(1)) == learned))
                    for _, some in _slices(texts):
                        keys, counts = counted(_Strings(some).keys)
                        kinds[0].add(keys, counts * learned)
                    for part in words(texts):
                        keys, counts = counted(part.hashes())
                        kinds[1].add(np.append(keys, END), np.append(counts, part.last - part.first) * learned)
        if kinds:
            yield from passed_on()

    return run


def _summed(rows: list[tuple]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys and totals of some rows of a part."""
    return summed(unpack_keys([r[1] for r in rows]), unpack([r[2] for r in rows], np.int64))


def _total_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The keys of every part with their totals, as block -1; and for every block, which of them
    it asked for. Places among the keys of a part take far less room than the keys."""
    for part, rows in groups(batches):
        keys, totals = _summed(rows)
        places = [pack_keys(found(keys, unpack_keys([r[1]]))[0].astype(np.uint64)) for r in rows]
        none = [None] * len(rows)
        columns = [
            pa.array([part] * (len(rows) + 1), pa.int32()), pa.array([-1, *(r[0] for r in rows)], pa.int64()),
            pa.array([pack_keys(keys), *places], pa.binary()), pa.array([pack(totals), *none], pa.binary()),
            pa.array([int(totals.sum()), *none], pa.int64()), pa.array([int((totals > 0).sum()), *none], pa.int64()),
        ]
        yield pa.RecordBatch.from_arrays(columns, names=["part", "block", "keys", "counts", "tokens", "distinct"])


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series, eight steps further on, where it is exact to double precision."""
    far = x + 8
    series = (far - 0.5) * np.log(far) - far + 0.5 * log(2 * pi) + 1 / (12 * far) - 1 / (360 * far**3) + 1 / (1260 * far**5)
    for k in range(8):
        series = series - np.log(x + k)
    return series


def kt_log(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log of the Krichevsky-Trofimov probability of so many zeros and ones in any one order."""
    return _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - log(pi) - _log_gamma(zeros + ones + 1.0)


def weighed(zeros: np.ndarray, ones: np.ndarray, deeper: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log of a context's weighted probability, half its own estimate and half the product of
    the ``deeper`` ones; and the share that its own estimate has in what it predicts next."""
    own = kt_log(zeros, ones)
    both = np.logaddexp(own, deeper)
    return both - log(2), np.exp(own - both)


class _Level:
    """The contexts of one depth with the bytes that follow; ``up`` leads there from deeper ones."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray):
        self.keys, self.up = np.unique(keys, return_inverse=True)
        self.counts = np.bincount(self.up, counts, len(self.keys))


def _nodes(level: _Level, bit: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For one decision: the node of every row, and the zeros and ones of every node."""
    above = level.keys >> np.uint64(8 - bit)
    node = np.cumsum(np.concatenate([[0], above[1:] != above[:-1]]))
    is_one = (level.keys >> np.uint64(7 - bit)) & np.uint64(1)
    ones = np.bincount(node, level.counts * is_one)
    return node, np.bincount(node, level.counts) - ones, ones


def _deep_levels(keys: np.ndarray, counts: np.ndarray) -> list[_Level]:
    levels = [_Level(keys, counts)]
    for depth in range(DEPTH - 1, ROUTED - 1, -1):
        levels.append(_Level(levels[-1].keys & np.uint64(2 ** (8 * depth + 8) - 1), levels[-1].counts))
    return levels


def _weigh_up(levels: list[_Level], bit: int) -> Iterator[tuple]:
    """From the deepest level up: nodes of the rows, zeros, ones, log probability and share."""
    node = logs = None
    for k, level in enumerate(levels):
        below = node
        node, zeros, ones = _nodes(level, bit)
        if k:
            parent = np.zeros(len(logs), np.int64)
            parent[below] = node[level.up]
            logs, share = weighed(zeros, ones, np.bincount(parent, logs, len(zeros)))
        else:
            logs, share = kt_log(zeros, ones), np.ones(len(zeros))
        yield node, zeros, ones, logs, share


def _summary_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What the contexts above ``ROUTED`` must know of those below: a row for each context
    one byte long and decision."""
    for _, rows in groups(batches):
        levels = _deep_levels(*_summed(rows))
        for bit in range(8):
            *_, (node, zeros, ones, logs, _) = _weigh_up(levels, bit)
            first = levels[-1].keys[np.searchsorted(node, np.arange(len(zeros)))]
            at = _decision(first, bit)
            near, where = np.unique(at, return_inverse=True)
            sums = [np.bincount(where, x, len(near)) for x in (zeros, ones, logs)]
            yield pa.RecordBatch.from_arrays([pa.array(near.astype(np.int32)), *map(pa.array, sums)], names=["at", "zeros", "ones", "logs"])


def _decision(keys: np.ndarray, bit: int) -> np.ndarray:
    """The place, below 65,536, of a decision after the last context byte of ``keys``."""
    byte = (keys & np.uint64(255)).astype(np.int64)
    return ((keys >> np.uint64(8)) & np.uint64(255)).astype(np.int64) << 8 | 1 << bit | byte >> (8 - bit)


class Top:
    """Contexts of one byte and of none, for every decision."""

    def __init__(self, at: np.ndarray, zeros: np.ndarray, ones: np.ndarray, logs: np.ndarray):
        near = np.zeros((3, 1 << 16))
        near[:, at] = zeros, ones, logs
        log_near, self.near_share = weighed(*near)
        root = np.array([near[0], near[1], log_near]).reshape(3, 256, 256).sum(axis=1)
        self.root_share = weighed(*root)[1]
        self.near, self.root = near, root

    def mixed(self, at: np.ndarray, bits: np.ndarray, deeper: np.ndarray, seen: np.ndarray) -> np.ndarray:
        chance = _mixed(self.near[0][at], self.near[1][at], self.near_share[at], bits, deeper, seen)
        low = at & 255
        return _mixed(self.root[0][low], self.root[1][low], self.root_share[low], bits, chance, self.near[0][at] + self.near[1][at] > 0)


def _mixed(zeros, ones, share, bits, deeper, seen):
    """A context's prediction. Where no deeper context was ever seen, its own is all there is."""
    own = (np.where(bits, ones, zeros) + 0.5) / (zeros + ones + 1)
    return np.where(seen, share * own + (1 - share) * deeper, own)


def string_logs(keys: np.ndarray, counts: np.ndarray, top: Top) -> np.ndarray:
    """Log10 probability of the last byte of each of ``keys``, which must be distinct, in
    order, and all that share their last ``ROUTED`` context bytes."""
    levels, total = _deep_levels(keys, counts), np.zeros(len(keys))
    for bit in range(8):
        bits = ((keys >> np.uint64(7 - bit)) & np.uint64(1)).astype(bool)
        row, chance, seen = np.arange(len(keys)), np.zeros(len(keys)), np.zeros(len(keys), bool)
        for level, (node, zeros, ones, _, share) in zip(levels, _weigh_up(levels, bit)):
            row = level.up[row]
            at = node[row]
            chance = _mixed(zeros[at], ones[at], share[at], bits, chance, seen)
            seen = (zeros + ones > 0)[at]
        total += np.log10(top.mixed(_decision(keys, bit), bits, chance, seen))
    return total


def _by_context(parts: int):
    """Strings dealt anew by the last ``ROUTED`` bytes of their contexts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for keys, totals in zip(*(c.to_pylist() for c in batch.columns)):
                keys, totals = unpack_keys([keys]), unpack([totals], np.int64)
                near = (keys >> np.uint64(8)) & np.uint64(2 ** (8 * ROUTED) - 1)
                yield packed(0, keys, totals, parts, by=near)

    return run


def _log_batches(top: Top, parts: int):
    """The log probability of every string, dealt as the blocks asked for it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in groups(batches):
            keys, counts = _summed(rows)
            yield packed(-1, keys, string_logs(keys, counts, top).view(np.int64), parts)

    return run


def _answer_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For every block, the values of the keys that it asked for; answers have block -1."""
    for part, rows in groups(batches):
        answers = [r for r in rows if r[0] < 0]
        keys, values = unpack_keys([r[1] for r in answers]), unpack([r[2] for r in answers], np.uint64)
        order = np.argsort(keys)
        keys, values = keys[order], values[order]
        asked = rows[len(answers) :]
        places = [unpack_keys([r[1]]).astype(np.int64) for r in asked]
        told = [[pack_keys(keys[p]) for p in places], [pack(values[p]) for p in places]]
        columns = [pa.array([r[0] for r in asked], pa.int64()), pa.array([part] * len(asked), pa.int32()), *(pa.array(t, pa.binary()) for t in told)]
        yield pa.RecordBatch.from_arrays(columns, names=["block", "part", "keys", "values"])


def _score_batches(parts: int, tokens: int, distinct: int):
    def table(rows: list[tuple], kind) -> tuple[np.ndarray, np.ndarray]:
        keys, once = np.unique(unpack_keys([r[1] for r in rows]), return_index=True)
        return keys, unpack([r[2] for r in rows], kind)[once]

    def scored(texts: pa.Array, strings, known) -> list[np.ndarray]:
        score, n_tokens, n_known, base = np.zeros(len(texts)), *np.zeros((2, len(texts)), np.int64), np.zeros(len(texts))
        for first, some in _slices(texts):
            made = _Strings(some)
            score[first : first + len(some)] = np.add.reduceat(strings[1][found(strings[0], made.keys)[0]], made.cuts[:-1])
        end = known[1][found(known[0], np.array([END]))[0]][0]
        for part in words(texts):
            counts = known[1][found(known[0], part.hashes())[0]]
            logs = np.log10((counts + 0.5) / (tokens + 0.5 * (distinct + 1)))
            text = np.repeat(np.arange(part.first, part.last), np.diff(part.bounds))
            n_tokens += np.bincount(text, minlength=len(texts))
            n_known += np.bincount(text, counts > 0, len(texts)).astype(np.int64)
            base += np.bincount(text, logs, len(texts))
        return [n_tokens + 1, n_known + int(end > 0), base + np.log10((end + 0.5) / (tokens + 0.5 * (distinct + 1))), score]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, tables, waiting = None, None, []
        for batch in batches:
            blocks, is_text = np.asarray(batch.column("block")), np.asarray(batch.column("keys").is_null())
            edges = [0, *(np.flatnonzero((np.diff(blocks) != 0) | (np.diff(is_text.astype(int)) != 0)) + 1), len(blocks)]
            for first, last in zip(edges, edges[1:]):
                if first == last:
                    continue
                if block != blocks[first]:
                    block, tables, waiting = blocks[first], None, []
                segment = batch.slice(first, last - first)
                if not is_text[first]:
                    waiting += zip(*(segment.column(c).to_pylist() for c in ("part", "keys", "values")))
                    continue
                if tables is None:
                    tables = table([r for r in waiting if r[0] < parts], np.float64), table([r for r in waiting if r[0] >= parts], np.int64)
                    waiting = []
                columns = [pa.array(c) for c in scored(expanded(segment.column("text")), *tables)]
                yield pa.RecordBatch.from_arrays([segment.column("doc_id"), segment.column("learned"), *columns], names=["doc_id", "learned", "n_tokens", "n_known", "base_score", "score"])

    return run


def score_texts(docs: DataFrame, learn_from: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, learned, n_tokens, n_known, train_tokens, base_score, score)`` for every row.

    ``score`` is the log10 probability of the text under the byte model learned from the rows
    that meet ``learn_from`` (null counts as no); minus ``score`` over the text's length is its
    code length. ``base_score`` is that of its words one by one, by their own frequency.
    Tokens are lower-cased (A-Z) words and one end for each text; ``n_known`` of them occur
    among the ``train_tokens`` of the training texts.

    Null and empty texts are just an end. Ids of any type, also missing or repeated ones, are
    passed on, and repeated rows count each time. Other columns are not read. Without any
    training text, every bit has the same chance.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(learn_from, F.lit(False)).alias("learned"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    texts, parts = in_blocks(texts)
    asked = texts.select("block", "learned", "text").mapInArrow(_count_batches(parts), PACK)
    both = materialize(dealt(asked, 2 * parts).mapInArrow(_total_batches, f"{PACK}, tokens long, distinct long"), "key-totals")
    totals, places = both.where("block < 0"), both.where("block >= 0").select("part", "block", "keys", "counts")
    known = totals.where(F.col("part") >= parts)
    tokens, distinct = known.agg(F.coalesce(F.sum("tokens"), F.lit(0)), F.coalesce(F.sum("distinct"), F.lit(0))).first()

    strings = materialize(totals.where(F.col("part") < parts).select("keys", "counts").mapInArrow(_by_context(parts), PACK), "strings")
    summary = dealt(strings, parts).mapInArrow(_summary_batches, "at int, zeros double, ones double, logs double")
    # One row for each byte and decision: at most 65,280.
    top = summary.groupBy("at").agg(*(F.sum(c).alias(c) for c in ("zeros", "ones", "logs"))).orderBy("at").toPandas()
    top = Top(*(top[c].to_numpy() for c in ("at", "zeros", "ones", "logs")))
    answers = dealt(strings, parts).mapInArrow(_log_batches(top, parts), PACK)
    answers = answers.unionByName(known.select("part", "block", "keys", "counts"))
    answered = dealt(places.unionByName(answers), 2 * parts, "block").mapInArrow(_answer_batches, "block long, part int, keys binary, values binary")

    id_type = docs.schema[id_col].dataType.simpleString()
    scored = beside(texts.withColumn("text", squeezed(F.col("text"))), answered, parts).mapInArrow(_score_batches(parts, tokens, distinct), f"doc_id {id_type}, learned boolean, n_tokens long, n_known long, base_score double, score double")
    return scored.select("doc_id", "learned", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"), "base_score", "score")

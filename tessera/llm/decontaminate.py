"""Benchmark passages in documents, found by SimHash over item-sized windows.

For each benchmark item, windows with as many words as the item slide over every document.
A window's SimHash adds up the bits of its five-word shingles. Fingerprints are looked up
in blocks: if two of them differ in at most ``RADIUS`` bits, some block differs in at most
``RADIUS // BLOCKS`` bits, and each block's table lists the items that near, so no item
within the radius is missed. What is found is confirmed by exact weighted similarity.

A window can only reach a similarity of s if at least a share s of its shingles occurs in
the benchmark at all. Windows below that, nearly all of them, get no fingerprint.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.words import Words, mix, shingles, words
from tessera.session import fresh_path

#: Everything in ASCII but letters and digits ends a word.
PUNCTUATION = bytes(b for b in range(128) if not chr(b).isalnum())
SHINGLE = 5
BLOCKS, RADIUS = 8, 23
#: Items, and bytes of their texts, that one pass over the documents looks for; more take
#: more passes.
ITEMS_PER_PASS, BYTES_PER_PASS = 20_000, 1 << 23
FILTER_BITS = 22
#: Pairs of a window and an item that are compared at once.
PAIRS_AT_ONCE = 1 << 22


def fingerprints(hashes: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """64-bit SimHash, as eight bytes, of the ``size`` shingles from each of ``starts``."""
    first, last = int(starts.min()), int(starts.max()) + size
    votes = np.unpackbits(hashes[first:last].view(np.uint8).reshape(-1, 8), axis=1).astype(np.int32)
    sums = np.concatenate([np.zeros((1, 64), np.int32), np.cumsum(votes, axis=0, dtype=np.int32)])
    return np.packbits(2 * (sums[starts - first + size] - sums[starts - first]) > size, axis=1)


class Benchmark:
    """Items ready for lookup: shingle counts, fingerprints and block tables."""

    def __init__(self, items: list[tuple[int, str]]):
        self.ids, self.counts, self.sizes, prints = [], [], [], []
        #: By number of words: items too short for a shingle, each as one of its own length.
        self.short: dict[int, list[tuple[int, int]]] = {}
        for w in words(pa.array([text for _, text in items], pa.large_string()), PUNCTUATION):
            found, cuts = shingles(w.hashes(), w.bounds, SHINGLE)
            for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])):
                n_words = int(w.bounds[k + 1] - w.bounds[k])
                if 0 < n_words < SHINGLE:
                    self.short.setdefault(n_words, []).append((int(found[a]), items[w.first + k][0]))
                elif n_words:
                    self.ids.append(items[w.first + k][0])
                    self.counts.append(Counter(found[a:b].tolist()))
                    self.sizes.append(int(b - a))
                    prints.append(fingerprints(mix(found[a:b]), np.zeros(1, np.int64), int(b - a))[0])
        self.known = np.unique(np.array([s for c in self.counts for s in c], np.uint64))
        self.maybe = np.zeros(1 << FILTER_BITS, bool)
        self.maybe[self.known >> np.uint64(64 - FILTER_BITS)] = True
        self.sizes = np.array(self.sizes, np.int64)
        self.prints = np.array(prints, np.uint8).reshape(-1, 8)
        flips = np.bitwise_count(np.arange(256, dtype=np.uint8)[:, None] ^ np.arange(256, dtype=np.uint8)[None, :]) <= RADIUS // BLOCKS
        #: By block and its value: which items are that near in this block.
        self.near = [flips[:, self.prints[:, b]] for b in range(BLOCKS)]

    def is_known(self, found: np.ndarray) -> np.ndarray:
        out = self.maybe[found >> np.uint64(64 - FILTER_BITS)]
        at = np.flatnonzero(out)
        where = np.minimum(np.searchsorted(self.known, found[at]), len(self.known) - 1)
        out[at] = self.known[where] == found[at]
        return out

    def short_matches(self, w: Words) -> Iterator[tuple[int, int, int, int]]:
        """``(text, item, first word, words)`` where a text holds a short item, once for each."""
        for n_words, items in self.short.items():
            found, cuts = shingles(w.hashes(), w.bounds, n_words)
            text = np.repeat(np.arange(len(cuts) - 1), np.diff(cuts))
            for key, item in items:
                at = np.flatnonzero((found == np.uint64(key)) & (np.diff(w.bounds)[text] >= n_words))
                held, first = np.unique(text[at], return_index=True)
                yield from ((int(k), item, int(at[f] - cuts[k]), n_words) for k, f in zip(held, first))

    def within_radius(self, prints: np.ndarray, items: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a window and one of ``items`` whose fingerprints differ in at most
        ``RADIUS`` bits."""
        near = np.zeros((len(prints), len(items)), bool)
        for b in range(BLOCKS):
            near |= self.near[b][:, items][prints[:, b]]
        window, item = np.nonzero(near)
        inside = np.bitwise_count(prints[window] ^ self.prints[items[item]]).sum(axis=1) <= RADIUS
        return window[inside], items[item[inside]]

    def matches(self, found: np.ndarray, least: float) -> dict[int, tuple[float, int, int]]:
        """By item: best similarity, first word and shingles of its window in one document."""
        best: dict[int, tuple[float, int, int]] = {}
        known = np.concatenate([[0], np.cumsum(self.is_known(found))])
        lengths = np.minimum(self.sizes, len(found))
        for length in np.unique(lengths[lengths * least <= known[-1]]).tolist():
            items = np.flatnonzero(lengths == length)
            starts = np.flatnonzero(known[length:] - known[:-length] >= least * length - 1e-9)
            step = max(1, PAIRS_AT_ONCE // len(items))
            for k in range(0, len(starts), step):
                some = starts[k : k + step]
                low = int(some[0])
                prints = fingerprints(mix(found[low : int(some[-1]) + length]), some - low, length)
                for window, item in zip(*map(np.ndarray.tolist, self.within_radius(prints, items))):
                    start, name = int(some[window]), self.ids[item]
                    common = (Counter(found[start : start + length].tolist()) & self.counts[item]).total()
                    similarity = common / (length + int(self.sizes[item]) - common)
                    if similarity >= least and similarity > best.get(name, (0.0,))[0]:
                        best[name] = (similarity, start, length)
        return best


def _search(items: list[tuple[int, str]], least: float):
    schema = pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("similarity", pa.float64()), ("first_word", pa.int64()), ("n_words", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        benchmark = Benchmark(items)
        for batch in batches:
            rows = []
            for w in words(batch.column(1), PUNCTUATION) if benchmark.ids or benchmark.short else ():
                rows += [(batch.column(0)[w.first + k].as_py(), item, 1.0, first, n) for k, item, first, n in benchmark.short_matches(w)]
                if not benchmark.ids:
                    continue
                found, cuts = shingles(w.hashes(), w.bounds, SHINGLE)
                hits = np.concatenate([[0], np.cumsum(benchmark.is_known(found))])[cuts]
                for k in np.flatnonzero(np.diff(hits)):
                    for item, (similarity, start, length) in benchmark.matches(found[cuts[k] : cuts[k + 1]], least).items():
                        rows.append((batch.column(0)[w.first + int(k)].as_py(), item, similarity, start, length + SHINGLE - 1))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 5, schema.types)], schema=schema)

    return run


def _passes(items: DataFrame) -> list[Column]:
    """Conditions that cut ``items`` into parts within the limits of a pass. Only an item
    that is too long by itself exceeds them, in a part of its own."""
    key, n_slots = F.xxhash64("item_id", "text"), 64
    too_much = lambda n, size: n > ITEMS_PER_PASS or size > BYTES_PER_PASS
    while True:
        slot = F.pmod(key, F.lit(n_slots))
        sizes = items.groupBy(slot.alias("slot")).agg(F.count("*").alias("n"), F.sum(F.octet_length("text")).alias("size"), (F.min(key) < F.max(key)).alias("several"))
        sizes = sizes.orderBy("slot").collect()
        if not any(s.several and too_much(s.n, s.size) for s in sizes):
            break
        n_slots *= 8
    parts: list[list[int]] = []
    for s in sizes:
        if parts and not too_much(parts[-1][2] + s.n, parts[-1][3] + s.size):
            parts[-1][1:] = s.slot, parts[-1][2] + s.n, parts[-1][3] + s.size
        else:
            parts.append([s.slot, s.slot, s.n, s.size])
    return [slot.between(low, high) for low, high, _, _ in parts]


def benchmark_matches(docs: DataFrame, items: DataFrame, similarity: float = 0.8, id_col: str = "doc_id", text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """``(doc_id, item_id, similarity, first_word, n_words)`` of each benchmark item that a
    document holds, with the passage most similar to it.

    Similarity is that of the two bags of five-word shingles: common occurrences over all.
    Case and ASCII punctuation do not count. Null and empty texts hold nothing; an item of
    fewer than five words is found where just these stand. Rows without an id are left out. A document shorter than an item is compared as a whole. Repeated rows are reported
    each. The items are sent to every task in parts of at most ``ITEMS_PER_PASS`` items and
    ``BYTES_PER_PASS`` bytes; the matches of a part are stored before the next is fetched.
    """
    texts = docs.select(F.col(id_col).cast("long"), F.col(text_col)).where(F.col(id_col).isNotNull())
    items = items.select(F.col(item_id_col).cast("long").alias("item_id"), F.col(item_text_col).alias("text")).where("item_id is not null and text is not null").distinct()
    schema = "doc_id long, item_id long, similarity double, first_word long, n_words long"
    path = fresh_path(docs.sparkSession, "benchmark-matches")
    for part in _passes(items) or [F.lit(False)]:
        found = texts.mapInArrow(_search([tuple(r) for r in items.where(part).collect()], similarity), schema)
        found.write.mode("append").parquet(path)
    return docs.sparkSession.read.schema(schema).parquet(path)

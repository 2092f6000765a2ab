"""Periodic runs of words, such as a phrase stuttered over and over, found in a grammar.

Re-Pair turns a text into a grammar: the most frequent pair of neighbours becomes a symbol of
its own, again and again. A periodic run either lies inside one side of a symbol or crosses
the boundary between its two sides. So it is enough to look at every symbol's boundary once,
carry what is found to all places that the symbol stands for, and keep the longest intervals.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.words import Words, mix, words

#: A run holds its period this often, and this many words, at least.
LEAST_REPEATS, LEAST_WORDS = 4, 6


def repair(sequence: list[int]) -> tuple[list[int], dict[int, tuple[int, int]]]:
    """The start sequence and the rules (symbol -> pair) of the Re-Pair grammar.

    Pairs of equal frequency are replaced in the order in which they arose, which keeps the
    derivation of a long repeat as shallow as the logarithm of its length.
    """
    n = len(sequence)
    symbols, after, before = list(sequence), list(range(1, n + 1)), list(range(-1, n - 1))
    places: dict[tuple[int, int], list[int]] = defaultdict(list)
    for k in range(n - 1):
        places[symbols[k], symbols[k + 1]].append(k)
    queue = [(-len(at), k, pair) for k, (pair, at) in enumerate(places.items()) if len(at) > 1]
    heapq.heapify(queue)
    born, new, rules = len(places), max(sequence, default=0) + 1, {}
    while queue:
        count, age, pair = heapq.heappop(queue)
        left, right = pair
        at = [k for k in places.pop(pair) if symbols[k] == left and after[k] < n and symbols[after[k]] == right]
        if len(at) < -count:
            # Other rules took some of its places meanwhile.
            if len(at) > 1:
                places[pair] = at
                heapq.heappush(queue, (-len(at), age, pair))
            continue
        fresh = {}
        for k in at:
            second = after[k]
            if symbols[k] != left or second >= n or symbols[second] != right:
                continue
            symbols[k], symbols[second] = new, -1
            after[k] = then = after[second]
            if then < n:
                before[then] = k
                places[new, symbols[then]].append(k)
                fresh[new, symbols[then]] = True
            if before[k] >= 0:
                places[symbols[before[k]], new].append(before[k])
                fresh[symbols[before[k]], new] = True
        rules[new] = pair
        new += 1
        for pair in fresh:
            if len(places[pair]) > 1:
                heapq.heappush(queue, (-len(places[pair]), born, pair))
                born += 1
    return [s for s in symbols if s >= 0], rules


def _common(x: list[int], i: int, j: int) -> int:
    """Length of the common prefix of ``x[i:]`` and ``x[j:]`` for i < j."""
    done, step, most = 0, 4, len(x) - j
    while done < most and x[i + done : i + done + step] == x[j + done : j + done + step]:
        done, step = done + step, 2 * step
    done = min(done, most)
    while step := step // 2:
        if done + step <= most and x[i + done : i + done + step] == x[j + done : j + done + step]:
            done += step
    return done


def _squares_at(text: list[int], back: list[int], middle: int) -> Iterator[tuple[int, int, int]]:
    """``(start, end, period)`` of the runs that hold two periods right behind ``middle``."""
    n, place, covered = len(text), middle, middle
    while True:
        # Inside a run that is known, only multiples of its period come back.
        place = max(place + 1, middle + (covered - middle) // 2 + 1)
        try:
            place = text.index(text[middle], place, middle + (n - middle) // 2 + 1)
        except (ValueError, IndexError):
            return
        period = place - middle
        if text[middle:place] == text[place : place + period]:
            covered = place + _common(text, middle, place)
            start = middle - (_common(back, n - middle - period, n - middle) if middle else 0)
            yield start, covered, period


def _crossing(text: list[int], middle: int) -> set[tuple[int, int, int]]:
    """Long enough runs of ``text`` around ``middle``. One with four periods has two of them
    on one side, so both sides are searched outwards from the middle."""
    back, n = text[::-1], len(text)
    found = set(_squares_at(text, back, middle))
    found |= {(n - end, n - start, period) for start, end, period in _squares_at(back, text, n - middle)}
    return {r for r in found if r[1] - r[0] >= max(LEAST_WORDS, LEAST_REPEATS * r[2])}


def runs_of(sequence: list[int]) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every maximal periodic run, by start, then period."""
    top, rules = repair(sequence)
    sizes: dict[int, int] = {}
    for symbol, (left, right) in rules.items():
        sizes[symbol] = sizes.get(left, 1) + sizes.get(right, 1)
    places: dict[int, list[int]] = defaultdict(list)
    cuts = [0]
    for symbol in top:
        if symbol in rules:
            places[symbol].append(cuts[-1])
        cuts.append(cuts[-1] + sizes.get(symbol, 1))
    found = set()
    # Later rules hold earlier ones, so each has all of its places when its turn comes.
    for symbol in reversed(rules):
        left, right = rules[symbol]
        at, middle = places.pop(symbol, ()), sizes.get(left, 1)
        if not at:
            continue
        if left in rules:
            places[left] += at
        if right in rules:
            places[right] += [k + middle for k in at]
        if sizes[symbol] >= LEAST_WORDS:
            for start, end, period in _crossing(sequence[at[0] : at[0] + sizes[symbol]], middle):
                found |= {(period, k + start, k + end) for k in at}
    # What remains of the text is joined by halves, so that its boundaries are crossed once too.
    waiting = [(0, len(top))]
    while waiting:
        first, last = waiting.pop()
        if last - first > 1 and cuts[last] - cuts[first] >= LEAST_WORDS:
            half = (first + last) // 2
            waiting += [(first, half), (half, last)]
            begin = cuts[first]
            found |= {(period, begin + s, begin + e) for s, e, period in _crossing(sequence[begin : cuts[last]], cuts[half] - begin)}
    # Each run was found whole somewhere; what was found inside a symbol may be a part of it.
    longest: list[tuple[int, int, int]] = []
    for period, start, end in sorted(found, key=lambda r: (r[0], r[1], -r[2])):
        if not longest or longest[-1][2] != period or end > sum(longest[-1][:2]):
            longest.append((start, end - start, period))
    return sorted(longest, key=lambda r: (r[0], r[2]))


def repetitive_stretches(part: Words) -> list[tuple[int, int, int]]:
    """``(text, first word, end)`` of stretches that can hold runs; words count from the
    start of the slice. In a run of L words each pair of neighbours comes back within L/4
    words, so stretches are cut at pairs that don't, until all pairs left do."""
    hashes, counts = part.hashes(), np.diff(part.bounds)
    text = np.repeat(np.arange(len(counts)), counts)
    if len(hashes) < LEAST_WORDS:
        return []
    pairs = mix(hashes[:-1] * np.uint64(0x9E3779B97F4A7C15) + hashes[1:], 1) + text[:-1].astype(np.uint64)
    order = np.argsort(pairs, kind="stable")
    gap = np.where((pairs[order[1:]] == pairs[order[:-1]]) & (text[order[1:]] == text[order[:-1]]), order[1:] - order[:-1], len(text))
    near = np.full(len(pairs), len(text))
    near[order[1:]] = gap
    near[order[:-1]] = np.minimum(near[order[:-1]], gap)
    left = np.flatnonzero((near < len(text)) & (text[1:] == text[:-1]))
    while len(left):
        begins = np.flatnonzero(np.concatenate([[True], (np.diff(left) > 1) | (np.diff(text[left]) > 0)]))
        sizes = np.diff(np.append(begins, len(left))) + 1
        size = np.repeat(sizes, sizes - 1)
        good = (size >= LEAST_WORDS) & (near[left] * LEAST_REPEATS <= size)
        if good.all():
            return [(int(text[left[b]]), int(left[b]), int(left[b] + s)) for b, s in zip(begins, sizes)]
        left = left[good]
    return []


def _run_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    runs_type = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
    for batch in batches:
        for part in words(batch.column(1)):
            runs: list[list] = [[] for _ in range(part.last - part.first)]
            for text, begin, end in repetitive_stretches(part):
                numbers: dict[bytes, int] = {}
                stretch = part.data[part.starts[begin] : part.ends[end - 1]].tobytes()
                sequence = [numbers.setdefault(w, len(numbers)) for w in stretch.split()]
                offset = begin - int(part.bounds[text])
                runs[text] += [(start + offset, length, period) for start, length, period in runs_of(sequence)]
            collapsed = []
            for k, found in enumerate(runs):
                kept = part.data[part.cuts[k] : part.cuts[k + 1]].tobytes().split()
                if found:
                    keep = np.ones(len(kept), bool)
                    for start, length, period in found:
                        keep[start + period : start + length] = False
                    kept = [kept[i] for i in np.flatnonzero(keep)]
                collapsed.append(b" ".join(kept))
            rows = [[{"start": s, "length": n, "period": p} for s, n, p in found] for found in runs]
            ids = batch.column(0).slice(part.first, part.last - part.first)
            yield pa.RecordBatch.from_arrays([ids, pa.array(rows, runs_type), pa.array(collapsed, pa.binary()).cast(pa.string())], names=["doc_id", "runs", "collapsed"])


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, runs, collapsed)`` for every row of ``docs``.

    ``runs`` lists ``(start, length, period)`` in words, by start, then period: the longest
    stretches in which words ``period`` apart are identical, case included, with at least
    four periods and six words. ``collapsed`` is the text with one period left of each run and
    one space between words. Null and empty texts have no runs and collapse to an empty text.
    Ids of any type, also missing or repeated ones, are passed on. Other columns are not read.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    id_type = docs.schema[id_col].dataType.simpleString()
    return texts.mapInArrow(_run_batches, f"doc_id {id_type}, runs array<struct<start: long, length: long, period: long>>, collapsed string")

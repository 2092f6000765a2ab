"""Long passages that occur more than once, found by sorting suffixes.

Sorting every suffix of a large corpus is not needed to find repeats of ``length`` bytes.
Every window of that length contains an anchor: the place where the hash of the next
``SEED`` bytes is least. Equal windows have their anchor at the same offset, so only
suffixes that begin at anchors, and whose seed occurs twice at all, can be in a repeat.

These suffixes are sorted deep-shallow: multikey quicksort by the first ``SHALLOW`` bytes,
then, for suffixes still equal, a blind trie, which looks at single bytes on the way down
and compares each suffix in full just once. Neighbours in the order share the longest
prefixes; the bytes before the anchors are compared to extend matches to the left.

The suffixes of a seed are one group, sorted in one task. A group of more than ``MOST_SORTED``
is first split as quicksort splits: by more of the bytes that a match must have in common,
which deals it over all tasks. Parts that are equal throughout need no sorting, only their
number; one of each goes on with the rest, until every group is small enough to sort.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.words import mix, rolling, text_bytes
from tessera.session import materialize

SEED, SHALLOW = 128, 16
#: Different surroundings that one task sorts together; larger groups are split.
MOST_SORTED = 2000
#: Into so many parts.
PARTS = 8


def _window_least(values: np.ndarray, width: int, worst) -> np.ndarray:
    """The least of every ``width`` neighbouring values, from running minima of blocks."""
    blocks = np.full(-(-len(values) // width) * width, worst, values.dtype)
    blocks[: len(values)] = values
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    behind = np.minimum.accumulate(blocks, axis=1).ravel()
    return np.minimum(ahead[: len(values) - width + 1], behind[width - 1 : len(values)])


def anchors(seeds: np.ndarray, length: int) -> np.ndarray:
    """Places whose seed hash is the least in some window of ``length`` bytes around them."""
    width = length - SEED + 1
    top = np.uint64(2**64 - 1)
    least = _window_least(seeds, width, top)
    # A place is chosen if the largest of the minima of its windows is its own hash.
    edge = np.full(width - 1, top)
    largest = top - _window_least(np.concatenate([edge, top - least, edge]), width, top)
    return np.flatnonzero(seeds == largest)


def _anchor_batches(length: int):
    names = ["id", "check", "place", "seed", "around", "before", "after"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column(2))
            long = np.flatnonzero(np.diff(offsets) >= length)
            parts = []
            for k in long:
                text = data[offsets[k] : offsets[k + 1]]
                hashes = rolling(text)
                begin = np.arange(len(text) - SEED + 1)
                seeds = hashes(begin, begin + SEED)
                at = anchors(seeds, length)
                before, after = np.minimum(at, length - SEED), np.minimum(len(text) - at, length)
                around = mix(hashes(at - before, at + after) ^ (before.astype(np.uint64) << np.uint64(40)))
                parts.append((np.full(len(at), k), at, seeds[at], around, before, after))
            if parts:
                row, at, seeds, around, before, after = map(np.concatenate, zip(*parts))
                columns = [batch.column(0).take(pa.array(row)), batch.column(1).take(pa.array(row)), at.astype(np.int32), seeds.view(np.int64), around.view(np.int64), before.astype(np.int16), after.astype(np.int16)]
                yield pa.RecordBatch.from_arrays([pa.array(c) if isinstance(c, np.ndarray) else c for c in columns], names=names)

    return run


def _common(x: bytes, y: bytes) -> int:
    """Length of the common prefix."""
    low, high = 0, min(len(x), len(y))
    if x[:high] == y[:high]:
        return high
    while low < high - 1:
        middle = (low + high) // 2
        if x[low:middle] == y[low:middle]:
            low = middle
        else:
            high = middle
    return low


class BlindTrie:
    """Orders strings by the bytes at which they part; a leaf lists equal strings."""

    def __init__(self, strings: list[bytes]):
        self.strings, self.root = strings, None

    def _byte(self, k: int, depth: int) -> int:
        return self.strings[k][depth] if depth < len(self.strings[k]) else -1

    def add(self, k: int) -> None:
        node = self.root
        if node is None:
            self.root = [k]
            return
        while isinstance(node, tuple):
            node = node[1].get(self._byte(k, node[0])) or next(iter(node[1].values()))
        other = node[0]
        depth = _common(self.strings[k], self.strings[other])
        if depth == len(self.strings[k]) == len(self.strings[other]):
            node.append(k)
            return
        above, node = None, self.root
        while isinstance(node, tuple) and node[0] < depth:
            above, node = node, node[1][self._byte(k, node[0])]
        if isinstance(node, tuple) and node[0] == depth:
            node[1][self._byte(k, depth)] = [k]
            return
        split = (depth, {self._byte(k, depth): [k], self._byte(other, depth): node})
        if above is None:
            self.root = split
        else:
            above[1][self._byte(k, above[0])] = split

    def ordered(self) -> tuple[list[int], list[int]]:
        """The strings in order, and the common prefix of each with the one before it."""
        order, shared, waiting = [], [], [(0, self.root)]
        while waiting:
            depth, node = waiting.pop()
            if isinstance(node, tuple):
                children = [node[1][c] for c in sorted(node[1])]
                waiting += [(node[0], c) for c in children[:0:-1]] + [(depth, children[0])]
            else:
                order += node
                shared += [depth] + [len(self.strings[node[0]])] * (len(node) - 1)
        return order, shared


def sort_suffixes(suffixes: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Order of ``suffixes``, and the prefix each shares with the one before it; shared
    prefixes shorter than ``SHALLOW`` count as 0."""
    heads = np.frombuffer(b"".join(s[:SHALLOW].ljust(SHALLOW, b"\0") for s in suffixes), ">u8").astype(np.uint64).reshape(-1, SHALLOW // 8)
    order, shared, waiting = [], [], [(np.arange(len(suffixes)), 0)]
    while waiting:
        group, column = waiting.pop()
        if len(group) > 1 and column < heads.shape[1]:
            keys = heads[group, column]
            pivot = keys[len(keys) // 2]
            parts = (group[keys > pivot], column), (group[keys == pivot], column + 1), (group[keys < pivot], column)
            waiting += [p for p in parts if len(p[0])]
        elif len(group) > 1:
            trie = BlindTrie(suffixes)
            for k in group.tolist():
                trie.add(k)
            ranked, common = trie.ordered()
            order += ranked
            shared += [0, *common[1:]]
        else:
            order.append(int(group[0]))
            shared.append(0)
    return np.array(order), np.array(shared)


def repeated_around(before: list[bytes], after: list[bytes], length: int) -> list[tuple[int, int, int]]:
    """``(k, left, right)``: the bytes from ``left`` before anchor k to ``right`` after it,
    at least ``length`` in all, that another anchor has around it too."""
    order, shared = sort_suffixes(after)
    lefts, _ = sort_suffixes([b[::-1] for b in before])
    rank = np.empty(len(order), np.int64)
    rank[lefts] = np.arange(len(lefts))
    backwards = np.empty((len(before), max(map(len, before), default=0) + 1), np.int32)
    for k, b in enumerate(before):
        backwards[k, : len(b)] = np.frombuffer(b, np.uint8)[::-1]
        # What lies beyond is the anchor's own, so that every two rows differ somewhere.
        backwards[k, len(b) :] = -1 - rank[k]
    sizes = np.array([len(b) for b in before])
    # All matches of an anchor hold the anchor, so together they are one run of bytes.
    lefts, rights = np.zeros(len(before), np.int64), np.zeros(len(before), np.int64)
    for right in np.unique(shared[shared >= SEED]):
        # Suffixes that share ``right`` bytes stand together, and groups in which that is the
        # least are new; in each, the one most alike from behind decides.
        together = np.cumsum(shared < right)
        often = np.flatnonzero((np.bincount(together, shared == right) > 0)[together])
        members = order[often]
        line = np.lexsort((rank[members], together[often]))
        members, group = members[line], together[often][line]
        differ = backwards[members[1:]] != backwards[members[:-1]]
        left = np.minimum(differ.argmax(axis=1), np.minimum(sizes[members[1:]], sizes[members[:-1]]))
        left = np.where(group[1:] == group[:-1], left, -length)
        best = np.maximum(np.concatenate([[-length], left]), np.concatenate([left, [-length]]))
        enough = best + right >= length
        lefts[members[enough]] = np.maximum(lefts[members[enough]], best[enough])
        rights[members[enough]] = right
    return [(int(k), int(lefts[k]), int(rights[k])) for k in np.flatnonzero(rights)]


def _context_batches(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            data, offsets = text_bytes(batch.column(0))
            for k, places in enumerate(batch.column(1).to_pylist()):
                text = data[offsets[k] : offsets[k + 1]].tobytes()
                rows += [(p["seed"], p["around"], text[max(0, p["place"] - length + SEED) : p["place"]], text[p["place"] : p["place"] + length], p["crowded"]) for p in places]
            columns = zip(*rows) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.bool_()))], names=["seed", "around", "left", "right", "crowded"])

    return run


def _match_batches(length: int):
    def matched(rows: list[tuple]) -> pa.RecordBatch:
        # The same surroundings may be in several groups, and must not match themselves.
        rows = list({r[1:3]: r for r in rows}.values())
        found = repeated_around([r[3] for r in rows], [r[4] for r in rows], length)
        columns = zip(*((rows[k][1], rows[k][2], left, right) for k, left, right in found)) if found else [[]] * 4
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int32(), pa.int32()))], names=["seed", "around", "before", "after"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[tuple] = []
        for batch in batches:
            waiting += zip(*(c.to_pylist() for c in batch.columns))
            # Rows come sorted by group; the last group may go on in the next batch.
            cut = next((k for k in range(len(waiting), 0, -1) if waiting[k - 1][0] != waiting[-1][0]), 0)
            if cut:
                yield matched(waiting[:cut])
                waiting = waiting[cut:]
        if waiting:
            yield matched(waiting)

    return run


def _part_batches(length: int):
    """Parts of the windows around each anchor, by how many bytes they have before it: from
    ``low`` to ``high``. ``core`` hashes the bytes that all windows of a part hold, ``whole``
    those that any of them holds."""
    names = ["seed", "around", "low", "high", "core", "whole"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(k, 500) for b in batches for k in range(0, b.num_rows, 500)):
            found = []
            arounds = batch.column(1).to_numpy().view(np.uint64)
            for k, (left, right, low, high) in enumerate(zip(*(batch.column(c).to_pylist() for c in range(2, 6)))):
                hashes = rolling(np.frombuffer(left + right, np.uint8))
                begin = np.arange(len(left) + len(right) - SEED + 1)
                seeds = hashes(begin, begin + SEED)
                # Windows with a lesser seed are found at that seed's anchor.
                own = len(left) - np.flatnonzero(_window_least(seeds, length - SEED + 1, np.uint64(2**64 - 1)) == seeds[len(left)])
                edges = np.unique(low + (high + 1 - low) * np.arange(PARTS + 1) // PARTS)
                lows, highs = edges[:-1], edges[1:] - 1
                some = (lows <= own.max(initial=-1)) & (highs >= own.min(initial=length)) & (lows <= len(left)) & (length - highs <= len(right))
                lows, highs = lows[some], highs[some]
                core = hashes(len(left) - lows, len(left) + length - highs)
                full = (highs <= len(left)) & (length - lows <= len(right))
                # Where the text ends within a part, no other text is equal throughout.
                whole = np.full(len(lows), arounds[k])
                whole[full] = hashes(len(left) - highs[full], len(left) + length - lows[full])
                found.append((np.full(len(lows), k), lows, highs, mix(core ^ (lows.astype(np.uint64) << np.uint64(40))), whole))
            row, low, high, core, whole = map(np.concatenate, zip(*found))
            columns = [batch.column(c).take(pa.array(row)) for c in (0, 1)] + [pa.array(c) for c in (low.astype(np.int16), high.astype(np.int16), core.view(np.int64), whole.view(np.int64))]
            yield pa.RecordBatch.from_arrays(columns, names=names)

    return run


def _matches(contexts: DataFrame, length: int) -> DataFrame:
    """How far around each anchor another one has the same bytes, at least ``length`` in all.

    Rows of ``contexts`` are distinct; ``crowded`` marks those of groups too large to sort.
    Every round splits such groups; counts are combined before they are shuffled, so no task
    holds a whole group. A part of one window is equal throughout, so rounds come to an end.
    """
    columns = ["group", "seed", "around", "left", "right"]
    contexts = contexts.withColumn("group", F.col("seed"))
    small, equal, waiting = [contexts.where("not crowded").select(columns)], [], contexts.where("crowded")
    every, waiting = waiting.select("seed", "around", "left", "right"), waiting.withColumns({"low": F.lit(0), "high": F.lit(length - SEED)})
    while waiting.take(1):
        parts = waiting.select("seed", "around", "left", "right", "low", "high").mapInArrow(_part_batches(length), "seed long, around long, low short, high short, core long, whole long")
        parts = materialize(parts, "parts")
        kinds = parts.groupBy("core", "whole").agg(F.count("*").alias("n"), *(F.min(c).alias(c) for c in ("seed", "around", "low", "high")))
        # Stored first, so that Spark can split the joins at parts which very many places share.
        kinds = materialize(kinds, "kinds")
        common = parts.join(kinds.where("n > 1").select("core", "whole"), ["core", "whole"])
        equal.append(common.select("seed", "around", F.col("high").cast("int").alias("before"), (length - F.col("low")).cast("int").alias("after")))
        unsettled = kinds.groupBy("core").agg(F.count("*").alias("kinds"), F.min("n").alias("least")).where("kinds > 1 and least = 1")
        unsettled = materialize(unsettled.select("core", (F.col("kinds") > MOST_SORTED).alias("crowded")), "unsettled")
        heads = kinds.join(unsettled, "core").select(F.col("core").alias("group"), "seed", "around", "low", "high", "crowded")
        split = materialize(heads.join(every, ["seed", "around"]), "split")
        small.append(split.where("not crowded").select(columns))
        waiting = split.where("crowded")
    # Sorting is costly for its bytes: a fixed number of tasks, which Spark won't merge.
    tasks = int(contexts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = reduce(DataFrame.unionByName, small).repartition(tasks, "group").sortWithinPartitions("group")
    matches = ordered.mapInArrow(_match_batches(length), "seed long, around long, before int, after int")
    # All matches of an anchor hold the anchor, so together they are one run of bytes.
    return reduce(DataFrame.unionByName, equal, matches).groupBy("seed", "around").agg(F.max("before").alias("before"), F.max("after").alias("after"))


def _cut_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    spans_type = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
    for batch in (b.slice(k, 500) for b in batches for k in range(0, b.num_rows, 500)):
        data, offsets = text_bytes(batch.column(1))
        kept, spans = [], []
        for k, found in enumerate(batch.column(2).to_pylist()):
            text, merged = data[offsets[k] : offsets[k + 1]].tobytes(), []
            for start, end in sorted((s["start"], s["end"]) for s in found or ()):
                if merged and start <= merged[-1]["end"]:
                    merged[-1]["end"] = max(end, merged[-1]["end"])
                else:
                    merged.append({"start": start, "end": end})
            edges = [0, *(x for s in merged for x in (s["start"], s["end"])), len(text)]
            kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
            spans.append(merged)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.diff(offsets)), pa.array(kept, pa.binary()), pa.array(spans, spans_type)], names=["doc_id", "n_bytes", "kept", "removed"])


def cut_repeats(docs: DataFrame, length: int = 400, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, n_bytes, kept, removed)`` for every row of ``docs``.

    ``removed`` lists the runs of bytes (of the UTF-8 text) covered by strings of ``length``
    bytes that also start at another place, in the same text or any other; ``kept`` is the
    rest. All occurrences are removed, judged on the texts as given. Null texts are empty.
    A repeated row repeats its whole text. Ids may be of any type and may be missing. Other
    columns are not read. ``length`` must be above ``SEED``.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    texts = docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(F.col(id_col), text).alias("id"), F.crc32(text).alias("check"), text.alias("text"))
    schema = "id long, check long, place int, seed long, around long, before short, after short"
    found = materialize(texts.select("id", "check", "text").mapInArrow(_anchor_batches(length), schema), "anchors")
    # Stored first, so that Spark can split the join at seeds which very many places share.
    often = materialize(found.groupBy("seed").agg(F.count("*").alias("n")).where("n > 1").select("seed"), "common-seeds")
    shared = materialize(found.join(often, "seed"), "shared-anchors")

    # Anchors with all of their surroundings in common are one variant of the seed.
    variants = shared.groupBy("seed", "around").agg(F.count("*").alias("n"), F.min(F.struct("id", "check", "place")).alias("head"))
    variants = materialize(variants, "variants")
    open_seeds = materialize(variants.groupBy("seed").agg(F.count("*").alias("n"), F.min("n").alias("least")).where("n > 1 and least = 1").select("seed", (F.col("n") > MOST_SORTED).alias("crowded")), "open-seeds")
    heads = variants.join(open_seeds, "seed").select("head.id", "head.check", F.struct("head.place", "seed", "around", "crowded").alias("at"))
    heads = heads.groupBy("id", "check").agg(F.collect_list("at").alias("places"))
    contexts = texts.join(heads.hint("shuffle_hash"), ["id", "check"]).select("text", "places").mapInArrow(_context_batches(length), "seed long, around long, left binary, right binary, crowded boolean")
    matches = _matches(materialize(contexts, "contexts"), length)

    # A variant that occurs twice is repeated as a whole; the others as far as they match.
    whole = shared.join(variants.where("n > 1").select("seed", "around"), ["seed", "around"], "left_semi").where(F.col("before") + F.col("after") >= length)
    partly = shared.select("seed", "around", "id", "check", "place").join(matches, ["seed", "around"])
    spans = whole.select("id", "check", "place", "before", "after").unionByName(partly.select("id", "check", "place", "before", "after"))
    spans = spans.select("id", "check", F.struct((F.col("place") - F.col("before")).cast("int").alias("start"), (F.col("place") + F.col("after")).cast("int").alias("end")).alias("span"))
    spans = materialize(spans.groupBy("id", "check").agg(F.collect_set("span").alias("spans")), "spans")
    cut = texts.join(spans.hint("shuffle_hash"), ["id", "check"], "left").select("doc_id", "text", "spans")
    id_type = docs.schema[id_col].dataType.simpleString()
    return cut.mapInArrow(_cut_batches, f"doc_id {id_type}, n_bytes long, kept binary, removed array<struct<start: int, end: int>>")

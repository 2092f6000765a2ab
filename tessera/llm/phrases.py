"""Phrases whose words stand together far more often than apart.

Counting every phrase of a corpus would shuffle about as much text as there is. Two steps leave
most of it out, without losing a count. First all words and pairs of neighbours are counted; a
phrase can't be more frequent than the pairs in it, so longer ones are only followed through
frequent pairs. Then pointers to the places where longer phrases start are sorted by multikey
quicksort, which splits them by one word at a time: the pointers equal to the pivot in every
word are one phrase, and their number is its count. Each task first sorts its own pointers and
passes on one for equal ones. These are routed by their first three words, so that a frequent
word or pair spreads over many tasks, and sorted again; partitions that are too small for a
frequent phrase are given up at once. Pointers hold the numbers of words and pairs, each of
which is spelled out only once, by one of the blocks that hold it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.packs import PACK, beside, counted, dealt, found, groups, in_blocks, pack, pack_keys, packed, summed, unpack, unpack_keys
from tessera.llm.words import mix, words
from tessera.session import materialize

#: Phrases don't go on over these; within a piece, spaces and tabs part words.
BREAKS = b".,;:!?\n\x0b\x0c\r"
LONGEST = 4
#: Keys or pointers that a task holds before it passes them on.
AT_ONCE = 2_000_000
#: Partitions of pointers up to this size are sorted in one step.
SMALL = 4096

_ODD = np.uint64(0x9E3779B97F4A7C15)


class _Piecewise:
    """Keys of the words in a slice of texts, which differ by language, and which of the
    words have a next one in the same piece."""

    def __init__(self, part, languages: np.ndarray):
        is_break = np.zeros(256, bool)
        is_break[list(BREAKS)] = True
        self.part, self.text = part, np.repeat(np.arange(part.first, part.last), np.diff(part.bounds))
        self.words = mix(part.hashes() ^ languages[self.text], 1)
        piece = np.cumsum(is_break[part.data], dtype=np.int32)[part.starts]
        self.joined = np.flatnonzero((self.text[1:] == self.text[:-1]) & (piece[1:] == piece[:-1]))
        self.pairs = mix(self.words[self.joined] * _ODD + self.words[self.joined + 1], 2)


def _language_keys(languages: pa.Array) -> np.ndarray:
    """A key for the language of every row."""
    names = languages.dictionary_encode()
    keys = [hash_name(name) for name in names.dictionary.to_pylist()]
    return mix(np.array(keys, np.uint64), 3)[np.asarray(names.indices)] if keys else np.zeros(0, np.uint64)


def hash_name(name: str) -> int:
    """A 64-bit number for a name, the same in every process."""
    value = len(name)
    for byte in name.encode():
        value = (value * 0x100000001B3 ^ byte) & (2**64 - 1)
    return value


def _key_batches(parts: int):
    """Every word, pair and language of a block once, with its count."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, weights, size, block = [], [], 0, None

        def passed_on():
            keys, counts = counted(np.concatenate(held))
            keys, counts = summed(np.concatenate([keys, *(k for k, _ in weights)]), np.concatenate([counts, *(n for _, n in weights)]))
            return packed(block, keys, counts, parts)

        for batch in batches:
            blocks = np.asarray(batch.column(0))
            edges = [0, *(np.flatnonzero(np.diff(blocks)) + 1), len(blocks)]
            for first, last in zip(edges, edges[1:]):
                if size and (size > AT_ONCE or block != blocks[first]):
                    yield passed_on()
                    held, weights, size = [], [], 0
                if first == last:
                    continue
                block, segment = int(blocks[first]), batch.slice(first, last - first)
                languages = _language_keys(segment.column(1))
                for part in words(segment.column(2), BREAKS + b" \t"):
                    pieces = _Piecewise(part, languages)
                    held += [pieces.words, pieces.pairs]
                    weights.append(summed(languages[part.first : part.last], np.diff(part.bounds)))
                    size += len(pieces.words) + len(pieces.pairs)
                    if size > AT_ONCE:
                        yield passed_on()
                        held, weights, size = [], [], 0
        if size:
            yield passed_on()

    return run


def _frequent_batches(least: int, parts: int):
    """For every block, which of its keys are frequent in all of the corpus, with totals. Their
    marks are twice a number of the key's own, and one more where the block must spell it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, rows in groups(batches):
            own = [unpack_keys([keys]) for _, keys, _ in rows]
            keys, totals = summed(np.concatenate(own), unpack([counts for _, _, counts in rows], np.int64))
            keys, totals = keys[totals >= least], totals[totals >= least]
            numbers, unspelled = np.arange(len(keys)) * parts + part, np.ones(len(keys), np.int64)
            out = []
            for (block, _, _), mine in zip(rows, own):
                at, there = found(keys, mine)
                at = at[there]
                if len(at):
                    out.append((block, pack_keys(keys[at]), pack(totals[at]), pack(2 * numbers[at] + unspelled[at])))
                    unspelled[at] = 0
            columns = zip(*out) if out else [[]] * 4
            types = pa.int64(), pa.binary(), pa.binary(), pa.binary()
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["block", "keys", "totals", "marks"])

    return run


def equal_prefixes(keys: np.ndarray, weights: np.ndarray, least: int, shortest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Multikey quicksort of the columns of ``keys``, which has a row for each depth.

    Returns one column, the depth and the total weight of each distinct prefix of at least
    ``shortest`` keys that weighs ``least`` or more.
    """
    depths = len(keys)
    columns, lengths, totals = [], [], []

    def keep(which, length, weight):
        if length >= shortest:
            columns.append(which)
            lengths.append(np.full(len(which), length))
            totals.append(weight)

    waiting = [(np.arange(keys.shape[1]), 0)]
    while waiting:
        group, depth = waiting.pop()
        if not len(group) or weights[group].sum() < least:
            continue
        if len(group) > SMALL:
            own = keys[depth, group]
            pivot = np.sort(own[:: len(own) // 9])[4]
            equal = group[own == pivot]
            weight = weights[equal].sum()
            waiting += [(group[own < pivot], depth), (group[own > pivot], depth)]
            if weight >= least:
                keep(equal[:1], depth + 1, np.array([weight]))
                if depth + 1 < depths:
                    waiting.append((equal, depth + 1))
            continue
        group = group[np.lexsort(keys[depth:, group][::-1])]
        new = np.arange(len(group)) == 0
        for length in range(depth + 1, depths + 1):
            own = keys[length - 1, group]
            new[1:] |= own[1:] != own[:-1]
            starts = np.flatnonzero(new)
            weight = np.add.reduceat(weights[group], starts)
            keep(group[starts[weight >= least]], length, weight[weight >= least])
    if not columns:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate(columns), np.concatenate(lengths), np.concatenate(totals)


_SPELLED = "lang string, phrase string, n long, number long"
_POINTERS = "part int, pairs binary, thirds binary, fourths binary, counts binary"


class _Frequent:
    """The frequent keys of one block."""

    def __init__(self, rows: list[tuple[bytes, bytes, bytes]]):
        keys, totals, marks = unpack_keys([r[0] for r in rows]), unpack([r[1] for r in rows], np.int64), unpack([r[2] for r in rows], np.int64)
        order = np.lexsort((-marks, keys))
        self.keys, first = np.unique(keys[order], return_index=True)
        self.totals, marks = totals[order][first], marks[order][first]
        self.numbers, self.unspelled = marks // 2, marks % 2 == 1

    def to_spell(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Those of ``keys`` that this block must spell and has not yet: one place in ``keys``
        for each, and its place here."""
        at, there = found(self.keys, keys)
        there &= self.unspelled[at] if len(self.keys) else False
        at, where = np.unique(at[there], return_index=True)
        self.unspelled[at] = False
        return np.flatnonzero(there)[where], at


class _Pointers:
    """Spelled words and pairs, and pointers to longer phrases, until they are passed on."""

    def __init__(self, parts: int):
        self.parts, self.spelled, self.pointers, self.size = parts, [], [], 0

    def spell(self, keys: np.ndarray, frequent: _Frequent, text) -> None:
        where, at = frequent.to_spell(keys)
        self.spelled += [(*text(k), n, number) for k, n, number in zip(where.tolist(), frequent.totals[at].tolist(), frequent.numbers[at].tolist())]

    def add(self, pieces: _Piecewise, names: list[str], frequent: _Frequent) -> None:
        part, joined = pieces.part, pieces.joined

        def text(first: int, last: int) -> tuple[str, str]:
            spelled = part.data[part.starts[first] : part.ends[last]].tobytes()
            return names[pieces.text[first]], b" ".join(spelled.lower().split()).decode()

        self.spell(pieces.words, frequent, lambda k: text(k, k))
        self.spell(pieces.pairs, frequent, lambda k: text(joined[k], joined[k] + 1))
        at, often = found(frequent.keys, pieces.pairs)
        first = joined[often]
        pair = np.zeros(len(pieces.words) + 3, np.int64)
        pair[first] = frequent.numbers[at[often]] + 1
        start = first[pair[first + 1] > 0]
        if len(start):
            number = lambda place: frequent.numbers[found(frequent.keys, pieces.words[place])[0]] + 1
            fourth = np.where(pair[start + 2] > 0, number(np.minimum(start + 3, len(pieces.words) - 1)), 0)
            self.pointers.append(np.stack([pair[start], number(start + 2), fourth]).astype(np.uint64))
            self.size += len(start)

    def passed_on(self) -> pa.RecordBatch:
        types = pa.string(), pa.string(), pa.int64(), pa.int64()
        columns = [pa.array(c, t) for c, t in zip(zip(*self.spelled) if self.spelled else [[]] * 4, types)]
        packs = []
        if self.size:
            keys = np.concatenate(self.pointers, axis=1)
            which, _, counts = equal_prefixes(keys, np.ones(self.size, np.int64), 1, len(keys))
            keys = keys[:, which]
            part = (mix(keys[0] * _ODD + keys[1], 4) % np.uint64(self.parts)).astype(np.int64)
            order = np.lexsort((keys[2], keys[1], keys[0], part))
            part, keys, counts = part[order], keys[:, order], counts[order]
            cuts = np.flatnonzero(np.diff(part, prepend=-1, append=-1))
            packs = [(int(part[a]), pack_keys(keys[0, a:b]), *(pack(x[a:b]) for x in (*keys[1:], counts))) for a, b in zip(cuts, cuts[1:])]
        self.spelled, self.pointers, self.size = [], [], 0
        more = [pa.array(c, t) for c, t in zip(zip(*packs) if packs else [[]] * 5, (pa.int32(), *[pa.binary()] * 4))]
        # Rows either spell or point; the columns of the other kind are null.
        n, m = len(columns[0]), len(more[0])
        columns = [pa.concat_arrays([c, pa.nulls(m, c.type)]) for c in columns] + [pa.concat_arrays([pa.nulls(n, c.type), c]) for c in more]
        return pa.RecordBatch.from_arrays(columns, names=["lang", "phrase", "n", "number", "part", "pairs", "thirds", "fourths", "counts"])


def _pointer_batches(parts: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pointers, block, frequent, waiting = _Pointers(parts), None, None, []
        for batch in batches:
            blocks, is_text = np.asarray(batch.column("block")), np.asarray(batch.column("keys").is_null())
            edges = [0, *(np.flatnonzero((np.diff(blocks) != 0) | (np.diff(is_text.astype(int)) != 0)) + 1), len(blocks)]
            for first, last in zip(edges, edges[1:]):
                if first == last:
                    continue
                if block != blocks[first]:
                    block, frequent, waiting = blocks[first], None, []
                segment = batch.slice(first, last - first)
                if not is_text[first]:
                    waiting += zip(*(segment.column(c).to_pylist() for c in ("keys", "totals", "marks")))
                    continue
                if frequent is None:
                    frequent, waiting = _Frequent(waiting), []
                languages, names = _language_keys(segment.column("lang")), segment.column("lang").to_pylist()
                pointers.spell(languages, frequent, lambda k: (names[k], ""))
                for part in words(segment.column("text"), BREAKS + b" \t"):
                    pointers.add(_Piecewise(part, languages), names, frequent)
                    if pointers.size > AT_ONCE // 2:
                        yield pointers.passed_on()
        yield pointers.passed_on()

    return run


def _phrase_batches(least: int):
    """Counts of the frequent phrases of three and four words in each part."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in groups(batches):
            keys = np.stack([unpack_keys([r[0] for r in rows]), *(unpack([r[k] for r in rows], np.uint64) for k in (1, 2))])
            which, lengths, counts = equal_prefixes(keys, unpack([r[3] for r in rows], np.int64), least, 2)
            real = (lengths == 2) | (keys[2, which] > 0)
            pair, third, fourth = keys[:, which[real]].astype(np.int64) - 1
            columns = [pa.array(pair), pa.array(third), pa.array(fourth, mask=lengths[real] == 2), pa.array(counts[real])]
            yield pa.RecordBatch.from_arrays(columns, names=["pair", "third", "fourth", "n"])

    return run


def phrase_counts(docs: DataFrame, least: int = 30, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """``(lang, phrase, n)``: all phrases of two to four words that occur ``least`` times or
    more in a language, the words that they consist of, and the empty phrase with the number
    of all words. Counts are exact, and overlapping occurrences count."""
    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    texts, parts = in_blocks(texts)
    texts = texts.select("block", "lang", "text")
    packs = dealt(texts.mapInArrow(_key_batches(parts), PACK), parts)
    frequent = materialize(packs.mapInArrow(_frequent_batches(least, parts), "block long, keys binary, totals binary, marks binary"), "frequent-pairs")
    pointed = materialize(beside(texts, frequent, parts).mapInArrow(_pointer_batches(parts), f"{_SPELLED}, {_POINTERS}"), "phrase-pointers")
    spelled = pointed.where("number is not null").select("number", "lang", "phrase", "n")
    longer = dealt(pointed.where("part is not null").select("part", "pairs", "thirds", "fourths", "counts"), parts)
    longer = longer.mapInArrow(_phrase_batches(least), "pair long, third long, fourth long, n long")
    word = lambda place: spelled.select(F.col("number").alias(place), F.col("phrase").alias(f"{place}_word"))
    longer = longer.join(spelled.select(F.col("number").alias("pair"), "lang", "phrase"), "pair").join(word("third"), "third").join(word("fourth"), "fourth", "left")
    longer = longer.select("lang", F.concat_ws(" ", "phrase", "third_word", "fourth_word").alias("phrase"), "n")
    return spelled.select("lang", "phrase", "n").unionByName(longer)


def collocations(docs: DataFrame, least: int = 30, top: int = 2000, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """``(lang, rank, phrase, a, l, r, n, score)``: the ``top`` phrases of every language.

    ``a`` is how often the phrase occurs. Cut in two, its sides occur ``l`` and ``r`` times;
    the score is 2,000,000 a / (l + r), rounded down, for the cut where that is least, so a
    phrase scores high if no part of it is common elsewhere. Phrases that mostly (80%) occur
    inside one longer phrase are left out in its favour. ``n`` counts all words.

    A null language is ``und``; null and empty texts hold no words; repeated rows count each
    time. Other columns are not read.
    """
    counts = materialize(phrase_counts(docs, least, text_col, lang_col), "phrase-counts")
    exact = lambda c: F.col(c).cast("decimal(38,0)")
    phrases = counts.where("phrase like '% %'").select("lang", "phrase", F.col("n").alias("a"), F.split("phrase", " ").alias("words"))
    cut = phrases.select("*", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    cut = cut.withColumns({"first": F.expr("array_join(slice(words, 1, k), ' ')"), "rest": F.expr("array_join(slice(words, k + 1, size(words)), ' ')")})
    cut = cut.join(counts.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")), ["lang", "first"])
    cut = cut.join(counts.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"])
    cut = cut.withColumn("score", F.expr("cast(cast(a as decimal(20,0)) * 2000000 div (cast(l as decimal(20,0)) + r) as long)"))
    scored = cut.groupBy("lang", "phrase").agg(F.first("a").alias("a"), F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    inner = phrases.where("size(words) > 2").withColumn("size", F.explode(F.expr("sequence(2, size(words) - 1)")))
    inner = inner.withColumn("at", F.explode(F.expr("sequence(1, size(words) - size + 1)")))
    inner = inner.groupBy("lang", F.expr("array_join(slice(words, at, size), ' ')").alias("phrase")).agg(F.max("a").alias("longer"))
    scored = scored.join(inner, ["lang", "phrase"], "left").where(F.col("longer").isNull() | (exact("longer") * 100 < exact("a") * 80))

    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase"))
    best = scored.withColumn("rank", place.cast("long")).where(F.col("rank") <= top)
    best = best.join(counts.where("phrase = ''").select("lang", "n"), "lang")
    return best.select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")

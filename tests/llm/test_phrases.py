"""Collocations against a plain count of every phrase."""

import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tessera.llm import packs, phrases

SCHEMA = "doc_id long, text string, lang string, phrase string, n string, block int"


def brute_collocations(rows, least=30, top=2000):
    counts, sizes = {}, Counter()
    for _, text, lang, *_ in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang] += len(words)
            counts.setdefault(lang, Counter()).update(tuple(words[i : i + k]) for k in (1, 2, 3, 4) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        often = {p: a for p, a in f.items() if a >= least and len(p) > 1}
        dropped = {p[i : i + k] for p, a in often.items() for k in range(2, len(p)) for i in range(len(p) - k + 1) if 100 * a >= 80 * f[p[i : i + k]]}
        found = []
        for p, a in often.items():
            if p not in dropped:
                score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, rank + 1, p.decode(), -a, l, r, sizes[lang], -score) for rank, (score, a, p, l, r) in enumerate(sorted(found)[:top])]
    return sorted(out)


def sample(rng, n):
    fixed = ["new york city", "a priori", "New\tYork", "ad hoc x y z", "é à", "a a a a a"]
    rows = [(None, None, "en"), (1, "", None), (1, " \t. ,\n", "en"), (2, "a", "")]
    for k in range(n):
        words = [rng.choice(fixed) if rng.random() < 0.3 else rng.choice("abcdefgh") + rng.choice(("", "", ".", ", ", "\r")) for _ in range(rng.randint(1, 60))]
        rows.append((k, rng.choice((" ", "  ")).join(words), rng.choice(("en", "en", "fr", None, ""))))
    return [(*r, "x", "y", 7) for r in rows + rows[:5]]


def test_prefixes_equal_plain_counts():
    rng = np.random.default_rng(1)
    for n in (0, 1, 50, 30_000):
        keys, weights = rng.integers(0, 12, (3, n)).astype(np.uint64), rng.integers(1, 4, n)
        want = Counter()
        for column, weight in zip(keys.T.tolist(), weights.tolist()):
            want.update({tuple(column[:k]): weight for k in (1, 2, 3)})
        for least, shortest in ((1, 3), (40, 1)):
            which, lengths, totals = phrases.equal_prefixes(keys, weights, least, shortest)
            got = {tuple(keys[:k, c].tolist()): t for c, k, t in zip(which, lengths, totals)}
            assert got == {p: t for p, t in want.items() if t >= least and len(p) >= shortest} and len(got) == len(which)


def test_collocations_equal_brute_force(spark, monkeypatch):
    rows = sample(random.Random(2), 900)
    table = spark.createDataFrame(rows, SCHEMA)
    want = brute_collocations(rows)
    assert len(want) > 50
    assert sorted(map(tuple, phrases.collocations(table).collect())) == want
    assert sorted(map(tuple, phrases.collocations(table.repartition(5), least=9, top=7).collect())) == brute_collocations(rows, 9, 7)
    assert phrases.collocations(table.limit(0)).collect() == []


def test_blocks_stay_small_in_a_large_partition(spark, monkeypatch):
    monkeypatch.setattr(packs, "BLOCK_BYTES", 1000)
    docs = spark.range(0, 400, 1, 1).select(F.lit("en").alias("lang"), F.repeat(F.lit("one two "), 5).alias("text"))
    blocks, _ = packs.in_blocks(docs)
    assert {r["count"] for r in blocks.groupBy("block").count().collect()} == {25}
    got = {r.phrase: r.n for r in phrases.phrase_counts(docs).collect()}
    assert got["one two"] == 2000 and got["one two one two"] == 1600 and got[""] == 4000

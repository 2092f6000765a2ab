"""Periodic runs against a search over all periods."""

import random
import re

from tessera.llm.periodic import periodic_runs, repair, runs_of

SCHEMA = "doc_id string, text string, runs string, collapsed int"


def brute_runs(words):
    found, n = [], len(words)
    for period in range(1, n // 4 + 1):
        start = 0
        while start + period < n:
            end = start
            while end + period < n and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            long = length >= max(6, 4 * period)
            if long and not any(all(words[i] == words[i + q] for i in range(start, start + length - q)) for q in range(1, period)):
                found.append((start, length, period))
            start = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def stutter(rng, letters):
    out = []
    while len(out) < 60:
        phrase = [rng.choice(letters) for _ in range(rng.randint(1, 6))]
        out += phrase * rng.choice((1, 1, 3, 4, 5, 9)) + phrase[: rng.randint(0, len(phrase))]
    return out


def test_grammar_restores_the_sequence():
    rng = random.Random(1)
    for _ in range(50):
        sequence = [rng.randint(0, 3) for _ in range(rng.randint(0, 200))]
        top, rules = repair(sequence)

        def spell(symbol):
            return [x for side in rules[symbol] for x in spell(side)] if symbol in rules else [symbol]

        assert [x for symbol in top for x in spell(symbol)] == sequence
        pairs = list(zip(top[::2], top[1::2]))
        assert len(set(pairs)) == len(pairs)


def test_runs_equal_brute_force():
    rng = random.Random(2)
    for _ in range(400):
        words = stutter(rng, range(rng.choice((1, 2, 3, 9))))
        assert runs_of(words) == brute_runs(words), words


def test_long_runs_stay_cheap():
    assert runs_of([0] * 200_000) == [(0, 200_000, 1)]
    assert runs_of(list(range(1000)) * 50 + [7]) == [(0, 50_000, 1000)]


def test_documents(spark):
    rng = random.Random(3)
    texts = [None, "", " \t\n", "one", "a a a a a", "a a a a a a", "A a A a A a A a", "é é  é é é é é"]
    texts += ["\n ".join(rng.choice(("x", "Y", "ünter", "b,c")) for _ in range(8)) + "  " + " ".join(map(str, stutter(rng, "abcde"))) for _ in range(60)]
    rows = [(None if k == 3 else f"d{k}", text, "clash", 1) for k, text in enumerate(texts)] + [("d5", texts[5], "clash", 1)]
    got = periodic_runs(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id or "") for r in got) == sorted((r[0] or "") for r in rows)
    for r in got:
        words = re.findall(r"[^\x20\x09-\x0D]+", (texts[int(r.doc_id[1:])] if r.doc_id else texts[3]) or "")
        want = brute_runs(words)
        dropped = {i for start, length, period in want for i in range(start + period, start + length)}
        assert [tuple(x) for x in r.runs] == want
        assert r.collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)
    assert periodic_runs(spark.createDataFrame([], SCHEMA)).collect() == []

"""Near duplicates, benchmark passages, repeats and neighbours against brute force."""

import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tessera.llm import decontaminate, minhash, neighbours, repeats
from tessera.llm.components import connected_components

SCHEMA = "doc_id long, text string, component_id string, score double"


def prose(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 8))) for _ in range(n)]


def rows(texts):
    # The last two columns clash with names that the operators return or use.
    return [(k, t, "x", None) for k, t in enumerate(texts)]


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def edited(rng, words, n):
    words = list(words)
    for k in rng.sample(range(len(words)), n):
        words[k] = "edited"
    return words


def test_components_of_a_long_chain(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, 101), (7, 7), (None, 3)]
    got = {r.id: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {k: 0 for k in range(41)} | {100: 100, 101: 100}


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(1)
    base = [prose(rng, n) for n in (60, 200, 200)]
    texts = [None, "", " \t\n", "one", "ONE", "two words", " ".join(prose(rng, 9000))]
    for words in base:
        texts += [" ".join(edited(rng, words, rng.randint(0, 8))) for _ in range(12)] + [" ".join(words).upper()] * 2
    got = {r.doc_id: r for r in minhash.near_duplicates(spark.createDataFrame(rows(texts), SCHEMA), shingle_size=3, percent=85).collect()}
    sets = []
    for t in texts:
        w = words_of(t)
        sets.append({tuple(w[k : k + 3]) for k in range(max(1, len(w) - 2))} if w else set())
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 85 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    assert [got[k].n_shingles for k in range(len(texts))] == [len(s) for s in sets]
    assert [got[k].component_id for k in range(len(texts))] == group
    assert all(r.kept == (r.doc_id == r.component_id) for r in got.values())


def test_near_duplicates_of_nothing(spark):
    assert minhash.near_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []


def test_benchmark_passages(spark):
    rng = random.Random(2)
    items = [(k, " ".join(prose(rng, n))) for k, n in enumerate((12, 40, 60))] + [(8, None), (9, "too short")]
    around = lambda middle: " ".join([*prose(rng, 300), middle, *prose(rng, 50)])
    long = items[2][1].split()
    texts = [
        around(items[0][1]), around(items[1][1].upper() + "!"), around(" ".join([*long[:30], "edited", *long[31:]])),
        around(" ".join(edited(rng, long, 20))), around("too short"), around(""), None, "", items[1][1],
    ]
    docs = spark.createDataFrame(rows(texts), SCHEMA)
    found = decontaminate.benchmark_matches(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(0, 0), (1, 1), (2, 2), (8, 1), (4, 9)}
    assert {r.doc_id: r.first_word for r in found}[0] == 300
    assert {r.doc_id: (r.first_word, r.n_words) for r in found}[4] == (300, 2)
    # A short item alone; a text that is only its first word doesn't hold it.
    few = spark.createDataFrame(rows(["say Too short, too short.", "too", "short too", None]), SCHEMA)
    short = decontaminate.benchmark_matches(few, spark.createDataFrame([(9, "too short"), (10, "")], "item_id long, text string"))
    assert [tuple(r) for r in short.collect()] == [(0, 9, 1.0, 1, 2)]
    none = spark.createDataFrame([], "item_id long, text string")
    assert decontaminate.benchmark_matches(docs, none).collect() == []


def test_long_benchmark_items_take_several_passes(spark, monkeypatch):
    rng = random.Random(7)
    items = [(k, " ".join(prose(rng, 1200 if k == 5 else 60))) for k in range(30)]
    docs = spark.createDataFrame(rows([text for _, text in items]), SCHEMA)
    passes, search = [], decontaminate._search
    monkeypatch.setattr(decontaminate, "BYTES_PER_PASS", 2000, raising=False)
    monkeypatch.setattr(decontaminate, "_search", lambda part, least: passes.append(part) or search(part, least))
    found = decontaminate.benchmark_matches(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(k, k) for k in range(30)]
    assert all(len(part) == 1 or sum(len(text) for _, text in part) <= 2000 for part in passes)
    assert sorted(k for part in passes for k, _ in part) == list(range(30))


def test_repeats_equal_brute_force(spark):
    rng = random.Random(3)
    passage = " ".join(prose(rng, 120))
    texts = [None, "", "short", "short"]
    texts += [" ".join(prose(rng, 40)) + passage[a:b] + " ".join(prose(rng, 40)) for a, b in ((0, 400), (0, 600), (100, 500), (1, 401), (50, 449))]
    texts += [passage, passage, "ab" * 450, "é" * 500, " ".join(prose(rng, 200))]
    check_repeats(spark, texts)


def check_repeats(spark, texts):
    got = {r.doc_id: r for r in repeats.cut_repeats(spark.createDataFrame(rows(texts), SCHEMA)).collect()}
    data = [(t or "").encode() for t in texts]
    seen = Counter(hash(t[k : k + 400]) for t in data for k in range(len(t) - 399))
    for k, t in enumerate(data):
        covered = np.zeros(len(t), bool)
        for i in range(len(t) - 399):
            if seen[hash(t[i : i + 400])] > 1:
                covered[i : i + 400] = True
        assert got[k].kept == bytes(np.frombuffer(t, np.uint8)[~covered]), k
        assert sum(s.end - s.start for s in got[k].removed) == covered.sum()


def test_passage_amid_very_many_different_texts(spark, monkeypatch):
    rng = random.Random(6)
    passage = " ".join(prose(rng, 90))
    assert len(passage) > 450
    # Nearly every copy has surroundings of its own; some share a little more or less.
    sides = [" ".join(prose(rng, 8)) for _ in range(40)]
    texts = [" ".join([*prose(rng, 8), rng.choice(sides), passage[rng.choice((0, 0, 0, 90)) :], rng.choice(sides), *prose(rng, 8)]) for _ in range(2600)]
    match_batches = repeats._match_batches

    def bounded(length):
        match = match_batches(length)

        def run(batches):
            sizes = {}

            def counted():
                for batch in batches:
                    for seed in batch.column(0).to_pylist():
                        sizes[seed] = sizes.get(seed, 0) + 1
                        assert sizes[seed] <= 2000, "too many surroundings of one seed in a task"
                    yield batch

            yield from match(counted())

        return run

    monkeypatch.setattr(repeats, "_match_batches", bounded)
    check_repeats(spark, texts)


def test_groups_split_down_to_single_windows(spark, monkeypatch):
    rng = random.Random(8)
    passage = " ".join(prose(rng, 130))
    texts = [passage[:500], passage[20:], None, ""]
    for _ in range(150):
        start = rng.choice((0, 0, 3, 40, rng.randint(0, 200)))
        texts.append(rng.choice(("", "a ", " ".join(prose(rng, 30)))) + passage[start : start + rng.choice((399, 400, 401, 430, 700))] + " ".join(prose(rng, rng.choice((1, 30)))))
    monkeypatch.setattr(repeats, "MOST_SORTED", 3)
    check_repeats(spark, texts)


def test_repeats_of_texts_with_names_as_ids(spark):
    text = " ".join(prose(random.Random(9), 90))
    docs = spark.createDataFrame([("urn:a", text), ("urn:b", text + " more"), (None, text), ("urn:c", "short")], "doc_id string, text string")
    got = sorted((r.doc_id or "", bytes(r.kept)) for r in repeats.cut_repeats(docs).collect())
    assert got == [("", b""), ("urn:a", b""), ("urn:b", b" more"), ("urn:c", b"short")]


def test_nearest_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(300, 24)).astype(np.float32)
    vectors[100:200] = vectors[7]
    # Vectors that take no part: null, zero, with a null, with an infinite component.
    odd = [(500, None), (501, [0.0] * 24), (502, [None, *[1.0] * 23]), (503, [float("inf"), *[1.0] * 23])]
    table = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(vectors)] + odd + [(0, vectors[0].tolist())], "vec_id long, embedding array<float>")
    got = neighbours.nearest(table, F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect()
    exact = vectors.astype(float)
    exact /= np.linalg.norm(exact, axis=1, keepdims=True)
    want = []
    for q in range(0, 300, 50):
        score = (exact @ exact[q]).round(12)
        score[q] = -9
        want += [(q, k + 1, int(i)) for k, i in enumerate(np.lexsort((np.arange(300), -score))[:5])]
    assert [(r.query_id, r.rank, r.vec_id) for r in got] == want
    assert neighbours.nearest(table.limit(0), F.col("vec_id") % 50 == 0).collect() == []

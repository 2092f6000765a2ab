"""The byte model against context-tree weighting written out node by node."""

import os
import random
import re
from collections import Counter
from math import exp, lgamma, log, log10, pi

import pytest
from pyspark.sql import functions as F

from tessera.llm import packs
from tessera.llm.context_trees import DEPTH, score_texts
from tessera.session import shared_root

SCHEMA = "doc_id string, text string, learn int, score string, block string, keys int"


def spelled(text):
    return "\0" * DEPTH + " ".join(words_of(text)) + "\0"


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def decisions(text):
    data = spelled(text).encode()
    for k in range(DEPTH, len(data)):
        for bit in range(8):
            yield data[k - DEPTH : k], (bit, data[k] >> (8 - bit)), data[k] >> (7 - bit) & 1


def brute_scores(texts, learned):
    seen, below = Counter(), {}
    for text, yes in zip(texts, learned):
        for context, node, bit in decisions(text) if yes else ():
            for depth in range(DEPTH + 1):
                place = context[DEPTH - depth :]
                seen[node, place, bit] += 1
                if depth:
                    below.setdefault((node, place[1:]), set()).add(place)
    memo = {}

    def weigh(node, context):
        if (node, context) not in memo:
            a, b = seen[node, context, 0], seen[node, context, 1]
            own = lgamma(a + 0.5) + lgamma(b + 0.5) - log(pi) - lgamma(a + b + 1)
            if len(context) == DEPTH:
                memo[node, context] = own, 1.0
            else:
                deeper = sum(weigh(node, c)[0] for c in sorted(below.get((node, context), ())))
                high = max(own, deeper)
                both = high + log(exp(own - high) + exp(deeper - high))
                memo[node, context] = both - log(2), exp(own - both)
        return memo[node, context]

    def predict(node, context, depth, bit):
        place = context[DEPTH - depth :]
        a, b = seen[node, place, 0], seen[node, place, 1]
        own = ((b if bit else a) + 0.5) / (a + b + 1)
        deeper = context[DEPTH - depth - 1 :] if depth < DEPTH else None
        if deeper is None or not seen[node, deeper, 0] + seen[node, deeper, 1]:
            return own
        share = weigh(node, place)[1]
        return share * own + (1 - share) * predict(node, context, depth + 1, bit)

    return [sum(log10(predict(node, context, 0, bit)) for context, node, bit in decisions(text)) for text in texts]


def brute_base(texts, learned):
    tokens = [[*words_of(t), None] for t in texts]
    counts = Counter(w for t, yes in zip(tokens, learned) if yes for w in t)
    total, distinct = sum(counts.values()), len(counts)
    return total, [(len(t), sum(counts[w] > 0 for w in t), sum(log10((counts[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in t)) for t in tokens]


@pytest.mark.parametrize("every", [1, 3, 10**9])
def test_scores_equal_the_written_out_model(spark, every):
    rng = random.Random(4)
    texts = [None, "", " \n", "a", "Ab", "ünter ÉÉ", "zzzz\0zz", "the the the " * 30]
    texts += [" ".join(rng.choice(("the", "then", "cat", "Cats", "sat.", "on", "é")) for _ in range(rng.randint(1, 30))) for _ in range(40)]
    texts += texts[-3:]
    learned = [k % every == 0 and every < 10**9 for k in range(len(texts))]
    rows = [(str(k), t, int(yes) if yes or k % 2 else None, "clash", "clash", 1) for k, (t, yes) in enumerate(zip(texts, learned))]
    got = {int(r.doc_id): r for r in score_texts(spark.createDataFrame(rows, SCHEMA).repartition(3), F.col("learn") == 1).collect()}
    assert len(got) == len(texts)
    total, base = brute_base(texts, learned)
    for k, want in enumerate(brute_scores(texts, learned)):
        r = got[k]
        assert (r.learned, r.train_tokens, r.n_tokens, r.n_known) == (learned[k], total, *base[k][:2])
        assert r.base_score == pytest.approx(base[k][2], rel=1e-9, abs=1e-9)
        assert r.score == pytest.approx(want, rel=1e-8), texts[k]


def test_no_texts(spark):
    assert score_texts(spark.createDataFrame([], SCHEMA), F.lit(True)).collect() == []


def test_strings_are_stored_once_not_for_every_block(spark, monkeypatch):
    monkeypatch.setattr(packs, "BLOCK_BYTES", 20_000)
    rng = random.Random(6)
    known = ["".join(rng.choice("abcdefghijklmnop") for _ in range(8)) for _ in range(40)]
    texts = [" ".join(rng.choice(known) for _ in range(200)) for _ in range(400)]
    root = shared_root(spark).removeprefix("file:")
    stored = lambda: sum(os.path.getsize(os.path.join(at, f)) for at, _, files in os.walk(root) for f in files)
    before = stored()
    rows = [(str(k), t, 1, "", "", 1) for k, t in enumerate(texts)]
    score_texts(spark.createDataFrame(rows, SCHEMA).repartition(2), F.lit(True)).collect()
    assert stored() - before < 1.5 * sum(map(len, texts))


def test_text_like_the_corpus_is_likelier(spark):
    rng = random.Random(5)
    make = lambda letters: " ".join("".join(rng.choice(letters) for _ in range(5)) for _ in range(80))
    rows = [(str(k), make("abcd"), 1, "", "", 1) for k in range(60)] + [("like", make("abcd"), 0, "", "", 1), ("unlike", make("wxyz"), 0, "", "", 1)]
    got = {r.doc_id: r.score for r in score_texts(spark.createDataFrame(rows, SCHEMA), F.col("learn") == 1).collect()}
    assert got["like"] > got["unlike"] + 200

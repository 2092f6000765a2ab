"""Operators that judge, score or place each row."""

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tessera.llm import licenses, mixing, quality, queries, sharding, toxicity, url_filter
from tessera.llm.url_filter import UrlRule


def test_url_rules(spark):
    rules = [UrlRule("org/", "allow"), UrlRule("example.org/es/", "block"), UrlRule("example.org/en/1", "block"), UrlRule("shop.com/*/cart", "block")]
    urls = {
        "http://a.example.org/es/5?x": ("example.org/es/", "block"), "http://EXAMPLE.org/en/12": ("example.org/en/1", "block"),
        "http://notexample.org/es/": ("org/", "allow"), "http://example.org": (None, "allow"), "http://shop.com/de/cart#top": ("shop.com/*/cart", "block"),
        "example.org/es/": (None, "allow"), None: (None, "allow"), "": (None, "allow"), "x://y://org/": (None, "allow"),
    }
    pages = spark.createDataFrame([(k, u, "clash") for k, u in enumerate(urls)], "page_id long, url string, verdict string")
    got = {r.page_id: (r.rule, r.verdict) for r in url_filter.judge_urls(pages, rules).collect()}
    assert [got[k] for k in range(len(urls))] == list(urls.values())
    assert url_filter.judge_urls(pages, []).where("rule is null").count() == len(urls)


def test_verdicts_of_pages(spark, scratch):
    urls = {
        "http://example.org/en/12": ("example.org/en/1", "block"), "http://example.org/en/2": ("org/", "allow"), "http://a.example.org/es/": ("example.org/es/", "block"),
        "http://shop.com/fr/1": ("com/fr/", "allow"), "http://shop.com/de/1": ("com/de/", "block"), "http://shop.com/en/1": (None, "allow"),
    }
    spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").write.parquet(f"{scratch}/pages.parquet")
    got = {r.page_id: (r.rule, r.verdict) for r in queries.url_verdicts(spark, scratch).collect()}
    assert [got[k] for k in range(len(urls))] == list(urls.values())


def test_licence_sentences(spark):
    notice = "Some prose here. Licensed under the\nApache License, version 2.0! And more."
    gpl = dict((w[:12], w) for _, w in licenses.LICENCE_WORDINGS)["This program"]
    texts = [notice, "A headline\nReleased under the MIT License.\nmore", gpl, "I have a license to fish.", None, ""]
    got = licenses.scan_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert [(r.doc_id, r.licence) for r in got] == [(0, "Apache-2.0"), (1, "MIT"), (2, "GPL-2.0-or-later")]


APACHE_HEADER = """Copyright 2020 The Authors

Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software
distributed under the License is distributed on an "AS IS" BASIS,
WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
"""
ASF_HEADER = """Licensed to the Apache Software Foundation (ASF) under one or more
contributor license agreements.  See the NOTICE file distributed with
this work for additional information regarding copyright ownership.
The ASF licenses this file to You under the Apache License, Version 2.0
(the "License"); you may not use this file except in compliance with
the License.  You may obtain a copy of the License at

   http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software
"""
ISC_HEADER = """Copyright (c) 2020, The Authors

Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.
"""
BSD_HEADER = """Copyright (c) 2020, The Authors

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.
"""


def test_standard_licence_headers():
    rules = licenses.SentenceRules(licenses.LICENCE_WORDINGS)
    for licence, size, header in (("Apache-2.0", 3, APACHE_HEADER), ("Apache-2.0", 3, ASF_HEADER), ("ISC", 1, ISC_HEADER), ("BSD", 1, BSD_HEADER)):
        for mark in ("", "# ", " * ", "// "):
            text = "".join(mark + line for line in header.splitlines(keepends=True))
            assert [(name, n) for name, _, n in rules.licences(text)] == [(licence, size)], text
    cut_short = APACHE_HEADER.replace("You may obtain", "Nobody may obtain")
    assert rules.licences(cut_short) == []


def _labelled(spark, marked, times):
    """Made-up texts; those with label 1 hold ``times`` of the marked words."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("aeioubdglmnrst") for _ in range(rng.randint(2, 7)))
    texts, labels = [], []
    for k in range(400):
        words = [word() for _ in range(rng.randint(5, 60))]
        labels.append((k, int(k % 4 == 0)))
        if labels[-1][1]:
            for _ in range(times):
                words.insert(rng.randrange(len(words)), rng.choice(marked))
        texts.append((k, " ".join(words), k))
    texts += [(1000, None, None), (1001, "", 0), (1002, " ".join(word() for _ in range(30000)), 1)]
    return spark.createDataFrame(texts, "doc_id long, text string, n long"), spark.createDataFrame(labels, "doc_id long, y int")


def _accuracy(scored, labels):
    rows = scored.join(labels, "doc_id").where("doc_id % 5 = 0 or doc_id % 5 = 1").collect()
    return sum((r.score >= 0.5) == (r.y == 1) for r in rows) / len(rows)


def test_quality_on_held_out_rows(spark):
    docs, labels = _labelled(spark, ["zzz", "qqq"], times=10)
    model = quality.train_quality(docs, labels, "y", ~F.expr("doc_id % 5 in (0, 1)"), ["n"])
    scored = quality.score_quality(docs.withColumn("score", F.lit("clash")), model, ["n"])
    assert _accuracy(scored, labels) > 0.9
    assert scored.where("score between 0 and 1").count() == docs.count()
    untrained = quality.train_quality(docs, labels.limit(0), "y", F.lit(True), [])
    assert {r.score for r in quality.score_quality(docs, untrained, []).collect()} == {0.5}


def test_whole_metadata_values_count():
    urls = [f"https://example.org/{k}" for k in range(20)]
    assert len({quality.hash_text(url) for url in [*urls, "", " "]}) == 22
    found = [index.tolist() for _, index, _, _ in quality.features(pa.array(["same text"] * 20), [pa.array(urls)])][0]
    assert len({tuple(found[k : k + len(found) // 20]) for k in range(0, len(found), len(found) // 20)}) > 15


def test_toxicity_on_held_out_rows(spark):
    docs, labels = _labelled(spark, ["zzzzo", "zzzze"], times=2)
    network = toxicity.train_toxicity(docs, labels, "y", ~F.expr("doc_id % 5 in (0, 1)"))
    scored = toxicity.score_toxicity(docs, network)
    assert _accuracy(scored, labels) > 0.9
    assert scored.where("score between 0 and 1").count() == docs.count()
    untrained = toxicity.train_toxicity(docs, labels.limit(0), "y", F.lit(True))
    assert {r.score for r in toxicity.score_toxicity(docs, untrained).collect()} == {0.5}


def test_toxicity_is_learned_from_every_document(spark):
    # Made-up words, one for each document.
    docs = spark.createDataFrame([(k, f"word{k:03}x".translate(str.maketrans("0123456789", "abcdefghij"))) for k in range(200)], "doc_id long, text string")
    labels = spark.range(200).select(F.col("id").alias("doc_id"), (F.col("id") % 2).alias("toxic"))
    network = toxicity.train_toxicity(docs, labels, "toxic", F.lit(True), per_class=5)
    moved = (network.embeddings[0] != toxicity.Network.new().embeddings[0]).any(axis=1).sum()
    assert moved > 100
    scores, labels, counts = np.array([-1.0, -0.2, 0.5, 2.0]), np.array([0, 1, 0, 1]), np.array([3, 1, 2, 4])
    assert toxicity.threshold_of_counts(scores, labels, counts) == toxicity.best_threshold(np.repeat(scores, counts), np.repeat(labels, counts)) == 1.25


def test_toxicity_does_not_depend_on_how_labels_are_joined(spark):
    docs, labels = _labelled(spark, ["zzzzo", "zzzze"], times=2)
    limit, networks = spark.conf.get("spark.sql.autoBroadcastJoinThreshold"), []
    try:
        for most in (limit, "-1"):
            spark.conf.set("spark.sql.autoBroadcastJoinThreshold", most)
            networks.append(toxicity.train_toxicity(docs.repartition(4), labels, "y", F.lit(True), per_class=20))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert all(np.array_equal(a, b) for a, b in zip(*(vars(n).values() for n in networks)))


def test_targets_fill_small_sources_first(spark):
    sizes = spark.createDataFrame([("a", 100), ("b", 1000), (None, 10), ("c", 0)], "source string, source_size long")
    got = {r.source: r.target for r in mixing.source_targets(sizes, [3, 1, 2]).collect()}
    # 1665 words; "a" and null are full at twice their size, "b" takes the rest.
    assert got == {"a": 200, None: 20, "c": 0, "b": 1445}


def test_mix_comes_near_its_targets(spark):
    docs = spark.range(6000).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") % 3 == 0, "hot").when(F.col("id") % 7 == 0, None).otherwise(F.concat(F.lit("s"), F.col("id") % 4)).alias("source"),
        F.repeat(F.lit("word "), (F.col("id") % 20).cast("int")).alias("text"), F.lit("clash").alias("copies"),
    )
    mixed = mixing.mix_sources(docs, [3, 1, 2]).withColumn("size", mixing.word_count(F.col("text")))
    sums = mixed.groupBy("source").agg(F.sum(F.col("size") * F.col("copies")).alias("taken"), F.first("target").alias("target"), F.max("copies").alias("most")).collect()
    assert len(sums) == 6 and mixed.count() == 6000
    assert all(abs(r.taken - r.target) <= 20 and r.most <= 2 for r in sums)
    assert mixing.mix_sources(docs.limit(0), [1]).collect() == []


def test_shards_have_equal_bytes_and_gapless_places(spark, scratch):
    docs = spark.range(20000).select(F.col("id").alias("doc_id"), (F.col("id") % 100 + 1).alias("size"), F.lit("clash").alias("slot"))
    placed = sharding.shard_by_bytes(docs, 16, f"{scratch}/map")
    shards = placed.groupBy("shard").agg(F.sum("size").alias("bytes"), F.count("*").alias("n"), F.min("slot").alias("low"), F.max("slot").alias("high"), F.countDistinct("slot").alias("places")).collect()
    assert len(shards) == 16 and max(r.bytes for r in shards) < 1.02 * min(r.bytes for r in shards)
    assert all((r.low, r.high, r.places) == (0, r.n - 1, r.n) for r in shards)
    assert sharding.shard_by_bytes(docs.limit(0), 4, f"{scratch}/empty").collect() == []


def test_rebalancing_moves_few_slots():
    loads = {k: 10 + k % 3 for k in range(400)}
    first = sharding.assign_slots(loads, 8, 400)
    grown = sharding.rebalance(first, loads, 9)
    moved = [k for k in first if grown[k] != first[k]]
    assert {grown[k] for k in moved} == {8} and len(moved) <= 50
    fewer = sharding.rebalance(grown, loads, 8)
    assert set(fewer.values()) == set(range(8))

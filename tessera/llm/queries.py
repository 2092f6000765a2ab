"""The operators of this subpackage over whole tables.

Every function takes a session and the folder of the tables, as the jobs of the library do.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import context_trees, decontaminate, licenses, minhash, mixing, neighbours, periodic, phrases, quality, repeats, sharding, toxicity, url_filter
from tessera.session import fresh_path, materialize
from tessera.sources.tables import read_table

URL_RULES = [
    url_filter.UrlRule("org/", "allow"),
    url_filter.UrlRule("example.org/es/", "block"),
    url_filter.UrlRule("example.org/en/1", "block"),
    url_filter.UrlRule("com/fr/", "allow"),
    url_filter.UrlRule("com/de/", "block"),
]
#: The sources, in order of name, weigh this much in turn.
SOURCE_WEIGHTS = [3, 1, 2]
N_SHARDS = 16


def _fold(n: int) -> Column:
    """Which of ``n`` parts of the labelled documents an id falls into."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(n))


def _predicted() -> Column:
    return (F.col("score") >= 0.5).cast("int").alias("predicted")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's URL, allowed or blocked by host and path rules."""
    return url_filter.judge_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality; a third of the labels is held out to measure accuracy."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    model = quality.train_quality(docs, labels, "quality", _fold(3) != 1, ["n_chars"])
    return quality.score_quality(docs, model, ["n_chars"]).select("doc_id", (_fold(3) == 1).alias("held_out"), "score", _predicted())


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth vector among all vectors."""
    return neighbours.nearest(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 400 bytes found elsewhere too."""
    cut = repeats.cut_repeats(read_table(spark, data_dir, "documents"))
    removed = (F.col("n_bytes") - F.octet_length("kept")).cast("long")
    return cut.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a weighted mix of the sources takes from each document."""
    docs = materialize(read_table(spark, data_dir, "documents").select("doc_id", "source", mixing.word_count(F.col("text")).alias("size")), "sizes")
    return mixing.mix_sources(docs, SOURCE_WEIGHTS, size=F.col("size")).select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard and its place there, with shards of nearly equal bytes."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, data_dir, "documents").select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    placed = sharding.shard_by_bytes(docs, N_SHARDS, fresh_path(spark, "slot-map"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity; a fifth of the labels is held out to measure accuracy."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    network = toxicity.train_toxicity(docs, labels, "toxic", _fold(5) != 0)
    return toxicity.score_toxicity(docs, network).select("doc_id", (_fold(5) == 0).alias("held_out"), "score", _predicted())


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every licence notice found in the documents."""
    return licenses.scan_licences(read_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items that documents hold, exactly or nearly."""
    return decontaminate.benchmark_matches(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 85% of their three-word shingles."""
    return minhash.near_duplicates(read_table(spark, data_dir, "documents"), shingle_size=3, percent=85)


def run_digests(docs: DataFrame) -> DataFrame:
    """The periodic runs of ``docs``: how many, the one with the most periods, and digests of
    all of them and of the text without their repeats."""
    found = periodic.periodic_runs(docs)
    # Lengths over periods are compared as products, so equal ones tie exactly.
    most = F.expr("aggregate(slice(runs, 2, greatest(size(runs) - 1, 0)), runs[0], (best, r) -> if(r.length * best.period > best.length * r.period, r, best))")
    listed = F.expr("array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\n')), '')")
    found = found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), F.when(F.size("runs") > 0, most).alias("most"), F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
    return found.select("doc_id", "n_runs", "most.start", "most.length", "most.period", F.expr("most.length * 1000 div most.period").alias("exponent_milli"), "runs_sha256", "collapsed_sha256")


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 most telling phrases of every language."""
    return phrases.collocations(read_table(spark, data_dir, "documents"))


def text_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's probability under a byte model; a fifth of them is not learned from."""
    scored = context_trees.score_texts(read_table(spark, data_dir, "documents"), _fold(5) != 1)
    return scored.select("doc_id", (_fold(5) == 1).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")

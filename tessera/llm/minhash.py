"""Near-duplicate documents by b-bit MinHash.

Each document's set of word shingles is summed up by the minima of many hash functions.
Runs of minima (bands) put likely near copies into common buckets. Of every minimum only
the two low bits are kept, packed into a few integers; counting equal bits, corrected for
chance collisions, estimates the similarity of two documents of a bucket and spares most
wrong pairs the exact comparison. What remains is confirmed on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.components import connected_components
from tessera.llm.words import mix, shingles, words
from tessera.session import materialize

N_MINIMA = 256
#: Standard errors by which an estimate may fall short before a pair is given up.
SLACK = 6
#: Documents in a block where all pairs of a cluster are compared.
BLOCK = 1024
LOW_WORDS = N_MINIMA // 64


def band_rows(threshold: float, miss: float = 1e-5) -> int:
    """The most minima per band with which a pair just at ``threshold`` is missed with a
    probability of at most ``miss``."""
    return max(r for r in range(1, 17) if r == 1 or (1 - threshold**r) ** (N_MINIMA // r) <= miss)


def _sets(column: pa.Array, size: int) -> Iterator[tuple[int, list[np.ndarray]]]:
    """First text and distinct sorted shingle hashes of the texts of each slice."""
    for w in words(column):
        found, cuts = shingles(w.hashes(), w.bounds, size)
        yield w.first, [np.unique(found[a:b]) for a, b in zip(cuts[:-1], cuts[1:])]


def _signature_batches(size: int, rows: int):
    schema = pa.schema([("id", pa.int64()), ("n_shingles", pa.int64()), ("set_a", pa.int64()), ("set_b", pa.int64()), ("bands", pa.list_(pa.int64())), ("low", pa.list_(pa.int64()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng(11)
        factors = rng.integers(0, 2**31, N_MINIMA, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
        masks = rng.integers(0, 2**32, N_MINIMA, dtype=np.uint32)
        n_bands = N_MINIMA // rows
        for batch in batches:
            n = batch.num_rows
            counts, sums = np.zeros(n, np.int64), np.zeros((2, n), np.uint64)
            bands, low = np.zeros((n, n_bands), np.uint64), np.zeros((n, 2 * LOW_WORDS), np.uint64)
            for first, sets in _sets(batch.column(1), size):
                sizes = np.array([len(s) for s in sets])
                at = first + np.flatnonzero(sizes)
                counts[first : first + len(sets)] = sizes
                if not len(at):
                    continue
                flat = np.concatenate(sets)
                starts = np.concatenate([[0], np.cumsum(sizes[sizes > 0])[:-1]])
                for k, salt in enumerate((0x51, 0xA7)):
                    sums[k, at] = np.add.reduceat(mix(flat, salt), starts)
                short = (flat >> np.uint64(32)).astype(np.uint32)
                minima = np.empty((len(at), N_MINIMA), np.uint32)
                for k in range(N_MINIMA):
                    minima[:, k] = np.minimum.reduceat((short ^ masks[k]) * factors[k], starts)
                keys = np.zeros((len(at), n_bands), np.uint64) + np.arange(n_bands, dtype=np.uint64)
                for k in range(rows):
                    keys = mix(keys * np.uint64(31) + minima[:, k : n_bands * rows : rows], k + 1)
                bands[at] = keys
                # The top bits of a minimum are nearly always zero; spread before keeping two.
                spread = (minima * np.uint32(0x9E3779B1)) >> np.uint32(17)
                for bit in range(2):
                    packed = np.packbits((spread >> np.uint32(bit)) & np.uint32(1) == 1, axis=1)
                    low[at, bit * LOW_WORDS : (bit + 1) * LOW_WORDS] = packed.view(np.uint64)
            columns = [
                batch.column(0), pa.array(counts), pa.array(sums[0].view(np.int64)), pa.array(sums[1].view(np.int64)),
                *(pa.ListArray.from_arrays(pa.array(np.arange(n + 1, dtype=np.int32) * x.shape[1]), pa.array(x.view(np.int64).ravel())) for x in (bands, low)),
            ]
            yield pa.RecordBatch.from_arrays(columns, schema=schema)

    return run


def _set_batches(size: int):
    schema = pa.schema([("id", pa.int64()), ("shingles", pa.list_(pa.int64()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, sets in _sets(batch.column(1), size):
                ends = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int32)
                values = pa.array(np.concatenate(sets).view(np.int64))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(sets)), pa.ListArray.from_arrays(pa.array(ends), values)], schema=schema)

    return run


def _estimate(x: str, y: str):
    """Similarity estimated from packed low bits: the share of equal two-bit values, less
    the quarter that agrees by chance."""
    differ = sum(F.bit_count((F.col(x)[k].bitwiseXOR(F.col(y)[k])).bitwiseOR(F.col(x)[k + LOW_WORDS].bitwiseXOR(F.col(y)[k + LOW_WORDS]))) for k in range(LOW_WORDS))
    return (1 - differ / N_MINIMA - 0.25) / 0.75


def _shingle_sets(texts: DataFrame, ids: DataFrame, size: int) -> DataFrame:
    """``(id, shingles)`` for the documents in ``ids``. The ids are hashed, so texts are
    shuffled once and never sorted."""
    wanted = texts.join(ids.select("id").distinct().hint("shuffle_hash"), "id", "left_semi")
    return wanted.mapInArrow(_set_batches(size), "id long, shingles array<long>")


def _linked(pairs: DataFrame, signatures: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose full shingle sets reach the threshold."""
    low = signatures.select("id", "low")
    error = (percent / 100 * (1 - percent / 100) / N_MINIMA) ** 0.5 / 0.75
    likely = (
        pairs.join(low.toDF("a", "low_a"), "a").join(low.toDF("b", "low_b"), "b")
        .where(_estimate("low_a", "low_b") >= percent / 100 - SLACK * error).select("a", "b")
    )
    likely = materialize(likely, "pairs")
    sets = materialize(_shingle_sets(texts, likely.select(F.explode(F.array("a", "b")).alias("id")), size), "shingles")
    both = likely.join(sets.toDF("b", "set_b"), "b").join(sets.toDF("a", "set_a"), "a")
    common = F.size(F.array_intersect("set_a", "set_b"))
    return both.where(100 * common >= percent * (F.size("set_a") + F.size("set_b") - common)).select("a", "b")


def _links_between_groups(docs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Links ``(a, b)`` between documents of one cluster but different components.

    ``docs(id, component, cluster)`` are cut into blocks of about ``BLOCK`` documents, and
    every two blocks of a cluster are compared in one task, which returns at most one link
    for each two components. A large cluster is thus spread over many tasks, and its pairs
    are only ever counted, not written.
    """
    blocks = docs.groupBy("cluster").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("n_blocks"))
    cut = docs.join(blocks, "cluster").withColumn("block", F.pmod(F.xxhash64("id"), F.col("n_blocks")).cast("int"))
    cut = cut.join(_shingle_sets(texts, docs, size), "id")
    other = F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)).alias("other")
    tiles = cut.select("id", "component", "cluster", "block", "shingles", other).select(
        "cluster", F.least("block", "other").alias("x"), F.greatest("block", "other").alias("y"), "id", "component", "block", "shingles"
    )

    def compare(tile: pa.Table) -> pa.Table:
        ids, components, block, x, y = (tile[c].to_numpy() for c in ("id", "component", "block", "x", "y"))
        lists = tile["shingles"].combine_chunks()
        sizes, found = lists.value_lengths().to_numpy(), {}
        numbers = np.unique(lists.flatten().to_numpy(), return_inverse=True)[1]
        ends = np.cumsum(sizes)
        marks = np.zeros(len(numbers), bool)
        right = np.flatnonzero(block == y)
        flat = np.concatenate([numbers[ends[i] - sizes[i] : ends[i]] for i in right]) if len(right) else numbers[:0]
        starts = np.cumsum(sizes[right]) - sizes[right]
        for i in np.flatnonzero(block == x) if len(right) else ():
            own = numbers[ends[i] - sizes[i] : ends[i]]
            marks[own] = True
            common = np.add.reduceat(marks[flat], starts, dtype=np.int64)
            marks[own] = False
            near = (100 * common >= percent * (sizes[i] + sizes[right] - common)) & (components[right] != components[i])
            for j in right[near]:
                found.setdefault(tuple(sorted((int(components[i]), int(components[j])))), (int(ids[i]), int(ids[j])))
        a, b = zip(*found.values()) if found else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return tiles.groupBy("cluster", "x", "y").applyInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_size: int = 5, percent: int = 80) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)`` for every row of ``docs``.

    Two documents are linked if ``100 * |A and B| >= percent * |A or B|`` for their sets of
    distinct ``shingle_size``-word shingles (ASCII case ignored; a shorter text is one
    shingle). ``component_id`` is the least id reachable over links, ``kept`` marks the one
    document of a group that bears it. Texts that are null, empty or blank have no shingles
    and link with nothing. Rows repeating an id are reported each, with the same group;
    rows without an id are left out. Other columns of ``docs`` are not read.

    Documents with equal sets are one representative from the start, so thousands of copies
    cost one row. In each bucket all are compared with the one with the least id. Only where
    that leaves a bucket's documents in different groups, all of these are compared with each
    other, block by block, so no link between groups is missed.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id is not null")
    rows = band_rows(percent / 100)
    signatures = materialize(
        texts.mapInArrow(_signature_batches(shingle_size, rows), "id long, n_shingles long, set_a long, set_b long, bands array<long>, low array<long>"),
        "signatures",
    )
    filled = signatures.where("n_shingles > 0")
    # Stored, so that Spark can split the join at the end for texts with very many copies.
    same = materialize(filled.groupBy("set_a", "set_b", "n_shingles").agg(F.min("id").alias("rep")), "distinct-sets")
    heads = filled.join(same.select(F.col("rep").alias("id")), "id", "left_semi").dropDuplicates(["id"])
    heads = materialize(heads.select("id", "bands", "low"), "representatives")
    members = heads.select("id", F.explode("bands").alias("bucket"))
    shared = members.groupBy("bucket").agg(F.min("id").alias("head"), F.count("*").alias("n")).where("n > 1")
    members = materialize(members.join(shared, "bucket").select("bucket", "id", "head"), "buckets")

    first = members.where("id <> head").select(F.col("head").alias("a"), F.col("id").alias("b")).distinct()
    links = materialize(_linked(first, heads, texts, shingle_size, percent), "linked")
    # So far, a document belongs to the least one that it was found linked with.
    groups = links.groupBy(F.col("b").alias("id")).agg(F.min("a").alias("component"))
    placed = members.join(groups, "id", "left").select("bucket", "id", "head", F.coalesce("component", "id").alias("component"))
    mixed = placed.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high").select("bucket")
    unsettled = materialize(placed.join(mixed, "bucket", "left_semi").select("id", "head", "component").distinct(), "unsettled")
    if unsettled.take(1):
        clusters = connected_components(unsettled.select(F.col("head").alias("a"), F.col("id").alias("b")))
        apart = unsettled.select("id", "component").distinct().join(clusters.withColumnRenamed("component", "cluster"), "id")
        links = links.unionByName(materialize(_links_between_groups(apart, texts, shingle_size, percent), "linked"))
    groups = materialize(connected_components(links), "groups")

    grouped = same.join(groups.withColumnRenamed("id", "rep"), "rep", "left").select("set_a", "set_b", "n_shingles", F.coalesce("component", "rep").alias("component_id"))
    out = signatures.select("id", "n_shingles", "set_a", "set_b").join(grouped, ["set_a", "set_b", "n_shingles"], "left")
    component = F.coalesce("component_id", "id")
    return out.select(F.col("id").alias("doc_id"), "n_shingles", component.alias("component_id"), (F.col("id") == component).alias("kept"))

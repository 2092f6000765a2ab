"""Statistics of very many keys, exchanged between blocks of documents and parts of the keys.

A block of documents sends each of its keys once, with a count. Keys of the same part travel
packed in one row of binary columns, so millions of keys cost some bytes each, not a row each.
A part sees all counts of its keys, however many blocks they come from, and holds about as many
keys as one block does.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.words import mix
from tessera.session import materialize

#: Bytes of text in a block.
BLOCK_BYTES = 16 << 20
PACK = "part int, block long, keys binary, counts binary"


def pack(numbers: np.ndarray) -> bytes:
    """64-bit numbers, all first bytes, then all second ones: equal bytes stand together, which
    the compression of stored and shuffled rows thrives on."""
    return np.ascontiguousarray(numbers).view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack(data: list[bytes], kind) -> np.ndarray:
    """The numbers of several packs, one after the other."""
    return np.concatenate([np.frombuffer(d, np.uint8).reshape(8, -1).T.ravel().view(kind) for d in data] or [np.zeros(0, kind)])


def pack_keys(keys: np.ndarray) -> bytes:
    """Sorted keys, as steps from each to the next."""
    return pack(np.diff(keys, prepend=np.uint64(0)))


def unpack_keys(data: list[bytes]) -> np.ndarray:
    return np.concatenate([np.cumsum(unpack([d], np.uint64), dtype=np.uint64) for d in data] or [np.zeros(0, np.uint64)])


def in_blocks(docs: DataFrame, text_col: str = "text") -> tuple[DataFrame, int]:
    """``docs`` with ``block``, and how many parts to deal keys to. A block has about
    ``BLOCK_BYTES`` of text, however much was read in one partition: the keys of a whole block
    are held at once. Stored, as another reading may cut partitions otherwise."""
    stored = materialize(docs.withColumn("_row", F.monotonically_increasing_id()), "blocks", "zstd")
    # The number has the partition above its lower 33 bits, and the row's place in it below.
    partition, place = F.shiftright("_row", 33), F.col("_row").bitwiseAND(2**33 - 1)
    rows, size, partitions = stored.agg(F.count("*"), F.coalesce(F.sum(F.octet_length(text_col)), F.lit(0)), F.coalesce(F.max(partition) + 1, F.lit(0))).first()
    in_block = max(1, rows * BLOCK_BYTES // max(size, 1))
    stored = stored.withColumn("block", partition + partitions * F.floor(place / in_block)).drop("_row")
    blocks = stored.select("block").distinct().count()
    return stored, max(blocks, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, and the sum of the counts of each."""
    if not len(keys):
        return keys, counts
    order = np.argsort(keys)
    keys = keys[order]
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[starts], np.add.reduceat(counts[order], starts)


def counted(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, and how often each occurs."""
    keys = np.sort(keys)
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    return keys[starts], np.diff(np.append(starts, len(keys)))


def found(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each of ``keys`` stands in the sorted ``table``, and whether it is there."""
    if not len(table):
        return np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return at, table[at] == keys


def packed(block: int, keys: np.ndarray, counts: np.ndarray, parts: int, first_part: int = 0, by: np.ndarray | None = None) -> pa.RecordBatch:
    """Rows of ``PACK`` with distinct ``keys``, given in order, dealt to ``parts`` parts by a hash of them, or of ``by``."""
    part = (mix(keys if by is None else by, 11) % np.uint64(parts)).astype(np.int64)
    order = np.argsort(part, kind="stable")
    keys, counts = keys[order], counts[order].astype(np.int64)
    cuts = np.searchsorted(part[order], np.arange(parts + 1))
    some = np.flatnonzero(np.diff(cuts))
    columns = [
        pa.array(some + first_part, pa.int32()), pa.array(np.full(len(some), block), pa.int64()),
        pa.array([pack_keys(keys[cuts[p] : cuts[p + 1]]) for p in some], pa.binary()),
        pa.array([pack(counts[cuts[p] : cuts[p + 1]]) for p in some], pa.binary()),
    ]
    return pa.RecordBatch.from_arrays(columns, names=["part", "block", "keys", "counts"])


def groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, list[tuple]]]:
    """The rows of each value of the first column, by which the rows must be sorted."""
    group, rows = None, []
    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns)):
            if rows and row[0] != group:
                yield group, rows
                rows = []
            group = row[0]
            rows.append(row[1:])
    if rows:
        yield group, rows


def dealt(packs: DataFrame, parts: int, *then: str) -> DataFrame:
    """``packs`` with each part in a task of its own, in the order of ``then``."""
    return packs.repartitionById(parts, "part").sortWithinPartitions("part", *then)


def beside(texts: DataFrame, answers: DataFrame, parts: int) -> DataFrame:
    """The texts of every block, right behind the rows of ``answers`` for it."""
    both = texts.unionByName(answers, allowMissingColumns=True).repartitionById(parts, F.col("block").cast("int"))
    return both.sortWithinPartitions("block", F.col("keys").isNull())

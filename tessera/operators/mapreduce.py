"""Running caller-supplied map, combine and reduce functions over a table.

This is the general form of a streaming map/reduce job: the mapper turns each input value
into ``(key, value)`` pairs, an optional combiner merges the pairs of one key early, and
the reducer turns all values of a key into output pairs. The functions are plain Python
and run inside Arrow-batched ``mapInPandas`` tasks. Between the stages Spark shuffles the
pairs by key and sorts each partition, so a reducing task meets each key's values as one
run of consecutive rows, as a classic streaming reducer does, and walks many keys per
batch without building a DataFrame per key.

A combiner must be associative (merging merged values gives the same result). When one is
given it runs three times: within each map batch, then per key across a salted spread of
partial results, and the reducer then sees at most ``spread`` values per key. Without a
combiner the reducer receives every value of its key in one task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Pairs = Iterable[tuple[Any, Any]]
Mapper = Callable[[Any], Pairs]
Reducer = Callable[[Any, list], Pairs]

_NONE = object()


def _apply_per_key(fn: Reducer, keys: Iterable, values: Iterable) -> tuple[list, list]:
    groups: dict[Any, list] = {}
    for k, v in zip(keys, values):
        groups.setdefault(k, []).append(v)
    out_k: list = []
    out_v: list = []
    for k, vs in groups.items():
        for ok, ov in fn(k, vs):
            out_k.append(ok)
            out_v.append(ov)
    return out_k, out_v


def _reduce_runs(fn: Reducer, group_cols: list[str]) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """A partition function calling ``fn`` once per run of equal ``group_cols`` in a
    partition sorted by them; a run may cross Arrow batches."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current: Any = _NONE
        key: Any = None
        values: list = []
        out_k: list = []
        out_v: list = []

        def flush() -> None:
            for ok, ov in fn(key, values):
                out_k.append(ok)
                out_v.append(ov)

        for batch in batches:
            groups = zip(*[batch[c].tolist() for c in group_cols]) if len(group_cols) > 1 else batch[group_cols[0]].tolist()
            for g, k, v in zip(groups, batch["key"].tolist(), batch["value"].tolist()):
                if current is _NONE or g != current:
                    if current is not _NONE:
                        flush()
                    current, key, values = g, k, []
                values.append(v)
            if out_k:
                yield pd.DataFrame({"key": out_k, "value": out_v})
                out_k, out_v = [], []
        if current is not _NONE:
            flush()
        if out_k:
            yield pd.DataFrame({"key": out_k, "value": out_v})

    return run


def python_map_reduce(
    df: DataFrame,
    mapper: Mapper,
    reducer: Reducer,
    key_type: str = "string",
    value_type: str = "bigint",
    combiner: Reducer | None = None,
    column: str | None = None,
    spread: int = 64,
) -> DataFrame:
    """Runs ``mapper`` over ``column`` (the first column by default) and ``reducer`` per
    key; returns ``(key, value)`` rows with the given Spark types."""
    source = column or df.columns[0]
    pair_schema = f"key {key_type}, value {value_type}"

    def map_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keys: list = []
            values: list = []
            for item in batch[source].tolist():
                for k, v in mapper(item):
                    keys.append(k)
                    values.append(v)
            if combiner is not None:
                keys, values = _apply_per_key(combiner, keys, values)
            yield pd.DataFrame({"key": keys, "value": values})

    pairs = df.select(source).mapInPandas(map_batches, pair_schema)
    if combiner is not None:
        salted = pairs.withColumn("_salt", F.pmod(F.spark_partition_id(), F.lit(spread)))
        pairs = (
            salted.repartition("key", "_salt")
            .sortWithinPartitions("key", "_salt")
            .mapInPandas(_reduce_runs(combiner, ["key", "_salt"]), pair_schema)
        )
    return (
        pairs.repartition("key")
        .sortWithinPartitions("key")
        .mapInPandas(_reduce_runs(reducer, ["key"]), pair_schema)
    )


def whitespace_mapper(line: str | None) -> Pairs:
    """Word-count mapper: splits on any Unicode whitespace and emits ``(word, 1)``."""
    if line is None:
        return []
    return ((w, 1) for w in line.split())


def sum_reducer(key: Any, values: list) -> Pairs:
    """Word-count reducer (and combiner): the sum of the values."""
    return [(key, int(sum(values)))]

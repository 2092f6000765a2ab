"""Sharding by fixed virtual slots and a versioned slot-to-shard map.

Records hash into thousands of slots that never change. Bytes are summed per slot, and a
small table says which shard holds each slot. The table is kept in versions: rebalancing
writes a new version that moves as few slots as the balance needs, so most records stay
where they are.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

N_SLOTS = 4096


def slot_of(key: Column, n_slots: int = N_SLOTS) -> Column:
    """The virtual slot of a record; records with equal keys share one."""
    return F.pmod(F.xxhash64(key), F.lit(n_slots)).cast("int")


def slot_loads(records: DataFrame, n_slots: int = N_SLOTS) -> dict[int, int]:
    """Bytes per slot of ``records(virtual_slot, size)``: at most ``n_slots`` numbers."""
    return {r[0]: r[1] for r in records.groupBy("virtual_slot").agg(F.sum("size")).collect()}


def assign_slots(loads: dict[int, int], n_shards: int, n_slots: int = N_SLOTS) -> dict[int, int]:
    """A first map: the heaviest slots first, each to the shard with the fewest bytes."""
    shards = [(0, 0, k) for k in range(n_shards)]
    placed = {}
    for slot in sorted(range(n_slots), key=lambda s: (-loads.get(s, 0), s)):
        size, count, shard = heapq.heappop(shards)
        placed[slot] = shard
        heapq.heappush(shards, (size + loads.get(slot, 0), count + 1, shard))
    return placed


def rebalance(slots: dict[int, int], loads: dict[int, int], n_shards: int, tolerance: float = 0.02) -> dict[int, int]:
    """``slots`` edited for new loads or another number of shards.

    Slots of shards that no longer exist move first. Then slots move from the fullest to
    the emptiest shard, each time the largest that narrows their difference, until the two
    are within ``tolerance`` of the mean shard or no move helps.
    """
    edited, sizes = dict(slots), [0] * n_shards
    for slot, shard in slots.items():
        if shard < n_shards:
            sizes[shard] += loads.get(slot, 0)
    for slot in sorted((s for s, k in slots.items() if k >= n_shards), key=lambda s: (-loads.get(s, 0), s)):
        edited[slot] = min(range(n_shards), key=lambda k: (sizes[k], k))
        sizes[edited[slot]] += loads.get(slot, 0)
    while True:
        full, empty = max(range(n_shards), key=lambda k: (sizes[k], -k)), min(range(n_shards), key=lambda k: (sizes[k], k))
        gap = sizes[full] - sizes[empty]
        movable = [s for s, k in edited.items() if k == full and 0 < loads.get(s, 0) < gap]
        if gap <= tolerance * sum(sizes) / n_shards or not movable:
            return edited
        slot = min(movable, key=lambda s: (abs(gap - 2 * loads[s]), s))
        edited[slot] = empty
        sizes[full] -= loads[slot]
        sizes[empty] += loads[slot]


def write_map(spark: SparkSession, folder: str, version: int, slots: dict[int, int]) -> None:
    """Stores ``slots`` as ``version`` of the map in ``folder``; a version is never replaced."""
    rows = spark.createDataFrame(sorted(slots.items()), "virtual_slot int, shard int")
    rows.coalesce(1).write.mode("errorifexists").parquet(f"{folder}/version={version}")


def read_map(spark: SparkSession, folder: str, version: int) -> DataFrame:
    return spark.read.schema("virtual_slot int, shard int").parquet(f"{folder}/version={version}")


def shard_records(records: DataFrame, slots: DataFrame) -> DataFrame:
    """``records`` with their ``shard`` by the map ``slots(virtual_slot, shard)``, which has
    one row per virtual slot and is broadcast."""
    return records.join(F.broadcast(slots), "virtual_slot")


def number_records(placed: DataFrame, order: list[str]) -> DataFrame:
    """Adds ``slot``, each record's place in its shard: 0, 1, 2 and so on without gaps.

    Records are numbered within their virtual slot, in ``order``, and each virtual slot
    starts where the ones before it in the shard end, so no task holds a whole shard.
    """
    counts = placed.groupBy("shard", "virtual_slot").count()
    before = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("virtual_slot", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    place = F.row_number().over(Window.partitionBy("virtual_slot").orderBy(*order)) - 1
    return placed.withColumn("place", place).join(F.broadcast(starts), "virtual_slot").withColumn("slot", F.col("start") + F.col("place")).drop("start", "place")


def shard_by_bytes(records: DataFrame, n_shards: int, map_folder: str, id_col: str = "doc_id", size_col: str = "size") -> DataFrame:
    """``records`` with ``virtual_slot``, ``shard`` (from 0) and ``slot``, the place in the shard.

    Writes the slot map as version 0 of ``map_folder``, which must be new; ``rebalance`` and
    ``write_map`` add later versions. The shards hold nearly equal sums of ``size_col``, as
    far as single records allow; null sizes count as 0. Records with equal or null ids share
    a virtual slot and so a shard. Columns with the three new names are replaced.
    """
    spark = records.sparkSession
    records = records.drop("shard", "slot").withColumn("virtual_slot", slot_of(F.col(id_col)))
    loads = slot_loads(records.select("virtual_slot", F.coalesce(size_col, F.lit(0)).alias("size")))
    write_map(spark, map_folder, 0, assign_slots(loads, n_shards))
    return number_records(shard_records(records, read_map(spark, map_folder, 0)), [id_col])

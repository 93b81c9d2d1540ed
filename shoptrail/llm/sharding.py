"""Sharding with Maglev consistent hashing (Eisenbud et al., 2016).

Each shard has its own permutation of the slots in a prime-sized lookup table. The table is filled round-robin, with
each shard taking the next free slot in its permutation. Slot counts differ by at most one, and adding or removing a
shard reassigns close to the minimum number of rows. Assigning a row takes one hash and one broadcast table lookup.
"""

import hashlib
import heapq
import math
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.functions.arrays import collection_literal
from shoptrail.llm.columns import row_struct

DEFAULT_SLOTS = 65_537
# Limits the broadcast size. 100 slots per shard keeps imbalance within 1%, so this supports about 40,000 shards.
MAX_SLOTS = 2**22


@dataclass(frozen=True)
class ShardTable:
    """Lookup table mapping each slot to a shard."""

    owners: tuple[int, ...]

    @classmethod
    def build(
        cls, shards: Iterable[int] | Mapping[int, float], n_slots: int = DEFAULT_SLOTS
    ) -> "ShardTable":
        """Build a table from shard ids or a mapping of ids to weights. Slots are allocated in proportion to weight.

        Shard assignments are only stable across tables with the same ``n_slots``.
        """
        weights = (
            dict(shards) if isinstance(shards, Mapping) else dict.fromkeys(shards, 1.0)
        )
        if not weights or min(weights.values()) <= 0:
            raise ValueError(
                "There must be at least one shard, and every weight must be positive"
            )
        if not (len(weights) <= n_slots <= MAX_SLOTS and _is_prime(n_slots)):
            raise ValueError(
                f"n_slots must be a prime between the number of shards and {MAX_SLOTS}"
            )

        owners: list[int | None] = [None] * n_slots
        heap = sorted(
            (1 / weight, shard, 1, *_offset_and_stride(shard, n_slots))
            for shard, weight in weights.items()
        )
        for _ in range(n_slots):
            _, shard, turn, slot, stride = heap[0]
            while owners[slot] is not None:
                slot = (slot + stride) % n_slots
            owners[slot] = shard
            heapq.heapreplace(
                heap, ((turn + 1) / weights[shard], shard, turn + 1, slot, stride)
            )
        return cls(tuple(owners))

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return the table as a DataFrame with ``slot`` and ``shard`` columns."""
        return spark.range(1, numPartitions=1).select(
            F.posexplode(collection_literal(list(self.owners), "array<int>")).alias(
                "slot", "shard"
            )
        )


def assign_shards(df: DataFrame, table: ShardTable, key: str = "doc_id") -> DataFrame:
    """Add or replace the ``shard`` column without a shuffle. Equal keys, including nulls, map to the same shard."""
    slot = F.pmod(F.xxhash64(key), F.lit(len(table.owners))).cast("int")
    with_slots = df.select(row_struct(df).alias("row"), slot.alias("slot"))
    sharded = with_slots.join(F.broadcast(table.to_frame(df.sparkSession)), "slot")
    return sharded.select(
        F.col("row").withField("shard", F.col("shard")).alias("row")
    ).select("row.*")


def write_shards(
    df: DataFrame, table: ShardTable, path: str, key: str = "doc_id"
) -> DataFrame:
    """Write ``df`` to the new directory ``path`` as Parquet partitioned by ``shard``, and return the stored table.

    Adaptive query execution splits large shards across tasks and files as needed, even when the skew comes from a
    single hot key. Within each file, rows are sorted by key hash to give a pseudorandom order.
    """
    sharded = assign_shards(df, table, key)
    sharded.hint("rebalance", "shard").sortWithinPartitions(
        "shard", F.xxhash64(key)
    ).write.parquet(path, partitionBy="shard")
    return df.sparkSession.read.schema(sharded.schema).parquet(path)


def _offset_and_stride(shard: int, n_slots: int) -> tuple[int, int]:
    """Return the offset and stride of a shard's permutation. As ``n_slots`` is prime, any stride visits every slot."""
    digest = hashlib.sha256(str(shard).encode()).digest()
    return (
        int.from_bytes(digest[:8]) % n_slots,
        int.from_bytes(digest[8:16]) % (n_slots - 1) + 1,
    )


def _is_prime(number: int) -> bool:
    return number > 1 and all(
        number % divisor for divisor in range(2, math.isqrt(number) + 1)
    )

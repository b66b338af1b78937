"""Placing documents on shards by a lookup table that the shards fill in turns.

Each shard lists all slots of a prime-sized table in an order of its own: start at an offset, step by
a skip. The shards take turns, each claiming the first free slot of its list, so their shares differ
by one slot at most. If a shard is added or removed, most slots keep their owner.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A prime number well above the number of shards.
TABLE_SIZE = 65_537


def lookup_table(shards: Sequence[str], size: int = TABLE_SIZE) -> list[int]:
    """The owner of each slot, as a position in ``shards``. ``size`` must be prime."""
    if not 0 < len(shards) <= size or len(set(shards)) < len(shards):
        raise ValueError(f"between 1 and {size} different shards are needed")
    if size < 2 or any(size % d == 0 for d in range(2, int(size**0.5) + 1)):
        raise ValueError(f"{size} is not prime")
    wishes = []
    for name in shards:
        digest = hashlib.sha256(name.encode()).digest()
        wishes.append([int.from_bytes(digest[:8]) % size, int.from_bytes(digest[8:16]) % (size - 1) + 1])
    owners, free = [-1] * size, size
    while free:
        for shard, wish in enumerate(wishes[:free]):
            while owners[wish[0]] >= 0:
                wish[0] = (wish[0] + wish[1]) % size
            owners[wish[0]] = shard
            free -= 1
            if not free:
                break
    return owners


def slot_of(key: Column, size: int = TABLE_SIZE) -> Column:
    return F.pmod(F.xxhash64(key.cast("string")), F.lit(size)).cast("int")


def place_on_shards(docs: DataFrame, shards: Sequence[str], size: int = TABLE_SIZE, id_col: str = "doc_id") -> DataFrame:
    """Adds ``slot`` and ``shard`` (a name of ``shards``) to every row.

    The table has a fixed size and travels to the tasks as one array, so placing a row is one lookup
    without a shuffle. Equal ids go to the same shard; rows with a null id go to slot 0. Columns named
    ``slot`` or ``shard`` in ``docs`` are replaced.
    """
    spark = docs.sparkSession
    owners = spark.createDataFrame([(lookup_table(shards, size), list(shards))], "owners array<int>, names array<string>")
    table, names = owners.select("owners").scalar(), owners.select("names").scalar()
    slot = F.coalesce(slot_of(F.col(id_col), size), F.lit(0))
    return docs.withColumn("slot", slot).withColumn("shard", F.get(names, F.get(table, F.col("slot"))))

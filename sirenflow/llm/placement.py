"""Shards for documents from a lookup table that the shards fill in turns.

Each shard has its own order of preference over the slots of a prime-sized table and
claims its next free slot when it is its turn. Shards get equal shares, and when one
is added or removed few other slots change hands.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Slots of the table: a prime, far above the number of shards.
SLOTS = 65_537


def fill_table(shards: Sequence[str], slots: int = SLOTS) -> np.ndarray:
    """The number of the shard that owns each slot; ``slots`` must be prime."""
    if not 0 < len(set(shards)) == len(shards) <= slots:
        raise ValueError("shards must have different names and be no more than the slots")
    table = np.full(slots, -1, dtype=np.int32)
    offsets = [xxhash.xxh64_intdigest(name, seed=1) % slots for name in shards]
    steps = [xxhash.xxh64_intdigest(name, seed=2) % (slots - 1) + 1 for name in shards]
    tries, left = [0] * len(shards), slots
    while True:
        for shard in range(len(shards)):
            while table[slot := (offsets[shard] + tries[shard] * steps[shard]) % slots] >= 0:
                tries[shard] += 1
            table[slot] = shard
            left -= 1
            if not left:
                return table


def place_rows(rows: DataFrame, shards: Sequence[str], key_col: str = "doc_id") -> DataFrame:
    """``rows`` with the shard of each row's key in ``shard``: equal keys go to the same shard.

    The slot is a hash of the key, and the table of SLOTS rows is broadcast. A null key
    has a slot like any other. Columns named ``slot`` or ``shard`` are replaced.
    """
    owners = rows.sparkSession.createDataFrame(
        [(slot, shards[owner]) for slot, owner in enumerate(fill_table(shards).tolist())], "owned_slot int, shard string")
    return (rows.drop("slot", "shard").withColumn("slot", F.pmod(F.xxhash64(key_col), F.lit(SLOTS)).cast("int"))
            .join(F.broadcast(owners), F.col("slot") == F.col("owned_slot")).drop("owned_slot"))

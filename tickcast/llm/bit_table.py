"""Sets of 64-bit hashes as bit tables of bounded size. A table holds every hash put in, and now and then another one.

Each hash sets two bits: one named by its first bits, one by its last.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MOST_SLOTS = 1 << 22


def empty_table(members: int) -> np.ndarray:
    """A table with 8 bits or more for each expected member, as slots of 64 bits, up to a fixed size."""
    return np.zeros(min(MOST_SLOTS, 1 << max(10, (members // 8).bit_length())), np.uint64)


def holds(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which of the unsigned ``hashes`` have both of their bits set."""

    def is_set(bit: np.ndarray) -> np.ndarray:
        return (table[bit >> np.uint64(6)] >> (bit & np.uint64(63)) & np.uint64(1)).astype(bool)

    return is_set(hashes >> np.uint64(59 - len(table).bit_length())) & is_set(hashes & np.uint64(64 * len(table) - 1))


def with_members(table: np.ndarray, rows: DataFrame, hashes: Column) -> np.ndarray:
    """A copy of ``table`` that also holds the long column ``hashes`` of ``rows``; at most one row a slot is fetched."""
    both = F.array(F.shiftrightunsigned("hash", 59 - len(table).bit_length()), F.col("hash").bitwiseAND(F.lit(64 * len(table) - 1)))
    bits = rows.select(hashes.alias("hash")).select(F.explode(both).alias("bit"))
    one = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.col("bit").bitwiseAND(F.lit(63)).cast("int"))
    found = bits.groupBy(F.shiftright("bit", 6).alias("slot")).agg(F.bit_or(one).alias("bits")).toArrow()
    table = table.copy()
    table[found["slot"].to_numpy()] |= found["bits"].to_numpy().view(np.uint64)
    return table

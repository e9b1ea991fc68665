"""Comparing all rows of a group with each other, however large one group is."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def group_starts(table: pa.Table, key: str) -> np.ndarray:
    """Positions in a sorted table at which a new group, or a new pair of a large group's chunks, begins."""
    new = np.zeros(len(table), bool)
    new[:1] = True
    for name in (key, "low_chunk", "high_chunk"):
        values = table[name].to_numpy()
        new[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(new)


def meet_in_groups(
    df: DataFrame, key: str, row: str, compare: Callable[[pa.Table], pa.Table], schema: str, most_rows: int = 20_000,
    several: bool = False,
) -> DataFrame:
    """Run ``compare`` on tables in which every two rows with equal ``key`` meet exactly once as a pair.

    A group of up to ``most_rows`` rows is one table. A larger one is dealt into chunks by a hash of the column ``row``,
    and every two of its chunks, and each chunk by itself, make a table of their own, so no task holds the whole group.
    ``compare`` gets the columns of ``df`` and ``side``: pairs count only where the sides differ, or where all are 0.
    With ``several``, ``compare`` gets many groups at once, one behind the other, and parts them by ``group_starts``.
    """
    # At most one row of sizes for every ``most_rows`` rows of ``df``, hence small enough to broadcast.
    sizes = df.groupBy(key).count().where(F.col("count") > most_rows)
    sizes = sizes.select(key, F.ceil(F.col("count") / most_rows).cast("int").alias("chunks"))
    chunks = F.coalesce("chunks", F.lit(1))
    dealt = df.join(F.broadcast(sizes), key, "left").withColumn("chunk", F.pmod(F.xxhash64(row), chunks).cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), chunks - 1))).select(
        *df.columns,
        F.least("chunk", "other").alias("low_chunk"),
        F.greatest("chunk", "other").alias("high_chunk"),
        (F.col("chunk") > F.col("other")).cast("int").alias("side"),
    )
    group = [key, "low_chunk", "high_chunk"]

    def whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            starts = group_starts(pa.Table.from_batches([*(h.slice(h.num_rows - 1) for h in held[-1:]), batch]), key)
            starts = starts[1:] - 1 if held else starts[1:]
            at = 0
            for start in (starts[-1:] if several else starts).tolist():
                yield from compare(pa.Table.from_batches([*held, batch.slice(at, start - at)])).to_batches()
                held, at = [], start
            held.append(batch.slice(at))
        if held:
            yield from compare(pa.Table.from_batches(held)).to_batches()

    return dealt.repartition(*group).sortWithinPartitions(*group).mapInArrow(whole_groups, schema)

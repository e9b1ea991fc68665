"""Near-duplicate embeddings by a forest of random-projection trees.

Every tree splits the vectors again and again at the median of their projections on a random direction; vectors close
to a split go to both sides. Vectors of one leaf are compared exactly in double precision. A close pair that one tree
parts is very likely together in another; links of all trees are united, and each linked pair is counted once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickcast.llm.components import connected_components
from tickcast.llm.large_groups import meet_in_groups
from tickcast.llm.stored import stored

# The trees' splits are chosen on at most this many vectors; all vectors then run through them.
SAMPLE_ROWS = 20_000

# A vector with more copies than this gets its group from a broadcast table, not from one task of a shuffle.
MANY_COPIES = 100_000


class Forest:
    """Random-projection trees fitted on a sample of unit vectors."""

    def __init__(self, sample: np.ndarray, trees: int, leaf_share: float, spill: float, seed: int = 7):
        self.spill = spill
        self.directions: list[np.ndarray] = []
        self.nodes: list[tuple[int, float, int, int]] = []  # direction, threshold, left, right; leaves have direction -1
        rng = np.random.default_rng(seed)
        least = max(leaf_share * len(sample), 8)
        self.roots = [self._grow(sample, least, rng, 0) for _ in range(trees)]

    def _grow(self, rows: np.ndarray, least: float, rng: np.random.Generator, depth: int) -> int:
        at = len(self.nodes)
        self.nodes.append((-1, 0.0, 0, 0))
        if len(rows) > least and depth < 40:
            direction = rng.standard_normal(rows.shape[1])
            direction /= np.linalg.norm(direction)
            along = rows @ direction
            cut = float(np.median(along))
            left, right = along <= cut + self.spill, along >= cut - self.spill
            if max(left.sum(), right.sum()) < 0.9 * len(rows):  # else the vectors are too alike to part
                self.directions.append(direction)
                number = len(self.directions) - 1
                self.nodes[at] = (number, cut, self._grow(rows[left], least, rng, depth + 1), self._grow(rows[right], least, rng, depth + 1))
        return at

    def leaves(self, rows: np.ndarray) -> list[list[int]]:
        """Numbers of the leaves of all trees that hold each row, in increasing order."""
        found: list[list[int]] = [[] for _ in rows]
        todo = [(root, np.arange(len(rows))) for root in self.roots]
        while todo:
            node, at = todo.pop()
            direction, cut, left, right = self.nodes[node]
            if direction < 0:
                for i in at.tolist():
                    found[i].append(node)
            elif len(at):
                along = rows[at, : len(self.directions[direction])] @ self.directions[direction][: rows.shape[1]]
                todo += [(left, at[along <= cut + self.spill]), (right, at[along >= cut - self.spill])]
        return [sorted(f) for f in found]


def unit_rows(vectors: pa.Array) -> np.ndarray:
    """Rows of a list array as unit vectors in double precision; shorter ones are filled up with zeros.

    Scaling by the largest component first avoids overflow.
    """
    sizes = vectors.value_lengths().to_numpy()
    rows = np.zeros((len(vectors), sizes.max(initial=1)))
    rows[np.arange(rows.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def compare_leaf(table: pa.Table, least_cosine: float, block: int = 512) -> pa.Table:
    """Per vector of one leaf: how many vectors (copies included) it links with, and the lowest node that links reach within it.

    A pair that shares several leaves is counted in the first of them. Each row of links joins the groups of all that it
    names, so chains hold together whatever the order of their ids.
    """
    table = table.combine_chunks()
    ids, copies, side = (table[c].to_numpy() for c in ("node", "copies", "side"))
    rows = unit_rows(table["embedding"].combine_chunks())
    leaf = table["leaf"][0].as_py()
    lists = table["leaves"].combine_chunks()
    numbers, row_of = lists.flatten().to_numpy(), np.repeat(np.arange(len(ids)), lists.value_lengths().to_numpy())
    known, column = np.unique(numbers[numbers < leaf], return_inverse=True)
    earlier = np.zeros((len(ids), max(len(known), 1)), np.float32)  # which earlier leaves hold which rows
    earlier[row_of[numbers < leaf], column] = 1
    counts, lowest = np.zeros(len(ids), np.int64), ids.copy()
    for at in range(0, len(ids), block):
        part = slice(at, at + block)
        close = (rows[part] @ rows.T >= least_cosine) & (ids[part, None] != ids)
        if side.any():
            close &= side[part, None] != side
        if close.any():
            for i in np.flatnonzero(close.any(axis=1)):
                met = lowest[close[i]]
                if (met != lowest[at + i]).any():
                    met = np.unique(np.append(met, lowest[at + i]))
                    lowest[np.isin(lowest, met)] = met[0]
            counts[part] = (close & (earlier[part] @ earlier.T == 0)) @ copies
    linked = (counts > 0) | (lowest != ids)
    return pa.table({"node": ids[linked], "links": counts[linked], "low": lowest[linked]})


def near_duplicate_vectors(
    vectors: DataFrame, least_cosine: float = 0.95, trees: int = 4, leaf_rows: int = 400, spill: float = 0.03
) -> DataFrame:
    """Columns ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row of ``vectors`` (vec_id, embedding).

    Two vectors link if they are equally long and their cosine is ``least_cosine`` or more. Equal vectors are folded to
    one before the search and count as links of each other; so do the copies of a repeated row. A vector that is null,
    empty, all zero or holds a null or non-finite component links with nothing. ``component_id`` is the smallest vec_id
    that links reach. A row without an id is returned with no links, unkept.
    """
    spark = vectors.sparkSession
    value = F.col("embedding").cast("array<double>")
    sound = (F.size("embedding") > 0) & F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col("vec_id").isNotNull() & F.coalesce(sound & F.exists(value, lambda x: x != 0), F.lit(False))
    value = F.transform("embedding", lambda x: x + F.lit(0.0).cast("float"))  # -0.0 becomes 0.0, so equal vectors fold
    named = stored(vectors.select("vec_id", F.when(usable, value).alias("embedding")), "vectors")
    known = named.where(F.col("embedding").isNotNull())
    folded = known.groupBy("embedding").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))

    sample = folded.select("embedding").orderBy(F.xxhash64("embedding")).limit(SAMPLE_ROWS).toArrow()["embedding"].combine_chunks()
    share = leaf_rows / max(known.count(), 1)
    forest = spark.sparkContext.broadcast(Forest(unit_rows(sample), trees, share, spill) if len(sample) else None)

    @F.arrow_udf("array<bigint>")
    def leaves_of(embedding: pa.Array) -> pa.Array:
        """Leaves by number, with the vector's length on top, so that only equally long vectors meet."""
        sizes = embedding.value_lengths().to_numpy()
        found: list[list[int]] = [[] for _ in sizes]
        for size in np.unique(sizes).tolist():
            at = np.flatnonzero(sizes == size)
            for i, leaves in zip(at.tolist(), forest.value.leaves(unit_rows(embedding.take(pa.array(at))))):
                found[i] = [(size << 32) + leaf for leaf in leaves]
        return pa.array(found, pa.list_(pa.int64()))

    placed = folded.withColumn("leaves", leaves_of("embedding")).withColumn("node", F.monotonically_increasing_id())
    placed = stored(placed, "vector-leaves")  # from here on the nodes' numbers are fixed
    found = stored(
        meet_in_groups(
            placed.select("node", "copies", "embedding", "leaves", F.explode("leaves").alias("leaf")), "leaf", "node",
            lambda t: compare_leaf(t, least_cosine), "node bigint, links bigint, low bigint", most_rows=8_000,
        ),
        "vector-links",
    )
    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    members = connected_components(found.select("node", "low")).join(placed.select("node", "vec_id"), "node")
    lowest = members.groupBy("component").agg(F.min("vec_id").alias("component_id"))
    components = members.join(lowest, "component").select("node", "component_id")
    answer = placed.join(counts, "node", "left").join(components, "node", "left").select(
        "embedding",
        (F.col("copies") > MANY_COPIES).alias("common"),
        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
    )
    answer = stored(answer, "vector-groups")
    # At most one row for every MANY_COPIES vectors.
    common = F.broadcast(answer.where("common"))
    result = known.join(common, "embedding").union(
        known.join(common, "embedding", "left_anti").join(answer.where("not common"), "embedding").select("embedding", "vec_id", "common", "n_links", "component_id")
    ).select("vec_id", "n_links", "component_id")
    alone = named.where(F.col("embedding").isNull()).select("vec_id", F.lit(0).cast("bigint"), "vec_id")
    return result.union(alone).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))

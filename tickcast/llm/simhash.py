"""SimHash near-duplicates: 64-bit fingerprints of word shingles, linked when few bits differ.

Exact copies share a fingerprint and are folded before any comparison. The bits of the distinct fingerprints are cut into
two stripes more than the number of bits that may differ, so two linked fingerprints agree on at least two whole stripes
and meet in the shard of those stripes' values. Each shard is a vantage-point tree: every node parts its fingerprints by
their Hamming distance from one of them, and the triangle bound decides which branches a neighbourhood can reach. A
fingerprint near the border is looked for in both branches.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickcast.llm.components import connected_components
from tickcast.llm.large_groups import group_starts, meet_in_groups
from tickcast.llm.stored import stored
from tickcast.llm.text_bytes import LOWER

SEED = 42
LEAF = 64
FEW = 8

# A fingerprint with more copies than this gets its group from a broadcast table, not from one task of a shuffle.
MANY_COPIES = 10_000


def fingerprint_of(text: bytes, shingle: int) -> int:
    """SimHash of a text: a bit is set if more than half the shingle hashes set it; no words give zero."""
    words = text.translate(LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = [0, *ends[: max(0, len(words) - shingle)].tolist()]
    ends = (ends[min(shingle, len(words)) - 1 :] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts, ends)], "<u8")
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return int(np.packbits(2 * bits.sum(axis=0, dtype=np.int64) > len(hashes), bitorder="little").view("<u8")[0])


def simhash(text: Column, shingle: int = 4) -> Column:
    """64-bit SimHash (as a signed long) of each whole text's word shingles, repeats included.

    A-Z are lower-cased; words are parted by white space; a text of fewer words is one shingle. Null and texts without
    words have fingerprint zero.
    """

    @F.arrow_udf("bigint")
    def fingerprint(texts: pa.Array) -> pa.Array:
        found = [fingerprint_of(t.as_buffer().to_pybytes() if t.is_valid else b"", shingle) for t in texts]
        return pa.array(np.array(found, np.uint64).view(np.int64), pa.int64())

    return fingerprint(text)


def joined(close: np.ndarray) -> np.ndarray:
    """For each column of a boolean matrix, the first column that shared rows lead to."""
    reach = (close.T.astype(np.float32) @ close > 0) | np.eye(close.shape[1], dtype=bool)
    while (further := reach.astype(np.float32) @ reach > 0).sum() > reach.sum():
        reach = further
    return reach.argmax(axis=1)


def tree_groups(prints: np.ndarray, most: int, side: np.ndarray | None = None) -> tuple[np.ndarray, int]:
    """Lowest position that links within ``most`` bits reach from each position, and how many pairs were compared.

    ``prints`` are distinct. With ``side``, a boolean for each, only links between the two sides count. The tree holds
    one side, and the other, or else every fingerprint, is looked up in it. All look-ups descend together: a node hands
    to each branch those that the triangle bound cannot rule out.
    """
    group = np.arange(len(prints))
    whole = side is None or not side.any()
    todo = [(group, group) if whole else (np.flatnonzero(~side), np.flatnonzero(side))]
    compared = 0
    while todo:
        held, asked = todo.pop()
        if not len(held) or not len(asked):
            continue
        if len(held) > LEAF:
            away = np.bitwise_count(prints[held] ^ prints[held[0]]).astype(int)
            within = np.cumsum(np.bincount(away, minlength=65))
            radius = int(np.abs(within - len(held) / 2).argmin())
            if len(held) // 16 < within[radius] < len(held) - len(held) // 16:  # else too many lie equally far away
                far = np.bitwise_count(prints[asked] ^ prints[held[0]]).astype(int)
                compared += len(held) + len(asked)
                todo += [(held[away <= radius], asked[far <= radius + most]), (held[away > radius], asked[far > radius - most])]
                continue
        for at in range(0, len(held), LEAF):
            leaf = held[at : at + LEAF]
            close = np.bitwise_count(prints[asked][:, None] ^ prints[leaf]) <= most
            compared += close.size
            rows = np.flatnonzero(close.sum(axis=1) > whole * np.isin(asked, leaf))  # each meets itself, too
            if len(rows):
                close = close[rows]
                first = joined(close)
                ends = np.concatenate([asked[rows], leaf])
                heads = np.concatenate([first[close.argmax(axis=1)], first])
                for head in np.unique(heads[: len(rows)]):
                    met = np.unique(group[ends[heads == head]])
                    if len(met) > 1:
                        group[np.isin(group, met)] = met[0]
    return group, compared


def shard_links(table: pa.Table, most: int) -> pa.Table:
    """Links that connect what pairs within ``most`` bits connect in each of a table's shards.

    Most shards hold a few fingerprints; these are compared with their neighbours in the table, all shards at once.
    """
    signed, side = table["fingerprint"].to_numpy(), table["side"].to_numpy() > 0
    prints = signed.view(np.uint64)
    starts = group_starts(table, "shard")
    sizes = np.diff(starts, append=len(table))
    shard = np.repeat(np.arange(len(starts)), sizes)
    few = np.flatnonzero(np.repeat((sizes <= FEW) & (sizes > 1), sizes))
    parted = np.logical_or.reduceat(side, starts)[shard] if len(starts) else side
    found = []
    for step in range(1, FEW):
        a, b = few[:-step], few[step:]
        near = (shard[a] == shard[b]) & (np.bitwise_count(prints[a] ^ prints[b]) <= most) & ((side[a] != side[b]) | ~parted[a])
        found.append((a[near], b[near]))
    for i in np.flatnonzero(sizes > FEW):
        own = slice(starts[i], starts[i] + sizes[i])
        group, _ = tree_groups(prints[own], most, side[own])
        linked = np.flatnonzero(group != np.arange(len(group)))
        found.append((starts[i] + linked, starts[i] + group[linked]))
    a, b = (np.concatenate(x) for x in zip(*found))
    return pa.table({"a": signed[a], "b": signed[b]})


def near_duplicates(docs: DataFrame, shingle: int = 4, most_bits: int = 4) -> DataFrame:
    """Columns ``doc_id``, ``fingerprint`` (signed long) and ``component_id`` for every row of ``docs``.

    Fingerprints link at ``most_bits`` or fewer differing bits; ``component_id`` is the smallest doc_id that links
    reach. Repeated rows and texts share a component. Rows without an id take part like others, but never name a
    component unless no row in it has an id; then it is null. Rows without words have fingerprint zero.
    """
    prints = stored(docs.select("doc_id", simhash(F.col("text"), shingle).alias("fingerprint")), "fingerprints")
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies"))
    distinct = stored(distinct, "distinct-fingerprints")
    stripes = most_bits + 2
    edges = [64 * i // stripes for i in range(stripes + 1)]
    bits = [F.shiftrightunsigned("fingerprint", a).bitwiseAND((1 << b - a) - 1) for a, b in zip(edges, edges[1:])]
    # Each pair of stripes, with its number on top, so that shards of different pairs stay apart.
    shards = F.array(*[
        F.shiftleft(F.lit(n).cast("bigint"), 56).bitwiseXOR(F.shiftleft(bits[i], edges[j + 1] - edges[j])).bitwiseXOR(bits[j])
        for n, (i, j) in enumerate(combinations(range(stripes), 2))
    ])

    def compare(table: pa.Table) -> pa.Table:
        return shard_links(table, most_bits)

    sharded = distinct.select("fingerprint", F.explode(shards).alias("shard"))
    links = meet_in_groups(sharded, "shard", "fingerprint", compare, "a bigint, b bigint", several=True)
    linked = connected_components(links).withColumnRenamed("node", "fingerprint").join(distinct, "fingerprint")
    lowest = linked.groupBy("component").agg(F.min("first_id").alias("component_id"))
    linked = linked.join(lowest, "component").select("fingerprint", "component_id")
    named = distinct.join(linked, "fingerprint", "left").select(
        "fingerprint", F.coalesce("component_id", "first_id").alias("component_id"), (F.col("copies") > MANY_COPIES).alias("common")
    )
    named = stored(named, "fingerprint-groups")
    # At most one row for every MANY_COPIES documents.
    common = F.broadcast(named.where("common"))
    found = prints.join(common, "fingerprint").union(
        prints.join(common, "fingerprint", "left_anti").join(named.where("not common"), "fingerprint")
    )
    return found.select("doc_id", "fingerprint", "component_id")


def hex_digits(fingerprint: Column) -> Column:
    return F.lower(F.lpad(F.hex(fingerprint), 16, "0"))

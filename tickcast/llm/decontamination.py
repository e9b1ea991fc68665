"""Benchmark passages inside training documents.

The word windows of the benchmark form a broadcast hash set. Each document's windows are hashed in one vectorised
pass and looked up; every hit is then compared word for word. A benchmark too large for one set is taken in blocks of
a fixed size, each of which costs one more pass over the documents.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickcast.llm.stored import stored
from tickcast.llm.text_bytes import run_hashes, slices, word_spans

# Words are runs of digits, letters and characters beyond ASCII, after A-Z are lower-cased.
IN_WORD = np.array([0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80 for b in range(256)])

# Benchmark text in one broadcast set; its windows take about three times that in each Python worker.
BLOCK_BYTES = 16 << 20

HITS = "struct<n_words: bigint, spans: array<struct<first: int, after: int>>, items: array<string>>"
_HITS = pa.struct([
    ("n_words", pa.int64()),
    ("spans", pa.list_(pa.struct([("first", pa.int32()), ("after", pa.int32())]))),
    ("items", pa.list_(pa.string())),
])


class Windows:
    """Hash set of the benchmark's word windows, with what is needed to verify a hit and to name its items."""

    def __init__(self, items: list[tuple[str | None, str | None]], length: int):
        self.names = [name for name, _ in items]
        parts: dict[int, list[tuple]] = {}
        self.texts: list[bytes] = []
        row = 0
        for data, offsets in slices(pa.array([t for _, t in items], pa.string())):
            starts, ends = word_spans(data, IN_WORD)
            words = run_hashes(data, starts, ends)
            bounds = np.searchsorted(starts, offsets)
            for first, after in zip(bounds[:-1], bounds[1:]):
                self.texts.append(b" ".join(data[a:b].tobytes() for a, b in zip(starts[first:after], ends[first:after])))
                if n := min(length, int(after - first)):
                    at = np.arange(first, after - n + 1)
                    spaced = np.concatenate([[0], np.cumsum(ends[first:after] - starts[first:after] + 1)])
                    parts.setdefault(n, []).append(
                        (run_hashes(words, at, at + n), np.full(len(at), row), spaced[at - first], spaced[at - first + n] - 1)
                    )
                row += 1
        self.sets = {}
        for n, found in parts.items():
            hashes, rows, begin, end = (np.concatenate(x) for x in zip(*found))
            order = np.argsort(hashes, kind="stable")
            maybe = np.zeros(1 << 20, bool)
            maybe[hashes >> np.uint64(44)] = True
            self.sets[n] = maybe, hashes[order], rows[order].astype(np.int32), begin[order].astype(np.int32), end[order].astype(np.int32)

    def matches(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, list[tuple[int, int, int]]]:
        """Bounds of each text's words, and verified hits as (word position, length, benchmark row)."""
        starts, ends = word_spans(data, IN_WORD)
        bounds = np.searchsorted(starts, offsets)
        words = run_hashes(data, starts, ends)
        text_of = np.repeat(np.arange(len(offsets) - 1), np.diff(bounds))
        hits = []
        for n, (maybe, known, rows, begin, end) in self.sets.items():
            if len(words) < n:
                continue
            at = np.arange(len(words) - n + 1)
            hashes = run_hashes(words, at, at + n)
            at = np.flatnonzero(maybe[hashes >> np.uint64(44)] & (text_of[: len(at)] == text_of[n - 1 :]))
            lows, highs = (np.searchsorted(known, hashes[at], side) for side in ("left", "right"))
            for i, low, high in zip(at[highs > lows].tolist(), lows[highs > lows].tolist(), highs[highs > lows].tolist()):
                window = b" ".join(data[a:b].tobytes() for a, b in zip(starts[i : i + n], ends[i : i + n]))
                hits += [(i, n, rows[k]) for k in range(low, high) if self.texts[rows[k]][begin[k] : end[k]] == window]
        return bounds, hits


def merged_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for first, after in sorted(spans):
        if out and first <= out[-1][1]:
            out[-1] = out[-1][0], max(after, out[-1][1])
        else:
            out.append((first, after))
    return out


def _scan(windows, text: Column, earlier: Column) -> Column:
    """Hits of one broadcast block of the benchmark, joined to those that earlier blocks left."""

    @F.arrow_udf(HITS)
    def scan(texts: pa.Array, before: pa.Array) -> pa.Array:
        found, at = [], 0
        for data, offsets in slices(texts):
            bounds, hits = windows.value.matches(data, offsets)
            spans = [[] for _ in offsets[1:]]
            items = [set() for _ in offsets[1:]]
            for i, n, row in hits:
                text = int(np.searchsorted(bounds, i, "right")) - 1
                spans[text].append((int(i - bounds[text]), int(i - bounds[text]) + n))
                items[text].add(windows.value.names[row])
            for k, n_words in enumerate(np.diff(bounds).tolist()):
                if old := before[at + k].as_py():
                    spans[k] += [(s["first"], s["after"]) for s in old["spans"]]
                    items[k] |= set(old["items"])
                found.append({
                    "n_words": n_words,
                    "spans": [{"first": a, "after": b} for a, b in merged_spans(spans[k])],
                    "items": sorted(items[k] - {None}),
                })
            at += len(offsets) - 1
        return pa.array(found, _HITS)

    return scan(text, earlier)


def with_benchmark_hits(
    docs: DataFrame, benchmark: DataFrame, into: str = "benchmark_hits", length: int = 13, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Add a struct column ``into`` to documents: ``n_words``, hit word ``spans`` (end excluded) and ``items``.

    ``docs`` needs a column ``text``; ``benchmark`` needs ``item_id`` and ``text``. A window is ``length`` consecutive
    words of an item, or all words of a shorter one. Null and empty texts have no words and match nothing; items
    without an id mark words but are not listed; repeated items are listed once. Rows are judged one by one, so
    repeated documents and ids get equal results. A column already called ``into`` is replaced.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = -(-size // block_bytes) or 1
    docs = docs.withColumn(into, F.lit(None).cast(HITS))
    for block in range(n_blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block).collect()
        windows = spark.sparkContext.broadcast(Windows([tuple(r) for r in rows], length))
        if block:
            docs = stored(docs, "benchmark-hits")  # one set in memory at a time
        docs = docs.withColumn(into, _scan(windows, F.col("text"), F.col(into)))
    return docs


def n_hit(hits: Column) -> Column:
    """Number of words inside any hit span."""
    return F.aggregate(hits["spans"], F.lit(0).cast("bigint"), lambda n, s: n + s["after"] - s["first"])


def is_contaminated(hits: Column) -> Column:
    """Whether hits cover at least a twentieth of the document's words."""
    return (n_hit(hits) > 0) & (20 * n_hit(hits) >= hits["n_words"])


def without_hit_words(text: Column, hits: Column) -> Column:
    """The text with each hit span cut out, from its first word's start to its last word's end."""

    @F.arrow_udf("string")
    def cut(texts: pa.Array, found: pa.Array) -> pa.Array:
        out = []
        for text, hit in zip(texts.cast(pa.binary()).to_pylist(), found.field("spans").to_pylist()):
            if text and hit:
                starts, ends = word_spans(next(slices(pa.array([text]).cast(pa.string())))[0], IN_WORD)
                for s in reversed(hit):
                    text = text[: starts[s["first"]]] + text[ends[s["after"] - 1] :]
            out.append(text)
        return pa.array(out, pa.binary()).cast(pa.string())

    return cut(text, hits)

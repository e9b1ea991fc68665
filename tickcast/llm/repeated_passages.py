"""Long passages that occur more than once in a corpus, found with longest-previous-factor tests.

A byte position has an earlier match if, among the suffixes that begin with the same bytes, one stands at a smaller
position; it then lies next to it when suffixes are ordered by their beginnings and, among equals, by position. That
order is needed only among suffixes that can be equal, so the work is dealt out by content: of every window of
``length`` bytes the k-gram with the smallest hash is its anchor, equal windows have equal anchors, and a run of windows
with one anchor travels as one segment to the task that sorts all segments of that anchor. Segments whose anchor occurs
only once stay behind: a first pass counts anchors and leaves a bit filter of fixed size, which may let a few too many
through but holds no repeated one back.

A passage found in very many documents would bring all their segments to one task. Windows with such a common anchor are
counted one by one instead, by their hash, so that the work on one passage spreads over all tasks.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickcast.llm.text_bytes import run_hashes, slices

ANCHOR = 24  # bytes
TASK_BYTES = 4 << 20  # corpus text for each group of anchors; their segments take about as much
FILTER_BITS = 1 << 27  # for anchors that occur more than once
COMMON = 1_000  # segments; windows of anchors with more are counted one by one
WINDOWS_AT_ONCE = 500_000  # distinct ones that a task holds before it hands their counts on
CORE_STEP = 20  # neighbouring windows that are looked up by the bytes they share, before they are counted

SEGMENT = np.dtype([
    ("anchor", "<u8"), ("content", "<u8"), ("doc", "<i8"), ("text", "<i8"), ("start", "<i8"), ("windows", "<i4"), ("bytes", "<i4"),
])
_ZSTD = pa.Codec("zstd", 1)


def segments(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First window, number of windows, hash and place of the anchor of each run of windows that share one, within texts."""
    places = length - ANCHOR + 1
    if len(data) < length:
        return np.zeros(0, int), np.zeros(0, int), np.zeros(0, np.uint64), np.zeros(0, int)
    at = np.arange(len(data) - ANCHOR + 1)
    grams = run_hashes(data, at, at + ANCHOR)
    # Hash and place in one number: the smallest is the smallest hash and, of equal ones, the leftmost.
    least = (grams >> np.uint64(28) << np.uint64(28)) | at.astype(np.uint64)
    span = 1
    while 2 * span <= places:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if span < places:
        least = np.minimum(least[: len(least) - places + span], least[places - span :])
    anchors = (least & np.uint64((1 << 28) - 1)).astype(np.int64)
    ends = np.repeat(offsets[1:] - 1, np.diff(offsets))[: len(anchors)]
    valid = np.arange(len(anchors)) + length <= ends
    new = valid.copy()
    new[1:] &= (anchors[1:] != anchors[:-1]) | ~valid[:-1]
    first = np.flatnonzero(new)
    closing = np.flatnonzero(valid & np.append(new[1:] | ~valid[1:], True))
    return first, closing - first + 1, grams[anchors[first]], anchors[first]


def frequent(
    texts: DataFrame, hashes: Callable[[np.ndarray, np.ndarray], np.ndarray], *least: int, bits: int = FILTER_BITS
) -> list[np.ndarray]:
    """For each number in ``least``, a bit filter of the ``hashes`` that the column ``text`` holds so many times or more."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [hashes(*s) for s in slices(batch.column(0), lower=False)]
            keys, n = np.unique(np.concatenate(found or [np.zeros(0, np.uint64)]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n)], ["hash", "n"])

    counted = texts.select("text").mapInArrow(count, "hash bigint, n bigint").groupBy("hash").agg(F.sum("n").alias("n"))
    words = counted.where(F.col("n") >= min(least)).groupBy(
        F.shiftright(F.col("hash").bitwiseAND(bits - 1), 6).alias("word")
    ).agg(*[F.expr(f"bit_or(if(n >= {m}, shiftleft(1L, cast(hash & 63 as int)), 0L))").alias(f"mask_{i}") for i, m in enumerate(least)]).toArrow()
    tables = []
    for i in range(len(least)):
        table = np.zeros(bits // 64, np.int64)
        table[words["word"].to_numpy()] = words[f"mask_{i}"].to_numpy()
        tables.append(table.view(np.uint64))
    return tables


def passes(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which hashes a bit filter holds; it may name a few others too, always the same ones."""
    words = table[(hashes & np.uint64(64 * len(table) - 1)) >> np.uint64(6)]
    return (words >> (hashes & np.uint64(63)) & np.uint64(1)).astype(bool)


def common_windows(
    data: np.ndarray, offsets: np.ndarray, length: int, common: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Place, anchor and core of each window with a common anchor, and whether it is the first with its core.

    Equal windows have their anchor at the same distance from their start. Up to ``CORE_STEP`` neighbours, cut off at
    fixed distances, share a core: the bytes that lie in all of them. A window can only repeat if its core does.
    """
    found = segments(data, offsets, length)
    first, windows, anchors, places = (x[passes(common, found[2])] for x in found)
    segment = np.repeat(np.arange(len(first)), windows)
    at = first[segment] + np.arange(len(segment)) - np.repeat(np.cumsum(windows) - windows, windows)
    step = (places[segment] - at) // CORE_STEP
    opens = np.ones(len(at), bool)
    opens[1:] = (segment[1:] != segment[:-1]) | (step[1:] != step[:-1])
    latest = places[segment[opens]] - step[opens] * CORE_STEP
    cores = run_hashes(data, latest, latest - CORE_STEP + 1 + length)
    return at, anchors[segment], cores[np.cumsum(opens) - 1], opens


def _beginnings(text: np.ndarray, begin: np.ndarray, length: int, block: int = 1 << 19) -> np.ndarray:
    """Hash of the ``length`` bytes from each position in ``begin``, one block of the text at a time."""
    hashes = np.zeros(len(begin), np.uint64)
    order = np.argsort(begin, kind="stable")
    cuts = np.searchsorted(begin[order], np.arange(0, len(text) + block, block))
    for i, (a, b) in enumerate(zip(cuts, cuts[1:])):
        at = begin[order[a:b]] - i * block
        hashes[order[a:b]] = run_hashes(text[i * block : (i + 1) * block + length], at, at + length)
    return hashes


def _packed(parts: list[tuple[np.ndarray, list[bytes]]], groups: int) -> pa.RecordBatch:
    """One row per group of anchors: its segments' table and their texts, each distinct text once."""
    table = np.concatenate([t for t, _ in parts])
    texts = [x for _, xs in parts for x in xs]
    group = (table["anchor"] % np.uint64(groups)).astype(np.int64)
    order = np.lexsort((table["content"], table["anchor"], group))
    sorted_table = table[order]
    again = np.zeros(len(order), bool)
    again[1:] = (sorted_table["anchor"][1:] == sorted_table["anchor"][:-1]) & (sorted_table["content"][1:] == sorted_table["content"][:-1])
    sorted_table["bytes"][again] = 0
    rows = []
    cuts = np.flatnonzero(np.diff(group[order], prepend=-1)).tolist()
    for a, b in zip(cuts, [*cuts[1:], len(order)]):
        text = b"".join([texts[i] for i, repeat in zip(order[a:b].tolist(), again[a:b].tolist()) if not repeat])
        rows.append((int(group[order[a]]), sorted_table[a:b].tobytes(), _ZSTD.compress(text, asbytes=True), len(text)))
    columns = list(zip(*rows)) or [[], [], [], []]
    return pa.RecordBatch.from_arrays(
        [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.binary(), pa.binary(), pa.int64()))],
        ["anchors", "segments", "texts", "size"],
    )


def _matched(table: pa.Table, length: int, keep_first: bool) -> pa.Table:
    """Spans of bytes covered by windows that have a match elsewhere or, with ``keep_first``, an earlier one."""
    tables, texts, size = [], [], 0
    for part, packed, n in zip(table["segments"], table["texts"], table["size"].to_pylist()):
        rows = np.frombuffer(part.as_py(), SEGMENT)
        tables.append((rows, np.cumsum(rows["bytes"]) - rows["bytes"] + size))
        texts.append(np.frombuffer(_ZSTD.decompress(packed.as_buffer(), n), np.uint8))
        size += n
    rows, place = (np.concatenate(x) for x in zip(*tables))
    text = np.concatenate(texts)
    order = np.lexsort((rows["start"], rows["text"], rows["doc"], rows["content"], rows["anchor"]))
    rows, place = rows[order], place[order]

    # Equal segments match as a whole; of each distinct one the first stands for all in the search below.
    first = np.ones(len(rows), bool)
    first[1:] = (rows["anchor"][1:] != rows["anchor"][:-1]) | (rows["content"][1:] != rows["content"][:-1])
    number = np.cumsum(first) - 1
    copies = np.bincount(number)
    whole = ~first if keep_first else copies[number] > 1
    spans = [(rows[whole]["doc"], rows[whole]["text"], rows[whole]["start"], rows[whole]["start"] + rows[whole]["windows"] + length - 1)]

    # Only anchors with several distinct segments can have windows that match in part.
    has_text = np.flatnonzero(rows["bytes"] > 0)
    text_at = np.zeros(len(copies), np.int64)
    text_at[number[has_text]] = place[has_text]
    chosen = rows[first]
    different = np.zeros(len(chosen), bool)
    different[1:] = chosen["anchor"][1:] == chosen["anchor"][:-1]
    different[:-1] |= different[1:]
    chosen, text_at = chosen[different], text_at[different]
    if len(chosen):
        rank = np.empty(len(chosen), np.int64)  # segments by position in the corpus
        rank[np.lexsort((chosen["start"], chosen["text"], chosen["doc"]))] = np.arange(len(chosen))
        segment = np.repeat(np.arange(len(chosen)), chosen["windows"])
        within = np.arange(len(segment)) - np.repeat(np.cumsum(chosen["windows"]) - chosen["windows"], chosen["windows"])
        begin = text_at[segment] + within
        beginnings = _beginnings(text, begin, length)
        order = np.lexsort((within, rank[segment], beginnings))
        earlier = np.zeros(len(order), bool)
        earlier[1:] = beginnings[order][1:] == beginnings[order][:-1]
        match = np.zeros(len(order), bool)
        match[order] = earlier if keep_first else earlier | np.append(earlier[1:], False)
        edge = np.diff(segment, prepend=-1) != 0
        opens = np.flatnonzero(match & (edge | ~np.append(False, match[:-1])))
        closes = np.flatnonzero(match & (np.append(edge[1:], True) | ~np.append(match[1:], False)))
        hit = chosen[segment[opens]]
        spans.append((hit["doc"], hit["text"], hit["start"] + within[opens], hit["start"] + within[closes] + length))
    return pa.table(dict(zip(("doc", "text_hash", "first", "after"), (np.concatenate(x) for x in zip(*spans)))))


def common_spans(keyed: DataFrame, length: int, keep_first: bool, common: Broadcast) -> DataFrame:
    """The spans of ``repeated_spans`` for windows with a common anchor.

    Each distinct window is counted and its first place kept. What has no match is then known by place: with
    ``keep_first`` the first places, else those of windows that occur once. All others are covered.
    """

    def cores_of(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        _, _, cores, opens = common_windows(data, offsets, length, common.value)
        return cores[opens]

    repeated = keyed.sparkSession.sparkContext.broadcast(frequent(keyed, cores_of, 2)[0])

    def candidates(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, ...]]:
        doc, text_hash = batch.column("doc").to_numpy(), batch.column("text_hash").to_numpy()
        row = 0
        for data, offsets in slices(batch.column("text"), lower=False):
            at, anchors, cores, _ = common_windows(data, offsets, length, common.value)
            chosen = passes(repeated.value, cores)
            at, anchors = at[chosen], anchors[chosen]
            text = np.searchsorted(offsets, at, "right") - 1
            yield data, at, anchors, doc[row + text], text_hash[row + text], at - offsets[text]
            row += len(offsets) - 1

    def merged(parts: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
        """One entry for each distinct window: its lowest place and its number."""
        anchors, hashes, doc, text_hash, place, n = map(np.concatenate, zip(*parts))
        order = np.lexsort((place, text_hash, doc, hashes, anchors))
        new = np.ones(len(order), bool)
        new[1:] = (hashes[order][1:] != hashes[order][:-1]) | (anchors[order][1:] != anchors[order][:-1])
        total = np.add.reduceat(n[order], np.flatnonzero(new)) if len(order) else n
        return *(x[order[new]] for x in (anchors, hashes, doc, text_hash, place)), total

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, fresh = [], 0
        for batch in batches:
            for data, at, anchors, doc, text_hash, place in candidates(batch):
                hashes = run_hashes(data, at, at + length)
                held.append(merged([(anchors.view(np.int64), hashes.view(np.int64), doc, text_hash, place, np.ones(len(at), np.int64))]))
                fresh += len(held[-1][0])
                if fresh >= WINDOWS_AT_ONCE:
                    held, fresh = [merged(held)], 0
                    if len(held[0][0]) >= WINDOWS_AT_ONCE:
                        yield pa.RecordBatch.from_arrays([*map(pa.array, held.pop())], ["anchor", "hash", "doc", "text_hash", "at", "n"])
        if held:
            yield pa.RecordBatch.from_arrays([*map(pa.array, merged(held))], ["anchor", "hash", "doc", "text_hash", "at", "n"])

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, at, _, doc, text_hash, place in candidates(batch):
                opens = np.flatnonzero(np.diff(at, prepend=-2) != 1)
                n = np.diff(np.append(opens, len(at)))
                columns = [*(pa.array(x[opens]) for x in (doc, text_hash, place)), pa.array(n)]
                yield pa.RecordBatch.from_arrays(columns, ["doc", "text_hash", "at", "windows"])

    @F.arrow_udf("array<struct<first: bigint, after: bigint>>")
    def covered(found: pa.Array) -> pa.Array:
        rows = []
        for places in found:
            at, windows = (places.values.field(i).to_numpy() for i in (0, 1))
            alone, spans = np.unique(at[windows == 0]), []
            for (start, n), copies in Counter(zip(at[windows > 0].tolist(), windows[windows > 0].tolist())).items():
                # Equal rows match each other throughout.
                gaps = alone[slice(*np.searchsorted(alone, (start, start + n)))] if copies == 1 else alone[:0]
                edges = np.concatenate([[start - 1], gaps, [start + n]])
                wide = np.flatnonzero(np.diff(edges) > 1)
                spans += [{"first": a + 1, "after": b - 1 + length} for a, b in zip(edges[wide].tolist(), edges[wide + 1].tolist())]
            rows.append(spans)
        return pa.array(rows, pa.list_(pa.struct([("first", pa.int64()), ("after", pa.int64())])))

    counted = keyed.mapInArrow(count, "anchor bigint, hash bigint, doc bigint, text_hash bigint, at bigint, n bigint")
    counted = counted.groupBy("anchor", "hash").agg(F.min(F.struct("doc", "text_hash", "at")).alias("lowest"), F.sum("n").alias("n"))
    alone = (counted if keep_first else counted.where("n = 1")).select("lowest.*", F.lit(0).cast("bigint").alias("windows"))
    places = keyed.mapInArrow(runs, "doc bigint, text_hash bigint, at bigint, windows bigint").union(alone)
    found = places.groupBy("doc", "text_hash").agg(F.collect_list(F.struct("at", "windows")).alias("places"))
    return found.select("doc", "text_hash", F.inline(covered("places")))


def repeated_spans(docs: DataFrame, length: int = 400, keep_first: bool = True) -> DataFrame:
    """Columns ``doc``, ``text_hash``, ``first`` and ``after``: overlapping byte spans of ``docs`` that occur elsewhere.

    ``doc`` is the doc_id, or the smallest long for rows without one; with ``text_hash`` it tells documents apart.
    """
    keyed = docs.select(*document_key(), "text").where(F.octet_length("text") >= length)
    total = keyed.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = total // TASK_BYTES + 1
    context = docs.sparkSession.sparkContext
    tables = frequent(keyed, lambda data, offsets: segments(data, offsets, length)[2], 2, COMMON + 1)
    any_common = tables[1].any()
    tables[0] &= ~tables[1]
    repeated, common = map(context.broadcast, tables)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held = [], 0
        for batch in batches:
            doc, text_hash = batch.column("doc").to_numpy(), batch.column("text_hash").to_numpy()
            at = 0
            for data, offsets in slices(batch.column("text"), lower=False):
                first, windows, anchors, _ = segments(data, offsets, length)
                shared = passes(repeated.value, anchors)
                first, windows, anchors = first[shared], windows[shared], anchors[shared]
                text_of = np.searchsorted(offsets, first, "right") - 1
                table = np.zeros(len(first), SEGMENT)
                table["anchor"], table["windows"], table["bytes"] = anchors, windows, windows + length - 1
                table["content"] = run_hashes(data, first, first + table["bytes"])
                table["doc"], table["text"], table["start"] = doc[at + text_of], text_hash[at + text_of], first - offsets[text_of]
                raw = data.tobytes()
                parts.append((table, [raw[a:b] for a, b in zip(first.tolist(), (first + table["bytes"]).tolist())]))
                at += len(offsets) - 1
                held += len(data)
                if held >= TASK_BYTES:
                    yield _packed(parts, groups)
                    parts, held = [], 0
        if parts:
            yield _packed(parts, groups)

    packed = keyed.mapInArrow(cut, "anchors bigint, segments binary, texts binary, size bigint")
    spans = packed.groupBy("anchors").applyInArrow(
        lambda table: _matched(table, length, keep_first), "doc bigint, text_hash bigint, first bigint, after bigint"
    )
    return spans.union(common_spans(keyed, length, keep_first, common)) if any_common else spans


def document_key():
    return F.coalesce("doc_id", F.lit(-(1 << 63))).alias("doc"), F.xxhash64("text").alias("text_hash")


RESULT = pa.struct([
    ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.string()), ("kept_sha256", pa.string()),
])


def without_repeats(docs: DataFrame, length: int = 400, keep_first: bool = True, into: str = "repeats", texts: bool = True) -> DataFrame:
    """Add a struct column ``into`` with what is left of each text once repeated passages are cut out.

    A byte goes if a string of ``length`` bytes over it also starts elsewhere in the corpus, the same text included;
    with ``keep_first`` the occurrence with the smallest doc_id and place stays. Fields: ``n_bytes``, ``n_removed``,
    ``n_spans`` (maximal removed runs), ``kept`` (null unless ``texts``; bytes of characters cut in two are dropped)
    and ``kept_sha256`` of the remaining bytes. Null counts as empty. Rows equal in id and text share one result: with
    ``keep_first`` all of them but one count as repeats, and since they cannot be told apart, all are cut.
    """
    spans = repeated_spans(docs, length, keep_first).groupBy("doc", "text_hash").agg(
        F.collect_list(F.struct("first", "after")).alias("spans")
    )

    @F.arrow_udf("n_bytes bigint, n_removed bigint, n_spans bigint, kept string, kept_sha256 string")
    def cut(values: pa.Array, found: pa.Array) -> pa.Array:
        rows = []
        for value, spans in zip(values, found):
            raw = value.as_buffer().to_pybytes() if value.is_valid else b""
            kept, at, runs, end = [], 0, 0, -1
            for first, after in sorted((s["first"], s["after"]) for s in spans.as_py() or []):
                runs += first > end
                kept.append(raw[at : max(first, at)])
                at = end = max(at, after)
            left = b"".join([*kept, raw[at:]])
            rows.append({
                "n_bytes": len(raw), "n_removed": len(raw) - len(left), "n_spans": runs,
                "kept": left.decode("utf-8", "ignore") if texts else None, "kept_sha256": hashlib.sha256(left).hexdigest(),
            })
        return pa.array(rows, RESULT)

    doc, text_hash = document_key()
    spans = spans.select(F.struct("doc", "text_hash").alias("_key"), F.col("spans").alias("_spans"))
    keyed = docs.withColumn("_key", F.struct(doc, text_hash))
    return keyed.join(spans, "_key", "left").withColumn(into, cut("text", "_spans")).drop("_key", "_spans")

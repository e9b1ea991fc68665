"""Collocations: phrases whose words stand together more often than apart, mined by Toivonen's sampling method.

A sample of the documents proposes phrases. One pass over all documents then counts exactly the proposed phrases and
their negative border, the shortest phrases around them that were not proposed. Border phrases that turn out frequent
are failures of the sample: they join the proposals, and another pass counts what they open up. Passes end when no
border phrase fails, after at most as many as a phrase has words, so no frequent phrase is ever missed.

Proposals are kept as bit tables that every task gets: 8 bits or more for each proposal, up to a fixed size. A bit set by another phrase only makes a task
count a phrase too many; counts themselves are always taken over the phrases' text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickcast.llm.bit_table import empty_table, holds, with_members
from tickcast.llm.stored import stored
from tickcast.llm.text_bytes import run_hashes, slices, word_spans

SAMPLE_SHARE = 0.1
SAMPLE_LEAST = 2  # occurrences in the sample that make a phrase a proposal
SLICE_BYTES = 600_000  # a task's arrays take about 40 times as much
ROWS_AT_ONCE = 20_000

_BREAK = np.isin(np.arange(256), list(b".,;:!?\n\x0b\x0c\r"))
_IN_WORD = ~_BREAK & ~np.isin(np.arange(256), list(b" \t"))

COUNTS = "lang string, words int, phrase string, n bigint"


def _pair_hashes(first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Hash of a phrase from those of its words but the last and of its last word."""
    mixed = (first ^ (first >> np.uint64(31))) * np.uint64(0x9FB21C651E98DF25) + last
    return mixed ^ (mixed >> np.uint64(29))


def _word_hashes(words: pa.StringArray) -> np.ndarray:
    offsets = np.frombuffer(words.buffers()[1], np.int32)[words.offset : words.offset + len(words) + 1].astype(np.int64)
    data = np.frombuffer(words.buffers()[2] or b"", np.uint8)
    return run_hashes(data, offsets[:-1], offsets[1:])


def _in(table: np.ndarray | None, hashes: np.ndarray) -> np.ndarray:
    """Which hashes the table holds; without a table all count as held."""
    return np.ones(len(hashes), bool) if table is None else holds(table, hashes)


def _slice_phrases(data: np.ndarray, longest: int, new: list, old: list | None) -> Iterator[tuple[int, pa.Array, np.ndarray]]:
    """Length, phrases and occurrences of what one slice of text adds to the counts; length 0 stands for all words.

    A phrase counts if the table of its length less one in ``new`` holds both its beginning and its end, unless the
    tables in ``old``, those of the pass before, held them too.
    """
    starts, ends = word_spans(data, _IN_WORD)
    if not len(starts):
        return
    lengths = ends - starts
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    every = pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(data[_IN_WORD[data]].tobytes()))
    coded = every.dictionary_encode()
    words, word_at = coded.dictionary, coded.indices.to_numpy().astype(np.int64)
    if old is None:
        yield 0, pa.array([""]), np.array([len(starts)])
        yield 1, words, np.bincount(word_at, minlength=len(words))
    piece = np.searchsorted(np.flatnonzero(_BREAK[data]), starts)
    word_hashes = _word_hashes(words)
    hashes, phrases, code = word_hashes, words, word_at
    at = np.arange(len(starts))  # where the phrases of the present length begin; code numbers the phrase there
    for length in range(2, longest + 1):
        in_new = _in(new[length - 2], hashes)[code]
        in_old = np.zeros(len(code), bool) if old is None else _in(old[length - 2], hashes)[code]
        if old is not None and length > 2:
            in_old &= was_open
        follows = np.flatnonzero((at[1:] == at[:-1] + 1) & in_new[1:] & in_new[:-1])
        follows = follows[piece[at[follows]] == piece[at[follows] + length - 1]]
        if not len(follows):
            return
        both_old = in_old[follows] & in_old[follows + 1]
        at, first = at[follows], code[follows]
        keys, place, code, n = np.unique(first * len(words) + word_at[at + length - 1], return_index=True, return_inverse=True, return_counts=True)
        first, last = np.divmod(keys, len(words))
        added = np.flatnonzero(~both_old[place])  # the same for all places of a phrase
        for part in np.split(added, range(ROWS_AT_ONCE, len(added), ROWS_AT_ONCE)):
            yield length, pc.binary_join_element_wise(phrases.take(pa.array(first[part])), words.take(pa.array(last[part])), " "), n[part]
        if length < longest:
            phrases = pc.binary_join_element_wise(phrases.take(pa.array(first)), words.take(pa.array(last)), " ")
            hashes, was_open = _pair_hashes(hashes[first], word_hashes[last]), both_old


def phrase_counts(texts: DataFrame, longest: int, least: int, new: list, old: list | None = None) -> DataFrame:
    """Phrases of ``texts`` (``lang``, ``text``) with ``least`` occurrences or more, as ``lang, words, phrase, n``.

    The rows with ``words`` 0 hold each language's number of words. See :func:`_slice_phrases` for ``new`` and ``old``.
    """
    spark = texts.sparkSession
    tables = spark.sparkContext.broadcast((new, old))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        new, old = tables.value
        for batch in batches:
            for lang in pc.unique(batch["lang"]):
                for data, _ in slices(batch.filter(pc.equal(batch["lang"], lang))["text"], slice_bytes=SLICE_BYTES):
                    for words, phrases, n in _slice_phrases(data, longest, new, old):
                        length = pa.repeat(pa.scalar(words, pa.int32()), len(n))
                        yield pa.record_batch([pa.repeat(lang, len(n)), length, phrases, pa.array(n, pa.int64())], ["lang", "words", "phrase", "n"])

    found = texts.mapInArrow(count, COUNTS)
    return found.groupBy("lang", "words", "phrase").agg(F.sum("n").alias("n")).where((F.col("n") >= least) | (F.col("words") == 0))


def with_phrases(table: np.ndarray, phrases: DataFrame) -> np.ndarray:
    """A copy of the bit table that also holds ``phrases``, all of one length."""

    @F.arrow_udf("bigint")
    def hashes(phrases: pa.Array) -> pa.Array:
        of_words = _word_hashes(pa.concat_arrays([pc.split_pattern(phrases, " ").flatten()])).reshape(len(phrases), -1)
        return pa.array(reduce(_pair_hashes, of_words.T).view(np.int64))

    return with_members(table, phrases, hashes("phrase"))


def frequent_phrases(docs: DataFrame, longest: int, least: int, sample_share: float = SAMPLE_SHARE) -> DataFrame:
    """Every phrase of 1 to ``longest`` words with ``least`` occurrences or more: ``lang, words, phrase, n``.

    The result is the same whatever ``sample_share`` is; a poor sample only costs further passes.
    """
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    sample = texts.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(sample_share * 1_000_000))
    lengths = range(1, longest)
    proposed = stored(phrase_counts(sample, longest - 1, SAMPLE_LEAST, [None] * longest), "phrases-proposed")
    tables = [with_phrases(empty_table(of_length.count()), of_length) for of_length in (proposed.where(F.col("words") == k) for k in lengths)]
    counted = stored(phrase_counts(texts, longest, least, tables), "phrases-counted")
    latest = counted
    while True:
        wider = [with_phrases(table, latest.where(F.col("words") == k)) for k, table in zip(lengths, tables)]
        if all(np.array_equal(a, b) for a, b in zip(tables, wider)):
            return counted
        latest = stored(phrase_counts(texts, longest, least, wider, tables), "phrases-counted")
        counted, tables = counted.union(latest), wider


def _score(whole: Column, first: Column, rest: Column) -> Column:
    """Millionths of ``whole**2 / (first * rest)``, rounded down, exact for counts below 10**16."""
    whole = whole.cast("decimal(16,0)")
    return F.call_function(
        "div", whole * whole * F.lit(1_000_000).cast("decimal(7,0)"), first.cast("decimal(19,0)") * rest.cast("decimal(19,0)")
    )


def _part(phrase: Column, start: Column, words: Column) -> Column:
    """``words`` words of a phrase, the first of them at the 1-based place ``start``."""
    return F.array_join(F.slice(F.split(phrase, " "), start, words), " ")


def collocations(
    docs: DataFrame, longest: int = 3, least: int = 10, top: int = 2000, inside_percent: int = 50, sample_share: float = SAMPLE_SHARE
) -> DataFrame:
    """The ``top`` phrases of each language whose words belong together most firmly.

    Texts are lower-cased (A to Z) and cut at punctuation and line ends; words stand between spaces and tabs. A phrase
    has 2 to ``longest`` words and ``least`` occurrences or more. It scores the square of its count over the product of
    the counts of its two parts, in millionths, at the cut where that is lowest. One that mostly occurs inside a longer
    phrase, in ``inside_percent`` of its occurrences or more, is left out.

    Returns ``lang, rank, phrase, a, l, r, n, score``: occurrences of the phrase, of its first part and of its rest, and
    the language's number of words. A null ``lang`` counts as ``und``. Null and empty texts hold no words, repeated
    rows count again, and other columns are ignored; a language without phrases has no rows.
    """
    found = stored(frequent_phrases(docs, longest, least, sample_share), "phrases")
    counts = found.where("words > 0").select("lang", "phrase", "n")
    phrases = found.where("words > 1")

    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "n", "k", _part(F.col("phrase"), F.lit(1), F.col("k")).alias("first"), _part(F.col("phrase"), F.col("k") + 1, F.col("words")).alias("rest"))
    cuts = cuts.join(counts.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")), ["lang", "first"])
    cuts = cuts.join(counts.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"])
    lowest = F.min(F.struct(_score(F.col("n"), F.col("l"), F.col("r")).alias("score"), "k", "l", "r"))
    scored = cuts.groupBy("lang", "phrase", F.col("n").alias("a")).agg(lowest.alias("cut"))

    places = F.explode(F.sequence(F.lit(1), F.col("words") - F.col("length") + 1))
    within = phrases.where("words > 2").select("*", F.explode(F.sequence(F.lit(2), F.col("words") - 1)).alias("length"))
    within = within.select("lang", "phrase", "length", "n", places.alias("start"))
    within = within.groupBy("lang", _part(F.col("phrase"), F.col("start"), F.col("length")).alias("phrase")).agg(F.max("n").alias("longer"))
    kept = scored.join(within, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("longer") < inside_percent * F.col("a"), F.lit(True)))

    # Each language is trimmed in many groups first, so no task sorts all of its phrases.
    order = [F.desc("cut.score"), F.desc("a"), F.asc("phrase")]
    parts = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(128))).orderBy(*order)
    trimmed = kept.withColumn("rank", F.row_number().over(parts)).where(F.col("rank") <= top)
    ranked = trimmed.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("bigint"))
    sizes = found.where("words = 0").groupBy("lang").agg(F.sum("n").alias("n"))
    return ranked.where(F.col("rank") <= top).join(sizes, "lang").select(
        "lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"
    )

"""Token counts of whole documents from the piece counts of their distinct pre-tokens.

A sentencepiece BPE vocabulary whose pieces never hold a space after another character cannot merge across the
border between a word and the space that follows it. A text therefore falls apart into pre-tokens, each a run of
spaces with the word behind it, whose piece counts add up to the count of the text.

The corpus is read twice. The first pass gathers the distinct pre-tokens of all documents and counts the pieces of
each once. The second takes the pre-token frequencies of every document, joins them to those counts and sums; no
document is ever turned into ids. The most frequent pre-tokens, a table of bounded size, go to every task, so the
pairs that remain for the shuffled join are those of rare words, and none of its keys is hot.
"""

from __future__ import annotations

import functools
import hashlib
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickcast.llm.stored import stored
from tickcast.llm.tokenizer_files import tokenizer_file

FREQUENT = 200_000
LONGEST_KEY = 40
CHARS_AT_ONCE = 16_000_000

_PRE_TOKEN = re.compile(" *[^ ]+| +")


def pre_tokens(text: str) -> list[str]:
    """The text's pre-tokens, each without its first space; the model puts a space before a text, so do we.

    The model writes spaces as U+2581 and takes that character in a text for a space.
    """
    text = text.replace("\u2581", " ")
    if "  " in text or text[:1] == " " or text[-1:] == " ":
        return [t[1:] for t in _PRE_TOKEN.findall(f" {text}")]
    return text.split(" ") if text else []


def key_of(pre_token: str) -> str:
    """The pre-token itself or, where it is long, its digest, which is longer than any short pre-token."""
    return pre_token if len(pre_token) <= LONGEST_KEY else hashlib.sha256(pre_token.encode()).hexdigest()


@functools.cache
def piece_model(model_file: str):
    """The sentencepiece model, loaded once for each Python worker."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    if any(re.search("[^▁]▁", model.id_to_piece(i)) for i in range(model.get_piece_size())):
        raise ValueError(f"{model_file}: pieces run across word borders, so pre-tokens cannot be counted alone")
    return model


def pre_token_pieces(texts: DataFrame, model_file: str | None = None) -> DataFrame:
    """Columns ``key``, ``n`` (occurrences) and ``pieces`` for every distinct pre-token of the one column of ``texts``."""

    def occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, chars = Counter(), 0
        for batch in batches:
            for text in batch.column(0):
                text = text.as_py() or ""
                seen.update(pre_tokens(text))
                chars += len(text)
                if chars > CHARS_AT_ONCE:
                    yield pa.record_batch([list(map(key_of, seen)), list(seen), list(seen.values())], ["key", "pre_token", "n"])
                    seen, chars = Counter(), 0
        if seen:
            yield pa.record_batch([list(map(key_of, seen)), list(seen), list(seen.values())], ["key", "pre_token", "n"])

    @F.arrow_udf("bigint")
    def pieces(words: pa.Array) -> pa.Array:
        model = piece_model(model_file or tokenizer_file("piece_bpe_32k.model"))
        # The empty pre-token is a single space at the end of a text.
        return pa.array([len(model.encode(w)) if w else 1 for w in words.to_pylist()], pa.int64())

    found = texts.mapInArrow(occurrences, "key string, pre_token string, n bigint")
    return found.groupBy("key", "pre_token").agg(F.sum("n").alias("n")).select("key", "n", pieces("pre_token").alias("pieces"))


def most_frequent(pieces: DataFrame, at_most: int) -> DataFrame:
    """Pre-tokens above the lowest power of two that no more than ``at_most`` of them reach."""
    sizes = pieces.groupBy(F.length(F.bin("n")).alias("digits")).count().orderBy(F.desc("digits")).collect()
    threshold = 1 << 63
    for size in sizes:
        at_most -= size["count"]
        if at_most < 0:
            break
        threshold = 1 << size["digits"] - 1
    return pieces.where(F.col("n") >= threshold) if threshold < 1 << 63 else pieces.limit(0)


def with_token_counts(
    docs: DataFrame, into: str = "n_tokens", model_file: str | None = None, frequent: int = FREQUENT
) -> DataFrame:
    """The rows of ``docs`` without their ``text``, with its number of tokens (long) in the column ``into``.

    Begin, end and other added tokens are not counted. Null and empty texts count zero; repeated rows stay, with equal
    counts. ``docs`` needs a column beside ``text``. ``model_file`` is a sentencepiece BPE model; by default the 32k
    model in TOKENIZER_DIR. ``frequent`` bounds the number of pre-tokens whose counts every task gets.
    """
    pieces = stored(pre_token_pieces(docs.select("text"), model_file), "pre-tokens")
    common = dict(map(tuple, most_frequent(pieces, frequent).select("key", "pieces").collect()))

    @F.arrow_udf("known bigint, rest map<string, bigint>")
    def look_up(texts: pa.Array) -> pa.Array:
        known, rest = [], []
        for text in texts:
            total, rare = 0, {}
            for pre_token, n in Counter(pre_tokens(text.as_py() or "")).items():
                key = key_of(pre_token)
                if key in common:
                    total += n * common[key]
                else:
                    rare[key] = n
            known.append(total)
            rest.append(list(rare.items()))
        rest = pa.array(rest, pa.map_(pa.string(), pa.int64()))
        return pa.StructArray.from_arrays([pa.array(known, pa.int64()), rest], ["known", "rest"])

    row = F.struct(*[F.col(c) for c in docs.columns if c not in ("text", into)]).alias("doc")
    looked_up = docs.select(row, look_up("text").alias("found"))
    looked_up = stored(looked_up.select(F.monotonically_increasing_id().alias("row"), "doc", "found.*"), "token-counts")
    rare = looked_up.select("row", F.explode("rest").alias("key", "n_here")).join(pieces, "key")
    rare = rare.groupBy("row").agg(F.sum(F.col("n_here") * F.col("pieces")).alias("others"))
    total = F.col("known") + F.coalesce("others", F.lit(0))
    return looked_up.drop("rest").join(rare, "row", "left").select("doc.*", total.alias(into))

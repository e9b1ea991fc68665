"""BPE encoding of whole documents, with the work on shared word prefixes done once.

In byte pair encoding a token sequence is the encoding of its text exactly when every two neighbours are the encoding
of their own joined text. The encoding of a prefix is therefore known from its last token alone: the token before it
is the last token of the shorter prefix that remains. Distinct words are put into a trie; a depth-first walk hands
each node the last-token states of the prefixes above it and works out one more. Words that share a prefix share
those states.
"""

from __future__ import annotations

import functools
import hashlib
import json
import math
import struct
import unicodedata
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tickcast.llm.tokenizer_files import tokenizer_file

# Distinct words whose encoding one Python worker remembers; when more turn up, the table starts afresh.
WORD_TABLE_SIZE = 400_000

_LATIN = regex.compile("[\\x00-\\u024f\\u2000-\\u206f]*")


def byte_alphabet() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(others)}


class TrieEncoder:
    """Encodes words with a BPE vocabulary whose words end in a marked last symbol.

    A token's age is the rank of the merge that makes it, -1 for single symbols; ``halves`` are the tokens it joins.
    """

    def __init__(self, vocabulary_file: str):
        with open(vocabulary_file, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        self.end = model["end_of_word_suffix"]
        ids: dict[str, int] = model["vocab"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.names = {i: t for t, i in ids.items()}
        self.lengths = {i: len(t.removesuffix(self.end)) for t, i in ids.items()}
        self.ranks = {(ids[a], ids[b]): rank for rank, (a, b) in enumerate(merges)}
        self.halves = {ids[a + b]: (ids[a], ids[b]) for a, b in merges}
        self.ages = dict.fromkeys(ids.values(), -1) | {ids[a + b]: rank for rank, (a, b) in enumerate(merges)}
        # A token that other merges would break up before its own merge comes never appears in an encoding.
        self.ids = {t: i for t, i in ids.items() if i not in self.halves or self.stay_apart(*self.halves[i], self.ages[i])}
        self.endings = {t[i:] for t in self.ids for i in range(self.lengths[self.ids[t]])}
        self.bytes = str.maketrans({chr(b): c for b, c in byte_alphabet().items()})
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.split_added = regex.compile("(" + "|".join(map(regex.escape, self.added)) + ")")
        (split,) = [p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split"]
        self.split_words = regex.compile(split)
        self.library = Tokenizer.from_file(vocabulary_file)
        self.word_ids: dict[str, bytes] = {}
        self.word_text: dict[str, str] = {}

    def stay_apart(self, left: int, right: int, until: float = math.inf) -> bool:
        """Whether no merge ranked before ``until`` joins symbols across the border of two neighbouring tokens.

        Going back in time, the younger of the two tokens at the border is taken apart again and again. A merge of the
        pair at the border would have come first if it ranks before the merge just undone; of equal merges the
        leftmost comes first, which is the border's own only if the token undone lies to its right.
        """
        ages, ranks = self.ages, self.ranks
        while True:
            if ranks.get((left, right), math.inf) < until:
                return False
            if ages[left] < 0 and ages[right] < 0:
                return True
            if ages[right] >= ages[left]:
                until = ages[right] + 0.5
                right = self.halves[right][0]
            else:
                until = ages[left]
                left = self.halves[left][1]

    def last_token(self, spelled: str, mark: str, states: list[int]) -> int:
        """Last token of the encoding of ``spelled``, given the last tokens of all its shorter prefixes."""
        found, start, tail = [], len(spelled) - 1, spelled[-1] + mark
        while tail in self.endings:
            if tail in self.ids:
                found.append((start, self.ids[tail]))
            if not start:
                break
            start -= 1
            tail = spelled[start] + tail
        for start, token in reversed(found):
            if not start or self.stay_apart(states[start], token):
                return token
        raise ValueError(f"the vocabulary lacks a symbol of {spelled!r}")

    def learn(self, words: set[str]) -> None:
        """Encode distinct words: walk their trie depth first, each node adding the last token of its prefix.

        Sorted words are the trie's leaves in depth-first order, and the list of states is the path to the current
        node: stepping from one word to the next drops the states below their common prefix and adds the new ones.
        """
        path, states = "", [-1]
        for text, word in sorted((w.encode("utf-8").decode("latin-1").translate(self.bytes), w) for w in words):
            shared, most = 0, min(len(path), len(text) - 1)
            while shared < most and path[shared] == text[shared]:
                shared += 1
            del states[shared + 1 :]
            for depth in range(shared + 1, len(text)):
                states.append(self.last_token(text[:depth], "", states))
            path = text[:-1]
            tokens = [self.last_token(text, self.end, states)]
            at = len(text) - self.lengths[tokens[0]]
            while at:
                tokens.append(states[at])
                at -= self.lengths[states[at]]
            tokens.reverse()
            self.word_ids[word] = struct.pack(f"<{len(tokens)}I", *tokens)
            self.word_text[word] = " ".join([self.names[t] for t in tokens])

    def split(self, text: str) -> list[str]:
        """Words of a text without added tokens: composed characters, lower case one character at a time.

        Beyond Latin letters the tokenizers library does the folding and splitting, as Python may know another
        version of Unicode.
        """
        if _LATIN.fullmatch(text):
            return self.split_words.findall(unicodedata.normalize("NFC", text).lower())
        folded = self.library.normalizer.normalize_str(text)
        return [w for w, _ in self.library.pre_tokenizer[0].pre_tokenize_str(folded)]

    def words(self, text: str) -> list[str]:
        if "<" not in text:
            return self.split(text)
        return [w for p in self.split_added.split(text) for w in ([p] if p in self.added else self.split(p))]

    def encode(self, texts: list[str]) -> list[tuple[bytes, str]]:
        """Ids (little-endian 32-bit) and decoded text of each text."""
        if not 0 < len(self.word_ids) < WORD_TABLE_SIZE:
            self.word_ids = {t: struct.pack("<I", i) for t, i in self.added.items()}
            self.word_text = {t: t for t in self.added}
        words = [self.words(t) for t in texts]
        self.learn(set().union(*words) - self.word_ids.keys())
        ids, text = self.word_ids.__getitem__, self.word_text.__getitem__
        return [(b"".join(map(ids, w)), " ".join(map(text, w))) for w in words]


@functools.cache
def trie_encoder(vocabulary_file: str) -> TrieEncoder:
    """One encoder for each Python worker, so that its word table serves all tasks that the worker runs."""
    return TrieEncoder(vocabulary_file)


RESULT = pa.struct(
    [("n_tokens", pa.int64()), ("ids", pa.binary()), ("decoded", pa.string())]
)
DIGEST = pa.struct(
    [("n_tokens", pa.int64()), ("ids_sha256", pa.string()), ("decoded_sha256", pa.string())]
)


def _encoded(text: Column, vocabulary_file: str | None, batch: int, schema: str, kind: pa.StructType, row) -> Column:
    @F.arrow_udf(schema)
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = trie_encoder(vocabulary_file or tokenizer_file("word_bpe_49k.json"))
        for texts in batches:
            rows = []
            for at in range(0, len(texts), batch):
                rows += [row(*r) for r in encoder.encode([t or "" for t in texts.slice(at, batch).to_pylist()])]
            yield pa.array(rows, kind)

    return encode(text)


def bpe_encoded(text: Column, vocabulary_file: str | None = None, batch: int = 2000) -> Column:
    """Struct of ``n_tokens``, ``ids`` (binary, little-endian unsigned 32-bit) and ``decoded`` text of each text.

    Null and empty texts have no tokens and decode to the empty string. Strings of added tokens inside a text become
    those tokens. Decoding joins the token strings with single spaces, as the vocabulary names no decoder.
    """
    return _encoded(
        text, vocabulary_file, batch, "n_tokens bigint, ids binary, decoded string", RESULT,
        lambda ids, decoded: {"n_tokens": len(ids) // 4, "ids": ids, "decoded": decoded},
    )


def bpe_digests(text: Column, vocabulary_file: str | None = None, batch: int = 2000) -> Column:
    """As :func:`bpe_encoded`, with SHA-256 digests in place of the ids and the decoded text."""
    return _encoded(
        text, vocabulary_file, batch, "n_tokens bigint, ids_sha256 string, decoded_sha256 string", DIGEST,
        lambda ids, decoded: {
            "n_tokens": len(ids) // 4,
            "ids_sha256": hashlib.sha256(ids).hexdigest(),
            "decoded_sha256": hashlib.sha256(decoded.encode("utf-8")).hexdigest(),
        },
    )

"""Secrets in whole documents: known credential shapes, and literals assigned to sensitive names.

Three shapes are always reported. On top of them an assignment-aware reading parses source and configuration lines
into names and the literals they hold, follows names that are assigned to other names, and reports a literal when
the names it reaches are sensitive and it looks like a credential rather than a word or a placeholder.
"""

from __future__ import annotations

import hashlib
import math
import re
from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Shapes in the order in which spans at the same place are listed, each with the least length of the part that counts.
ASSIGN = re.compile(r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A)
ASSIGN_LEAST = 6
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
KINDS = ("assign", "access", "hex", "literal")

# name = "text", name: 'text', "name": "text", name = other_name, with + between parts.
_PART = r"""(?:"[^"\n]*"|'[^'\n]*'|[A-Za-z0-9_.$/+=~-]+)"""
_ASSIGNMENT = re.compile(
    rf"""(?<![\w.-])["']?([A-Za-z_][\w.-]*)["']?[ \t]*(?::=|=>|=(?!=)|:(?![:/]))[ \t]*({_PART}(?:[ \t]*\+[ \t]*{_PART})*)""",
    re.A,
)
_PARTS = re.compile(r""""([^"\n]*)"|'([^'\n]*)'|([A-Za-z0-9_.$/+=~-]+)""")
_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")

# How strongly a word within a name says that the name holds a credential.
SENSITIVE = {
    "password": 1.0, "passwd": 1.0, "passphrase": 1.0, "pwd": 1.0, "secret": 1.0, "token": 0.9, "apikey": 1.0,
    "credential": 0.9, "credentials": 0.9, "bearer": 0.8, "auth": 0.6, "private": 0.5, "access": 0.4, "api": 0.4,
    "key": 0.5, "signing": 0.4, "encryption": 0.4, "session": 0.3,
}
PLACEHOLDER = re.compile(r"(?i)(x{4,}|\*{3,}|changeme|example|placeholder|your[_-]|<.*>|\$\{.*\}|none|null|true|false)", re.A)
LEAST_SCORE = 1.2


def name_score(name: str) -> float:
    """Sensitivity of a name: the sum over its words, so ``access_key`` counts and ``key`` alone does not."""
    return sum(SENSITIVE.get(w.lower(), 0.0) for w in _WORDS.findall(name))


def literal_score(value: str) -> float:
    """How much a literal looks like a credential: its bits per character, with mixed kinds of characters in its favour."""
    if len(value) < 8 or " " in value or PLACEHOLDER.search(value):
        return 0.0
    bits = -sum(n / len(value) * math.log2(n / len(value)) for n in Counter(value).values())
    kinds = sum(bool(re.search(p, value)) for p in ("[a-z]", "[A-Z]", "[0-9]", "[^A-Za-z0-9]"))
    return bits / 4 * (0.4 + 0.2 * kinds)


def holds_credentials(name: str) -> bool:
    """Whether a word of the name alone says that it holds a credential."""
    return any(SENSITIVE.get(w.lower(), 0.0) >= 1 for w in _WORDS.findall(name))


def is_chosen_password(value: str, quoted: bool) -> bool:
    """Whether a literal may be a password that a person chose: words and spaces count in quotes, else a digit must."""
    if len(value) < ASSIGN_LEAST or PLACEHOLDER.search(value):
        return False
    return quoted or bool(re.search("[0-9]", value) and re.search("[A-Za-z]", value))


def assigned_literals(text: str) -> Iterator[tuple[int, int]]:
    """Places of literals that reach a sensitive name, directly or through names assigned to each other.

    A literal counts by its own look and the most sensitive name that it reaches. Under a name that says by itself that
    it holds a credential, anything but a placeholder counts.
    """
    literals: dict[str, list[tuple[int, int, str, bool]]] = defaultdict(list)
    sources: dict[str, set[str]] = defaultdict(set)
    for m in _ASSIGNMENT.finditer(text):
        name = m[1]
        for p in _PARTS.finditer(text, m.start(2), m.end(2)):
            group = p.lastindex
            literals[name].append((p.start(group), p.end(group), p[group], group < 3))
            if group == 3:
                sources[name].add(p[group])
    # The most sensitive name goes first and marks all names that flow into it, so each name is visited once.
    reached: dict[str, tuple[bool, float]] = {}
    for rank, name in sorted(((holds_credentials(n), name_score(n)), n) for n in literals)[::-1]:
        todo = [name]
        while todo:
            if (source := todo.pop()) not in reached:
                reached[source] = rank
                todo += sources.get(source, ())
    for name, found in literals.items():
        certain, sensitivity = reached[name]
        if certain or sensitivity >= 0.8:
            for start, end, value, quoted in found:
                likely = min(sensitivity, 1.5) + literal_score(value) >= 1 + LEAST_SCORE / 2
                if value not in literals and (likely or certain and is_chosen_password(value, quoted)):
                    yield start, end


def secret_spans(text: str) -> list[tuple[int, int, int]]:
    """Sorted (start, kind, end) of every secret, in code points with the end excluded; kinds index ``KINDS``.

    A literal that lies within a span of the first kind is not listed again.
    """
    spans = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= ASSIGN_LEAST]
    assigned = list(spans)
    spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    if "=" in text or ":" in text:
        for start, end in set(assigned_literals(text)):
            before = bisect_right(assigned, (start, 3)) - 1
            if before < 0 or assigned[before][2] < end:
                spans.append((start, 3, end))
    return sorted(spans)


def redacted(text: str, spans: list[tuple[int, int, int]], mark: str) -> str:
    out, at = [], 0
    for start, _, end in spans:
        if start >= at:
            out += [text[at:start], mark]
        at = max(at, end)
    return "".join([*out, text[at:]])


def _listed(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


SECRETS = pa.struct(
    [(f"n_{k}", pa.int64()) for k in KINDS[:3]] + [("base_sha256", pa.string()), ("spans", pa.string())]
)


def find_secrets(text: Column) -> Column:
    """Struct of ``n_assign``, ``n_access``, ``n_hex``, ``base_sha256`` and ``spans`` for each whole text.

    ``spans`` lists kind:start:end by start; ``base_sha256`` digests the list of the three fixed shapes alone. Null
    and empty texts hold no secrets; their list is the empty string.
    """

    @F.arrow_udf("n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string, spans string")
    def scan(texts: pa.Array) -> pa.Array:
        rows = []
        for t in texts:
            spans = secret_spans(t.as_py() or "")
            counts = Counter(kind for _, kind, _ in spans)
            base = _listed([s for s in spans if s[1] < 3])
            rows.append(
                {f"n_{k}": counts[i] for i, k in enumerate(KINDS[:3])}
                | {"base_sha256": hashlib.sha256(base.encode()).hexdigest(), "spans": _listed(spans)}
            )
        return pa.array(rows, SECRETS)

    return scan(text)


def redact_secrets(text: Column, mark: str = "[REDACTED]") -> Column:
    """The text with every secret replaced by ``mark``; overlapping secrets become one mark, null stays null."""

    @F.arrow_udf("string")
    def redact(texts: pa.Array) -> pa.Array:
        whole = (t.as_py() for t in texts)
        return pa.array([t if t is None else redacted(t, secret_spans(t), mark) for t in whole], pa.string())

    return redact(text)

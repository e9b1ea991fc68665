"""Collocations against a brute-force count of all phrases. All texts are made up."""

import random
import re
import tracemalloc
from collections import Counter

import pyarrow as pa
import pytest

from tickcast.llm import phrases
from tickcast.llm.phrases import collocations, frequent_phrases
from tickcast.llm.text_bytes import slices

SCHEMA = "text string, lang string, n long, phrase string, words int"
ODD = [None, "", " \t ", "...", "a", "a,b", "New York! new\tYORK  new york", "É é 漢字 漢字 漢字", "x" * 5000, "so so so so so so", "a\x00b \x85 c"]


def phrases_of(text, longest):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    for piece in re.split("[.,;:!?\x0a-\x0d]", lower):
        words = re.findall("[^\x20\x09]+", piece)
        for k in range(1, longest + 1):
            for i in range(len(words) - k + 1):
                yield tuple(words[i : i + k])


def expected(rows, longest, least, top):
    counts = {}
    for text, lang in rows:
        counts.setdefault(lang or "und", Counter()).update(phrases_of(text, longest))
    found = []
    for lang, f in counts.items():
        n = sum(c for p, c in f.items() if len(p) == 1)
        candidates = {p: c for p, c in f.items() if len(p) > 1 and c >= least}
        kept = []
        for p, a in candidates.items():
            score, k = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            longer = (c for q, c in candidates.items() if len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q))))
            if not any(100 * c >= 50 * a for c in longer):
                kept.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(kept)[:top], 1):
            found.append((lang, rank, phrase.decode(), -a, left, right, n, -score))
    return sorted(found)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    words = [f"w{i}" for i in range(60)] + ["of", "the", "É", "漢字"]
    weights = [1 / (i + 1) for i in range(len(words))]
    made = [(t, None) for t in ODD]
    for i in range(300):
        text = rng.choices(words, weights, k=rng.randrange(60))
        for _ in range(3):
            text.insert(rng.randrange(len(text) + 1), rng.choice(["Los Angeles", "out of order", "hong  kong,", "state\tof the art."]))
        made.append((" ".join(text), rng.choice(["en", "de", "und", None])))
    return made + made[-20:] * 5


@pytest.mark.parametrize("sample_share", [0.0, 0.1, 1.0])
def test_collocations_equal_brute_force_whatever_the_sample(spark, rows, sample_share):
    docs = spark.createDataFrame([(t, lang, 1, "x", 3) for t, lang in rows], SCHEMA).repartition(5)
    for longest, least, top in ((3, 10, 2000), (4, 5, 30)):
        found = collocations(docs, longest, least, top, sample_share=sample_share)
        assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
        assert sorted(map(tuple, found.collect())) == expected(rows, longest, least, top)


def test_no_texts_have_no_phrases(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert collocations(empty).count() == 0
    assert frequent_phrases(spark.createDataFrame([(None, None, 1, "", 1)] * 20, SCHEMA), 3, 10).count() == 0


def test_a_task_needs_little_memory_however_many_texts_it_gets():
    rng = random.Random(3)
    texts = pa.array([" ".join(f"w{rng.randrange(5000)}" for _ in range(500)) for _ in range(1200)])
    tracemalloc.start()
    for data, _ in slices(texts, slice_bytes=phrases.SLICE_BYTES):
        for _ in phrases._slice_phrases(data, 3, [None] * 3, None):
            pass
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 40 << 20

"""The language model against one worked out word by word in plain Python. All texts are made up."""

import math
import random
import re
from collections import Counter, defaultdict

import pytest

from tickcast.llm import queries

SCHEMA = "doc_id long, text string, n_tokens string, a int, row double"
END = None


def tokens(text):
    return re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + [END]


def shares(counts):
    having = Counter(counts)
    found = {}
    for r in range(1, 6):
        estimate = (r + 1) * having[r + 1] / (r * having[r]) if having[r] else 0
        found[r] = estimate if 0 < estimate < 1 else (r - 0.5) / r
    return found


class PlainModel:
    """Katz backoff over word pairs, with every probability computed when asked for."""

    def __init__(self, texts):
        self.words, self.pairs = Counter(), Counter()
        for text in texts:
            found = tokens(text)
            self.words.update(found)
            self.pairs.update(zip([END] + found, found))
        self.n = sum(self.words.values())
        keep = shares(self.words.values())
        kept = {w: n * keep.get(n, 1) for w, n in self.words.items()}
        total = self.n if sum(kept.values()) < self.n - 1e-6 else self.n + 1
        self.p = {w: k / total for w, k in kept.items()}
        self.unknown = 1 - sum(kept.values()) / total
        keep = shares(self.pairs.values())
        self.behind = defaultdict(dict)
        for (v, w), n in self.pairs.items():
            self.behind[v][w] = n * keep.get(n, 1)
        for v, kept in self.behind.items():
            total = self.words[v] if sum(kept.values()) < self.words[v] - 1e-6 else self.words[v] + 1
            self.behind[v] = {w: k / total for w, k in kept.items()}

    def probability(self, v, w):
        seen = self.behind.get(v, {})
        if w in seen:
            return seen[w]
        weight = (1 - sum(seen.values())) / (1 - sum(self.p[x] for x in seen))
        return weight * self.p.get(w, self.unknown)

    def score(self, text):
        found = tokens(text)
        return sum(math.log10(self.probability(v, w)) for v, w in zip([END] + found, found))

    def base(self, text):
        return sum(math.log10((self.words[w] + 0.1) / (self.n + 0.1 * (len(self.words) + 1))) for w in tokens(text))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(9)
    words = [f"w{i}" for i in range(300)]
    made = [None, "", " \t", "One", "ONE one\x0bone", "漢字 É é", "x" * 3000, "w1 w2 " * 400, "never seen before"]
    for _ in range(250):
        at, text = rng.randrange(300), []
        for _ in range(rng.randrange(40)):
            at = (at * 7 + rng.choice([1, 1, 1, 2, 3])) % 300 if rng.random() < 0.8 else int(300 * rng.random() ** 3)
            text.append(words[at])
        made.append(" ".join(text))
    return made + made[-5:] * 3


def test_probabilities_behind_every_word_add_up_to_one(texts):
    plain = PlainModel(texts)
    for v in [END, "w1", "w7", "one", "never"]:
        assert sum(plain.probability(v, w) for w in plain.words) + plain.probability(v, "unheard of") == pytest.approx(1)

"""Toxicity of whole documents by a factorization machine over hashed terms.

A document's terms are its distinct words and word beginnings, hashed into a fixed number of buckets. Each bucket has a
weight of its own and a short vector; the products of the vectors weigh pairs of terms, such as an insult next to a
group of people, which single weights miss. All terms take part. Those that tell the classes apart by themselves count
in full; the others of a document share the weight of one, so that long documents measure as short ones do.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickcast.llm.decontamination import IN_WORD
from tickcast.llm.text_bytes import run_hashes, slices, word_spans

BUCKETS = 1 << 18
BEGINNINGS = (4, 6)  # bytes
FACTORS = 4

# Labelled documents of either class that the model is trained on, chosen by a hash of their id.
SAMPLE_PER_CLASS = 5_000


def terms(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text number and bucket of each text's distinct terms, in that order."""
    starts, ends = word_spans(data, IN_WORD)
    text_of = np.searchsorted(offsets, starts, "right") - 1
    found = [(text_of << 32) + (run_hashes(data, starts, ends) & np.uint64(BUCKETS - 1)).astype(np.int64)]
    for n in BEGINNINGS:
        long = ends - starts > n
        hashes = run_hashes(data, starts[long], starts[long] + n) * np.uint64(2 * n + 1) >> np.uint64(17)
        found.append((text_of[long] << 32) + (hashes & np.uint64(BUCKETS - 1)).astype(np.int64))
    both = np.unique(np.concatenate(found))
    return both >> 32, both & 0xFFFFFFFF


def telling_terms(documents: list[np.ndarray], labels: np.ndarray, deviations: float = 4.0) -> np.ndarray:
    """Which buckets occur in the two classes' documents at rates that chance does not explain, as booleans."""
    rates, sizes = [], []
    for label in (0, 1):
        own = [d for d, y in zip(documents, labels) if y == label]
        sizes.append(max(len(own), 1))
        rates.append(np.bincount(np.concatenate(own or [np.zeros(0, int)]), minlength=BUCKETS) / sizes[-1])
    share = np.clip(np.average(rates, axis=0, weights=sizes), 1e-9, 1 - 1e-9)
    return np.abs(rates[1] - rates[0]) > deviations * np.sqrt(share * (1 - share) * (1 / sizes[0] + 1 / sizes[1]))


class FactorizationMachine:
    """Logistic model with a bias, a weight per bucket and pairwise weights from ``FACTORS`` numbers per bucket."""

    def __init__(self, seed: int = 5):
        rng = np.random.default_rng(seed)
        self.bias = 0.0
        self.telling = np.zeros(BUCKETS, bool)
        self.table = np.zeros((BUCKETS, 1 + FACTORS), np.float32)
        self.table[:, 1:] = rng.normal(0, 0.1, (BUCKETS, FACTORS))

    def scaled(self, text_of: np.ndarray, buckets: np.ndarray, n_texts: int) -> np.ndarray:
        """How much each term counts: ordinary terms of one text have a root mean square sum of one."""
        ordinary = ~self.telling[buckets]
        many = np.bincount(text_of, ordinary, n_texts)
        return np.where(ordinary, 1 / np.sqrt(np.maximum(many, 1))[text_of], 1.0)

    def raw(self, text_of: np.ndarray, buckets: np.ndarray, n_texts: int) -> tuple[np.ndarray, np.ndarray]:
        """Log odds of each text, and the sums of its terms' factors."""
        rows = self.table[buckets] * self.scaled(text_of, buckets, n_texts)[:, None]
        sums = np.stack([np.bincount(text_of, column, n_texts) for column in rows.T], axis=1)
        squares = np.bincount(text_of, (rows[:, 1:] ** 2).sum(axis=1), n_texts)
        return self.bias + sums[:, 0] + ((sums[:, 1:] ** 2).sum(axis=1) - squares) / 2, sums[:, 1:]

    def fit(self, documents: list[np.ndarray], labels: np.ndarray, epochs: int = 12, rate: float = 0.1, seed: int = 5):
        """AdaGrad on small batches."""
        self.telling = telling_terms(documents, labels)
        rng = np.random.default_rng(seed)
        power, bias_power = np.full_like(self.table, 1e-4), 1e-2
        for _ in range(epochs):
            order = rng.permutation(len(documents))
            for at in range(0, len(order), 32):
                chosen = order[at : at + 32]
                buckets = np.concatenate([documents[i] for i in chosen])
                text_of = np.repeat(np.arange(len(chosen)), [len(documents[i]) for i in chosen])
                raw, factors = self.raw(text_of, buckets, len(chosen))
                error = (1 / (1 + np.exp(-np.clip(raw, -30, 30))) - labels[chosen]) / len(chosen)
                scale = self.scaled(text_of, buckets, len(chosen))[:, None]
                slope = np.hstack([np.ones((len(buckets), 1)), factors[text_of] - self.table[buckets, 1:] * scale])
                slope *= error[text_of, None] * scale
                used, place = np.unique(buckets, return_inverse=True)
                total = np.stack([np.bincount(place, column, len(used)) for column in slope.T], axis=1)
                power[used] += total**2
                self.table[used] -= rate * total / np.sqrt(power[used])
                bias_power += error.sum() ** 2
                self.bias -= rate * error.sum() / np.sqrt(bias_power)
        seen = np.zeros(BUCKETS, bool)
        seen[np.concatenate(documents)] = True
        self.table[~seen] = 0
        return self


def fit_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> FactorizationMachine | None:
    """Train on the rows of ``docs`` whose ``doc_id`` has a non-null ``toxic`` in ``labels``; None if there are none.

    The sample is bounded by ``per_class`` documents of either class; the bias then makes up for their true shares.
    A repeated document or label counts as often as it stands there.
    """
    known = labels.where(F.col("toxic").isin(0, 1)).select("doc_id", "toxic")
    totals = dict(known.groupBy("toxic").count().collect())
    if not totals:
        return None
    shares = F.create_map(*[F.lit(x) for k, n in totals.items() for x in (k, min(1.0, per_class / n))])

    @F.arrow_udf("array<int>")
    def buckets(texts: pa.Array) -> pa.Array:
        found = []
        for data, offsets in slices(texts):
            text_of, numbers = terms(data, offsets)
            found += np.split(numbers.astype(np.int32), np.searchsorted(text_of, np.arange(1, len(offsets) - 1)))
        return pa.array(found, pa.list_(pa.int32()))

    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000))
    chosen = known.where(draw < shares[F.col("toxic")] * 1_000_000).limit(4 * per_class)
    # So few ids go to the texts, and no text moves.
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").where(F.length("text") > 0)
    sample = sample.select(buckets("text").alias("terms"), "toxic").toArrow()
    if not len(sample):
        return None
    targets = sample["toxic"].to_numpy().astype(float)
    documents = [x.values.to_numpy() for x in sample["terms"]]
    order = sorted(range(len(documents)), key=lambda i: (targets[i], documents[i].tobytes()))  # the same model every run
    model = FactorizationMachine().fit([documents[i] for i in order], targets[order])
    odds = lambda ones, zeros: np.log((ones + 0.5) / (zeros + 0.5))
    model.bias += odds(totals.get(1, 0), totals.get(0, 0)) - odds(targets.sum(), (1 - targets).sum())
    return model


def toxicity(spark: SparkSession, text: Column, model: FactorizationMachine | None) -> Column:
    """Probability (0 to 1) that each whole text is toxic; null and texts without words get what the bias alone says."""
    shared = spark.sparkContext.broadcast(model)  # six megabytes, whatever the corpus

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        found = [np.zeros(0)]
        for data, offsets in slices(texts):
            raw, _ = shared.value.raw(*terms(data, offsets), len(offsets) - 1)
            found.append(1 / (1 + np.exp(-np.clip(raw, -30, 30))))
        return pa.array(np.concatenate(found))

    return F.lit(0.0) if model is None else score(text)

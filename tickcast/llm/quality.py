"""Document quality without labels: overlapping heuristics vote, and a linear scorer learns from their joint opinion.

Each heuristic calls a text junk or sound, or abstains. Expectation-maximisation over the counts of all vote patterns
in the corpus estimates how often each heuristic is right, and from that how likely each pattern means a sound text.
These posteriors are the training labels of a logistic scorer over hashed byte-class trigrams, which judges every
document, also where all heuristics abstain.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickcast.llm.text_bytes import run_hashes, slices, word_spans

# Documents on which the scorer is trained, chosen by a hash of their text; votes are counted over all documents.
SAMPLE_ROWS = 12_000

# Per heuristic: at or above the first value a text counts as junk, at or below the second as sound.
HEURISTICS = {
    "words equal to the word before": (0.25, 0.05),
    "words that occurred before among the last hundred": (0.4, 0.2),
    "symbols outside ordinary punctuation, per word": (0.25, 0.02),
    "capitals among ASCII letters": (0.5, 0.12),
    "words without letters or digits": (0.2, 0.05),
    "words behind a word with a closing mark": (0.5, 0.25),
}

_SPREAD = np.uint64(0xC2B2AE3D27D4EB4F)
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_UPPER, _LOWER_CASE = (np.isin(np.arange(256), list(range(a, a + 26))) for a in (65, 97))
_PLAIN = _UPPER | _LOWER_CASE | np.isin(np.arange(256), list(range(48, 58))) | (np.arange(256) >= 128)
_MARKS = np.isin(np.arange(256), list(b".,;:?!"))
_ODD = ~_PLAIN & ~_SPACE & ~np.isin(np.arange(256), list(b".,;:?'\"()-"))

# Byte classes of the scorer's trigrams.
_CLASSES = np.select(
    [_LOWER_CASE, _UPPER, np.arange(256) >= 128, _PLAIN, np.arange(256) == 32, _SPACE, np.isin(np.arange(256), list(b".,")), ~_ODD],
    range(8), 8,
)
_N = 9
N_FEATURES = _N**3 + 3


def measures(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row per text with the value of each heuristic; texts without words have zeros."""
    starts, ends = word_spans(data, ~_SPACE)
    text_of = np.searchsorted(offsets, starts, "right") - 1
    n_texts = len(offsets) - 1
    words = run_hashes(data, starts, ends)
    n = np.maximum(np.bincount(text_of, minlength=n_texts), 1)
    same = np.zeros(len(words), bool)
    same[1:] = (words[1:] == words[:-1]) & (text_of[1:] == text_of[:-1])
    part = np.arange(len(words)) // 100  # repeats are counted within stretches, so long texts measure as short ones do
    first = np.unique(words + (text_of + (part << 32)).astype(np.uint64) * _SPREAD, return_index=True)[1]
    again = np.ones(len(words), bool)
    again[first] = False
    sums = lambda marked: np.concatenate([[0], np.cumsum(marked)])
    per_text = lambda marked: np.diff(sums(marked[data])[offsets])
    plain = sums(_PLAIN[data])
    closed = np.zeros(len(words), bool)
    closed[1:] = (_MARKS | _ODD)[data[ends[:-1] - 1]] & (text_of[1:] == text_of[:-1])
    count = lambda marked: np.bincount(text_of[marked], minlength=n_texts)
    letters = per_text(_UPPER | _LOWER_CASE)
    return np.stack([
        count(same) / n, count(again) / n, per_text(_ODD) / n, per_text(_UPPER) / np.maximum(letters, 1),
        count(plain[ends] == plain[starts]) / n, count(closed) / n,
    ], axis=1)


def votes(values: np.ndarray) -> np.ndarray:
    """-1 for junk, 1 for sound and 0 for no opinion, per text and heuristic."""
    junk, sound = np.array(list(HEURISTICS.values())).T
    return np.where(values >= junk, -1, np.where(values <= sound, 1, 0)).astype(np.int8)


def features(data: np.ndarray, offsets: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Square roots of each text's shares of byte-class trigrams, then its repetition measures and a constant."""
    kinds = _CLASSES[data]
    grams = kinds[:-2] * _N * _N + kinds[1:-1] * _N + kinds[2:]
    n_texts = len(offsets) - 1
    text_of = np.repeat(np.arange(n_texts), np.diff(offsets))[: len(grams)]
    counts = np.bincount(text_of * _N**3 + grams, minlength=n_texts * _N**3).reshape(n_texts, -1)
    shares = np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))
    return np.hstack([shares, values[:, :2], np.ones((n_texts, 1))]).astype(np.float32)


@dataclass
class LabelModel:
    """Share of sound texts, and per class (junk, sound), heuristic and vote (-1, 0, 1) the vote's probability."""

    sound: float
    chances: np.ndarray

    def posterior(self, patterns: np.ndarray) -> np.ndarray:
        """Probability that texts with these votes are sound."""
        picked = np.log(self.chances)[:, np.arange(patterns.shape[1]), patterns + 1].sum(axis=2)
        return 1 / (1 + np.exp(np.clip(picked[0] - picked[1] + np.log1p(-self.sound) - np.log(self.sound), -50, 50)))


def fit_label_model(patterns: np.ndarray, counts: np.ndarray, rounds: int = 200, tolerance: float = 1e-7) -> LabelModel:
    """Expectation-maximisation over counted vote patterns, begun from the belief that one call of junk outweighs the rest.

    Each heuristic knows one kind of junk and finds nothing wrong with the others, so a majority would be misled.
    """
    belief = np.where((patterns < 0).any(axis=1), 0.1, 0.9)
    chosen = patterns[:, :, None] == np.array([-1, 0, 1])
    for _ in range(rounds):
        weights = np.stack([(1 - belief) * counts, belief * counts])
        chances = np.einsum("cp,phv->chv", weights, chosen) + 0.1
        model = LabelModel(
            float((weights[1].sum() + 1) / (counts.sum() + 2)), chances / chances.sum(axis=2, keepdims=True)
        )
        before, belief = belief, model.posterior(patterns)
        if np.abs(belief - before).max() < tolerance:
            break
    return model


def fit_scorer(rows: np.ndarray, targets: np.ndarray, penalty: float = 1e-4, rounds: int = 25) -> np.ndarray:
    """Weights of a logistic model for soft targets, by Newton steps."""
    weights = np.zeros(rows.shape[1])
    rows = rows.astype(np.float64)
    for _ in range(rounds):
        chance = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        slope = rows.T @ (chance - targets) / len(rows) + penalty * weights
        bend = (rows.T * (chance * (1 - chance))) @ rows / len(rows) + penalty * np.eye(len(weights))
        step = np.linalg.solve(bend, slope)
        weights -= step
        if np.abs(step).max() < 1e-4:
            break
    return weights


@F.arrow_udf(T.ArrayType(T.ByteType()))
def heuristic_votes(texts: pa.Array) -> pa.Array:
    """Votes of all heuristics on each whole text; null and empty texts get the votes of a text without words."""
    found = [votes(measures(*s)) for s in slices(texts, lower=False)]
    rows = np.concatenate(found) if found else np.zeros((0, len(HEURISTICS)), np.int8)
    return pa.FixedSizeListArray.from_arrays(pa.array(rows.ravel()), len(HEURISTICS)).cast(pa.list_(pa.int8()))


@F.arrow_udf(T.ArrayType(T.FloatType()))
def _sampled_features(texts: pa.Array) -> pa.Array:
    found = [features(*s, measures(*s)) for s in slices(texts, lower=False)]
    rows = np.concatenate(found) if found else np.zeros((0, N_FEATURES), np.float32)
    return pa.FixedSizeListArray.from_arrays(pa.array(rows.ravel()), N_FEATURES).cast(pa.list_(pa.float32()))


def fit_quality(docs: DataFrame, sample_rows: int = SAMPLE_ROWS) -> np.ndarray | None:
    """Weights of the scorer learnt from the votes on all texts of ``docs``; None if there is no text."""
    texts = docs.where(F.length("text") > 0).select("text")
    # At most three votes to the power of the number of heuristics, whatever the corpus.
    counted = texts.groupBy(heuristic_votes("text").alias("votes")).count().toPandas()
    if counted.empty:
        return None
    patterns = np.stack(counted["votes"].to_numpy()).astype(int)
    model = fit_label_model(patterns, counted["count"].to_numpy(float))
    share = min(1.0, sample_rows / counted["count"].sum())
    chosen = texts.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share * 1_000_000)
    sample = chosen.select(_sampled_features("text").alias("x"), heuristic_votes("text").alias("v")).limit(2 * sample_rows).toArrow()
    if not len(sample):
        return None
    rows = sample["x"].combine_chunks().flatten().to_numpy().reshape(-1, N_FEATURES)
    cast = sample["v"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1).astype(int)
    return fit_scorer(rows, model.posterior(cast))


def quality(text: Column, weights: np.ndarray | None) -> Column:
    """Probability (0 to 1) that each whole text is sound; zero for null and empty texts."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        found = [np.zeros(0)]
        for data, offsets in slices(texts, lower=False):
            chance = 1 / (1 + np.exp(-np.clip(features(data, offsets, measures(data, offsets)) @ weights, -30, 30)))
            found.append(np.where(np.diff(offsets) > 1, chance, 0.0))
        return pa.array(np.concatenate(found))

    return F.lit(0.0) if weights is None else score(text)


def with_quality(docs: DataFrame, into: str = "quality", sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Add the quality score to documents; a column already called ``into`` is replaced.

    Rows are judged by their text alone, so repeated rows get equal scores.
    """
    return docs.withColumn(into, quality(F.col("text"), fit_quality(docs, sample_rows)))

"""Language of whole documents by a small convolutional network over bytes.

Filters of several widths slide over windows of a fixed number of bytes; each filter's strongest response in a window
goes into a softmax over the languages. A text is cut into windows from its start to its end, and the log
probabilities of its windows, weighted by their bytes, decide.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickcast.llm.text_bytes import LOWER, slices

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 16  # per width

# Training windows per language, one from each of so many documents, and languages told apart (the most frequent).
SAMPLE_PER_LANGUAGE = 1_500

UNDETERMINED = "und"


@dataclass
class ByteNetwork:
    """``tables[k][j]`` holds what each byte at place j adds to the filters of width ``WIDTHS[k]``."""

    languages: list[str]
    tables: list[np.ndarray]
    dense: np.ndarray
    bias: np.ndarray

    def responses(self, windows: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Strongest response of each filter in each window, at least zero, and where it begins."""
        best, places = [], []
        for table in self.tables:
            n = windows.shape[1] - len(table) + 1
            heat = table[0][windows[:, :n]]
            for j in range(1, len(table)):
                heat += table[j][windows[:, j : j + n]]
            places.append(heat.argmax(axis=1))
            best.append(np.take_along_axis(heat, places[-1][:, None], 1)[:, 0])
        return np.maximum(np.hstack(best), 0), places

    def log_chances(self, windows: np.ndarray, batch: int = 256) -> np.ndarray:
        out = [np.zeros((0, len(self.languages)), np.float32)]
        for at in range(0, len(windows), batch):
            best = np.hstack([self._strongest(t, windows[at : at + batch]) for t in self.tables])
            out.append(log_softmax(np.maximum(best, 0) @ self.dense + self.bias))
        return np.vstack(out)

    @staticmethod
    def _strongest(table: np.ndarray, windows: np.ndarray) -> np.ndarray:
        n = windows.shape[1] - len(table) + 1
        heat = table[0].take(windows[:, :n], axis=0)
        for j in range(1, len(table)):
            heat += table[j].take(windows[:, j : j + n], axis=0)
        return heat.max(axis=1)


def log_softmax(x: np.ndarray) -> np.ndarray:
    x = x - x.max(axis=1, keepdims=True)
    return x - np.log(np.exp(x).sum(axis=1, keepdims=True))


def cut_windows(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows over all texts of a slice, the last of each text filled up with zeros, with their texts and lengths."""
    lengths = np.diff(offsets) - 1
    counts = -(-lengths // WINDOW)
    text_of = np.repeat(np.arange(len(lengths)), counts)
    within = np.arange(len(text_of)) - np.repeat(np.cumsum(counts) - counts, counts)
    sizes = np.minimum(lengths[text_of] - within * WINDOW, WINDOW)
    at = (offsets[text_of] + within * WINDOW)[:, None] + np.arange(WINDOW)
    windows = np.where(np.arange(WINDOW) < sizes[:, None], data[np.minimum(at, len(data) - 1)], 0)
    return windows.astype(np.uint8), text_of, sizes


def train(windows: np.ndarray, targets: np.ndarray, languages: list[str], epochs: int = 6, rate: float = 0.01, seed: int = 3) -> ByteNetwork:
    """Fit the network by Adam on small batches; only the place of a filter's strongest response learns."""
    rng = np.random.default_rng(seed)
    tables = [rng.normal(0, 0.3, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS]
    for t in tables:
        t[:, 0] = 0
    net = ByteNetwork(languages, tables, rng.normal(0, 0.1, (len(WIDTHS) * FILTERS, len(languages))).astype(np.float32),
                      np.zeros(len(languages), np.float32))
    weights = [*net.tables, net.dense, net.bias]
    means, squares = ([np.zeros_like(w) for w in weights] for _ in range(2))
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(windows))
        for at in range(0, len(order), 64):
            rows = order[at : at + 64]
            batch = windows[rows]
            best, places = net.responses(batch)
            error = np.exp(log_softmax(best @ net.dense + net.bias))
            error[np.arange(len(rows)), targets[rows]] -= 1
            error /= len(rows)
            back = (error @ net.dense.T) * (best > 0)
            slopes = []
            for k, (table, place) in enumerate(zip(net.tables, places)):
                slope = np.zeros_like(table)
                for j in range(len(table)):
                    seen = np.take_along_axis(batch, place + j, 1)
                    np.add.at(slope[j], (seen, np.arange(FILTERS)), back[:, k * FILTERS : (k + 1) * FILTERS])
                slope[:, 0] = 0  # filling carries no weight
                slopes.append(slope)
            slopes += [best.T @ error, error.sum(axis=0)]
            step += 1
            for w, s, m, q in zip(weights, slopes, means, squares):
                m += 0.1 * (s - m)
                q += 0.001 * (s * s - q)
                w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(q / (1 - 0.999**step)) + 1e-8)
    return net


def fit_languages(docs: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE, seed: int = 3) -> ByteNetwork | None:
    """Train on the rows of ``docs`` that have a ``text`` and a ``lang``; None if there are none.

    Each training document, chosen by a hash of its text, gives one window from a random place, so the sample is
    bounded by ``per_language`` windows for each language.
    """
    known = docs.where(F.col("text").rlike(r"\p{L}") & F.col("lang").isNotNull()).select("text", "lang")
    counts = known.groupBy("lang").count().collect()
    if not counts:
        return None
    shares = F.create_map(*[F.lit(x) for r in counts for x in (r["lang"], min(1.0, per_language / r["count"]))])
    draw = F.pmod(F.xxhash64("text", F.lit(seed)), F.lit(1_000_000))
    start = F.pmod(F.xxhash64("text"), F.greatest(F.length("text") - WINDOW // 2, F.lit(1))).cast("int") + 1
    sample = known.where(draw < shares[F.col("lang")] * 1_000_000).select(
        F.substring("text", start, F.lit(WINDOW)).alias("piece"), "lang", "text"
    ).select("piece", "lang").orderBy(F.xxhash64("piece")).limit(2 * per_language * len(counts)).toArrow()
    languages = sorted(set(sample["lang"].to_pylist()))
    if not languages:
        return None
    rng = np.random.default_rng(seed)
    windows = np.zeros((len(sample), WINDOW), np.uint8)
    for row, piece in zip(windows, sample["piece"].to_pylist()):
        raw = piece.encode("utf-8").translate(LOWER)[: WINDOW if rng.random() < 0.7 else rng.integers(8, WINDOW)]
        row[: len(raw)] = np.frombuffer(raw, np.uint8)
    return train(windows, np.array([languages.index(x) for x in sample["lang"].to_pylist()]), languages, seed=seed)


def language(text: Column, net: ByteNetwork | None) -> Column:
    """Struct of ``lang_pred`` and its probability ``score`` for each whole text.

    Texts that are null or hold no letter get ``und`` with score 0, as does every text without a trained network.
    """

    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        lettered = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
        sums = []
        for data, offsets in slices(texts, slice_bytes=1 << 19):
            windows, text_of, sizes = cut_windows(data, offsets)
            total = np.zeros((len(offsets) - 1, len(net.languages)))
            np.add.at(total, text_of, net.log_chances(windows) * sizes[:, None])
            sums.append(total / np.maximum(np.diff(offsets)[:, None] - 1, 1))
        chances = np.exp(log_softmax(np.concatenate(sums))) if sums else np.zeros((0, 1))
        names = np.array(net.languages, object)[chances.argmax(axis=1)]
        return pa.StructArray.from_arrays(
            [pa.array(np.where(lettered, names, UNDETERMINED), pa.string()), pa.array(np.where(lettered, chances.max(axis=1, initial=0), 0.0))],
            ["lang_pred", "score"],
        )

    if net is None:
        return F.struct(F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    return predict(text)

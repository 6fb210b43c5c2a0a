"""Toxicity scores from follow-the-regularised-leader logistic regression.

Features are the words, adjacent word pairs and pairs one word apart of the
lower-cased text, hashed into ``2 ** bits`` slots; a feature counts once per
text, so one insult weighs the same in a short and in a very long document.
FTRL-proximal gives every slot its own learning rate, and its L1 term leaves
most weights at exactly zero, so the fitted model is a short list of slots.

The model is fitted on about ``max_rows`` different labelled texts (picked by a
hash of the text), in one task whose input that bound limits.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Hashes of words that a task remembers; longer words are hashed anew each time.
WORDS_CACHED = 200_000
LONGEST_CACHED = 40
_WORD = re.compile(r"\w+")


class _WordHashes(dict):
    def __missing__(self, word: str) -> int:
        h = zlib.crc32(word.encode("utf-8", "surrogatepass"))
        if len(word) <= LONGEST_CACHED:
            self[word] = h
        return h


def _slots(hashes: _WordHashes, text: str | None, bits: int) -> np.ndarray:
    """Feature slots of a text, repeats included."""
    words = _WORD.findall(text.lower()) if text else []
    h = np.fromiter(map(hashes.__getitem__, words), dtype=np.uint64, count=len(words))
    left, apart = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
    mixed = np.concatenate([h * left, (h[:-1] * apart + h[1:]) * left, (h[:-2] * apart ^ h[2:]) * apart])
    return (mixed >> np.uint64(64 - bits)).astype(np.int64)


class ToxicityModel:
    """Non-zero weights by slot, and the bias."""

    def __init__(self, bits: int, slots: np.ndarray, weights: np.ndarray, bias: float):
        self.bits, self.slots, self.weights, self.bias = bits, slots, weights, bias

    @property
    def is_fitted(self) -> bool:
        """False if there was no labelled text to learn from."""
        return bool(len(self.slots) or self.bias)

    def score(self, text: Column) -> Column:
        """Probability (0 to 1) that a text is toxic; null and empty texts get the bias alone."""
        @F.pandas_udf("double")
        def predict(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            dense = np.zeros(1 << self.bits)
            dense[self.slots] = self.weights
            hashes = _WordHashes()
            for texts in batches:
                sums = []
                for t in texts:
                    slots = _slots(hashes, t, self.bits)
                    sums.append(dense[np.unique(slots[dense[slots] != 0])].sum())
                    if len(hashes) > WORDS_CACHED:
                        hashes.clear()
                yield pd.Series(_sigmoid(np.array(sums) + self.bias))

        return predict(text)


def _sigmoid(x):
    return 1.0 / (1.0 + np.exp(-np.clip(x, -35.0, 35.0)))


def _follow_regularised_leader(labels, rows, size, min_texts, alpha, beta, l1, l2, epochs) -> np.ndarray:
    """Weight of every slot after ``epochs`` passes; the bias, which is not regularised, comes last.

    A row has the distinct slots of a text.
    """
    texts = np.zeros(size, np.int64)
    for r in rows:
        texts[r] += 1
    frequent = texts >= min_texts
    ends = np.cumsum([0, *(np.count_nonzero(frequent[r]) for r in rows)]).tolist()
    # One array for all texts goes back to the system when it is dropped; of many small ones the worker would keep the memory.
    kept = np.empty(ends[-1], np.int32)
    for r, begin, end in zip(rows, ends, ends[1:]):
        kept[begin:end] = r[frequent[r]]
    z, n, strength = np.zeros(size + 1), np.zeros(size + 1), np.full(size + 1, l1)
    strength[-1] = 0.0

    def weights_at(slots):
        return np.where(np.abs(z[slots]) <= strength[slots], 0.0,
                        (np.sign(z[slots]) * strength[slots] - z[slots]) / ((beta + np.sqrt(n[slots])) / alpha + l2))

    for _ in range(epochs):
        for label, begin, end in zip(labels, ends, ends[1:]):
            slots = np.append(kept[begin:end], size)
            w = weights_at(slots)
            gradient = _sigmoid(w.sum()) - label
            rate = (np.sqrt(n[slots] + gradient * gradient) - np.sqrt(n[slots])) / alpha
            z[slots] += gradient - rate * w
            n[slots] += gradient * gradient
    return weights_at(np.arange(size + 1))


def fit_toxicity_model(labelled: DataFrame, text: str = "text", label: str = "toxic", text_key: str | None = None,
                       max_rows: int = 20_000, bits: int = 20, min_texts: int = 3, alpha: float = 1.0, beta: float = 1.0,
                       l1: float = 6.0, l2: float = 0.1, epochs: int = 4) -> ToxicityModel:
    """Fit on rows with a text and a 0/1 label; without any the model scores 0.5 throughout.

    Features of fewer than ``min_texts`` fitted texts are left out.  ``text_key``
    names a column with the ``xxhash64`` of the text.  If it was added before the
    labels were joined, only the texts of the sample go through that join.
    """
    key = F.col(text_key) if text_key else F.xxhash64(text)
    rows = (labelled.where(F.col(text).isNotNull() & F.col(label).isNotNull())
            .select(F.col(text).alias("text"), F.col(label).cast("double").alias("label"), key.alias("key")))
    buckets = 1_000_000
    share = min(buckets, max_rows * buckets // max(1, rows.agg(F.approx_count_distinct("key")).first()[0]))
    # Copies of a text share its hash; taken once, they cannot outgrow the bound.
    sample = rows.where(F.pmod("key", F.lit(buckets)) < share).distinct()

    def featurise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = _WordHashes()
        for part in batches:
            yield pd.DataFrame({"model": 0, "label": part["label"], "order": [zlib.crc32(t.encode()) for t in part["text"]],
                                "slots": [np.unique(_slots(hashes, t, bits)).astype(np.int32) for t in part["text"]]})

    def train(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("order", kind="stable")
        weights = _follow_regularised_leader(part["label"].to_numpy(), part["slots"].tolist(), 1 << bits, min_texts, alpha, beta, l1, l2, epochs)
        kept = np.flatnonzero(weights)
        return pd.DataFrame({"slot": kept, "weight": weights[kept]})

    fitted = (sample.mapInPandas(featurise, "model int, label double, order long, slots array<int>")
              .groupBy("model").applyInPandas(train, "slot long, weight double").toPandas())
    bias = float(fitted.loc[fitted["slot"] == 1 << bits, "weight"].sum())
    fitted = fitted[fitted["slot"] < 1 << bits].sort_values("slot")
    return ToxicityModel(bits, fitted["slot"].to_numpy(), fitted["weight"].to_numpy(), bias)

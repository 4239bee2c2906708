"""A text quality classifier that needs no labelled rows.

Several rough heuristics vote good, bad or nothing on every document. How often each is
right is estimated by expectation-maximisation from how the votes agree over the whole
corpus; this gives every voting pattern a probability of being good. Those probabilities
then train a linear scorer on hashed byte trigrams and hashed signal levels, which also
judges texts on which the heuristics say little.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GOOD, BAD, SILENT = 1, 0, -1

# Byte classes: 0 letters and bytes of other alphabets, 1 capitals, 2 digits, 3 white
# space, 4 sentence ends, 5 other marks of running text, 6 symbols.
_CLASSES = np.full(256, 6, np.uint8)
_CLASSES[128:] = 0
for _class, _bytes in enumerate(
    [b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t\n\r\x0b\x0c", b".?", b",;:'\"()-"]
):
    _CLASSES[list(_bytes)] = _class


def signals(text: str) -> np.ndarray:
    """Shares in [0, 1] that the heuristics and the scorer look at."""
    octets = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    letters, capitals, digits, spaces, ends, marks, symbols = np.bincount(
        _CLASSES[octets], minlength=7
    ).tolist()
    words = text.split()
    n = max(1, len(words))
    # Counted within every 100 words, so long texts compare with short. A short last window
    # weighs by its words.
    distinct = sum(len(set(words[i : i + 100])) for i in range(0, len(words), 100))
    return np.array(
        [
            symbols / max(1, len(octets) - spaces),
            capitals / max(1, letters + capitals),
            sum(map(eq, words, words[1:])) / n,
            distinct / n,
            min(1.0, 5 * ends / n),
            digits / max(1, len(octets) - spaces),
            sum(len(w) == 1 and not w.isalnum() for w in words) / n,
        ]
    )


def _vote(bad: bool, good: bool) -> int:
    return BAD if bad else GOOD if good else SILENT


# Every kind of junk is seen by more than one heuristic, as the estimate needs overlap.
HEURISTICS: dict[str, Callable[[np.ndarray], int]] = {
    "few_symbols": lambda s: _vote(s[0] > 0.08, s[0] < 0.02),
    "symbol_noise": lambda s: _vote(s[0] > 0.12, False),
    "normal_case": lambda s: _vote(s[1] > 0.3, s[1] < 0.1),
    "no_stutter": lambda s: _vote(s[2] > 0.2, s[2] < 0.05),
    "varied_words": lambda s: _vote(s[3] < 0.3, s[3] > 0.5),
    "no_bare_marks": lambda s: _vote(s[6] > 0.15, s[6] < 0.03),
    "plain_prose": lambda s: _vote(s[0] + s[1] + s[2] + s[6] > 0.3, s[0] + s[1] + s[2] + s[6] < 0.12),
}


def votes(signal: np.ndarray) -> list[int]:
    return [heuristic(signal) for heuristic in HEURISTICS.values()]


def estimate_patterns(patterns: np.ndarray, counts: np.ndarray, steps: int = 200) -> np.ndarray:
    """Probability that a document is good, for each distinct voting pattern.

    Each heuristic has two unknown rates, of voting good on good and on bad documents.
    They and the share of good documents are fitted by expectation-maximisation, starting
    from the plain majority of the votes. Silence says nothing.
    """
    spoke, good = patterns != SILENT, patterns == GOOD
    belief = (good.sum(1) + 1) / (spoke.sum(1) + 2)
    for _ in range(steps):
        weights = np.stack([belief * counts, (1 - belief) * counts])
        share = weights.sum(1) / counts.sum()
        rate = (weights @ good + 1) / (weights @ spoke + 2)
        logs = np.log(np.maximum(share, 1e-9))[:, None] + (
            np.where(good, np.log(rate)[:, None], np.log1p(-rate)[:, None]) * spoke
        ).sum(2)
        new = 1 / (1 + np.exp(np.clip(logs[1] - logs[0], -50, 50)))
        if np.abs(new - belief).max() < 1e-6:
            return new
        belief = new
    return belief


def features(text: str, signal: np.ndarray, size: int) -> np.ndarray:
    """Hashed byte trigrams and hashed signal levels, each part of length one."""
    octets = np.frombuffer(text.encode("utf-8", "replace"), np.uint8).astype(np.uint32)
    if len(octets) > 2:
        mixed = (octets[:-2] * 65536 + octets[1:-1] * 256 + octets[2:]) * np.uint32(2654435761)
        grams = np.sqrt(np.bincount(mixed >> np.uint32(16), minlength=1 << 16).reshape(size, -1).sum(1))
        grams /= np.linalg.norm(grams)
    else:
        grams = np.zeros(size)
    levels = np.zeros(size)
    for i, value in enumerate(signal):
        levels[(i * 2654435761 + int(value * 12.5) * 40503) % size] += 1
    return np.concatenate([grams, levels / np.sqrt(len(signal))])


@dataclass
class QualityModel:
    """Weights of the fitted scorer; ``score`` gives the probability of a good text."""

    weights: np.ndarray
    bias: float
    size: int

    def score(self, text: Column) -> Column:
        weights, bias, size = self.weights, self.bias, self.size

        @F.pandas_udf("double")
        def score(texts: pd.Series) -> pd.Series:
            found = [features(t, signals(t), size) @ weights + bias for t in (t or "" for t in texts)]
            return pd.Series(1 / (1 + np.exp(-np.array(found, float))))

        return score(text)


def fit_quality(
    docs: DataFrame, text_col: str = "text", sample_rows: int = 4000, size: int = 1024, seed: int = 7
) -> QualityModel:
    """Fit the classifier on the texts of ``docs``.

    The votes are counted over all rows, one row per voting pattern. The linear scorer is
    trained on about ``sample_rows`` random documents. An empty table gives a model that
    accepts everything; NULL texts count as empty.
    """

    @F.pandas_udf("array<int>")
    def vote(texts: pd.Series) -> pd.Series:
        return pd.Series([votes(signals(t or "")) for t in texts])

    counted = docs.select(vote(text_col).alias("votes")).groupBy("votes").count().collect()
    if not counted:
        return QualityModel(np.zeros(2 * size), 1.0, size)
    patterns = np.array([r["votes"] for r in counted])
    counts = np.array([r["count"] for r in counted], float)
    belief = {tuple(p): b for p, b in zip(patterns.tolist(), estimate_patterns(patterns, counts))}

    @F.pandas_udf("struct<votes:array<int>,features:binary>")
    def describe(texts: pd.Series) -> pd.DataFrame:
        found = [(t, signals(t)) for t in (t or "" for t in texts)]
        return pd.DataFrame(
            {"votes": [votes(s) for _, s in found], "features": [features(t, s, size).astype("f4").tobytes() for t, s in found]}
        )

    sample = docs.sample(fraction=min(1.0, sample_rows / counts.sum()), seed=seed)
    rows = sample.select(describe(text_col).alias("d")).select("d.*").toPandas()
    if rows.empty:
        return QualityModel(np.zeros(2 * size), 1.0, size)
    x = np.frombuffer(b"".join(rows["features"]), "f4").reshape(len(rows), -1).astype(float)
    y = np.array([belief.get(tuple(v), 0.5) for v in rows["votes"].map(list)])
    return QualityModel(*_fit_logistic(x, y), size)


def _fit_logistic(x: np.ndarray, y: np.ndarray, steps: int = 400, rate: float = 4.0) -> tuple[np.ndarray, float]:
    """Logistic regression on probabilities as targets, by accelerated gradient steps."""
    x = np.column_stack([x, np.ones(len(x))])
    w = ahead = np.zeros(x.shape[1])
    for step in range(steps):
        error = 1 / (1 + np.exp(-(x @ ahead))) - y
        new = ahead - rate * (x.T @ error / len(x) + 1e-5 * ahead)
        ahead = new + step / (step + 3) * (new - w)
        w = new
    return w[:-1], float(w[-1])

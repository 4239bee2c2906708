"""Toxicity scores from a convolutional text classifier trained on labelled rows.

A word is the mean of the hashed embeddings of the word and its letter groups, so inflected
and misspelt forms stay close to the stem. Filters of one, two and three words slide over
the text, and the strongest response of each filter decides. The decision threshold is
calibrated by language, which is guessed from function words in the text itself.

Every labelled text takes part in training. The texts are dealt into shards, each shard
trains a model from the same start, and the weights of these models are averaged. One text
in five is kept out of this, and the thresholds are set on the scores of all of those.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.encoding import pieces

_WORD = re.compile(r"[^\W\d_]+")
WIDTHS = (1, 2, 3)

# Frequent function words by which a language is recognised.
FUNCTION_WORDS = {
    "en": "the and of to in is that it for with was on are be this from by".split(),
    "de": "der die und das ist nicht von den mit zu auf für ein eine sich dem".split(),
    "fr": "le les et des est une dans pour que qui sur pas du avec au la".split(),
    "es": "el los y las es una en por que del con su para no al la".split(),
}
LANGUAGES = [*FUNCTION_WORDS, "other"]
_SPEAKS = {word: np.array([word in own for own in FUNCTION_WORDS.values()], np.int64)
           for word in sorted(set().union(*FUNCTION_WORDS.values()))}
_SILENT = np.zeros(len(FUNCTION_WORDS), np.int64)


def word_runs(text: str) -> Iterator[list[str]]:
    """The lower-case words of a text of any length, in runs that overlap by two words."""
    tail: list[str] = []
    for part in pieces(text):
        words = tail + _WORD.findall(part.lower())
        yield words
        tail = words[1 - max(WIDTHS):]


def letter_groups(words: list[str], buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each word and of its groups of three to five bytes, end marks included.

    Returns all hashes, word by word, and where each word starts.
    """
    marked = [b"<%b>" % word.encode("utf-8", "replace") for word in words]
    octets = np.frombuffer(b"".join(marked), np.uint8).astype(np.uint64)
    sizes = np.array([len(m) for m in marked])
    starts = sizes.cumsum() - sizes
    owner, left = np.repeat(np.arange(len(words)), sizes), np.repeat(starts + sizes, sizes) - np.arange(len(octets))
    prime = np.uint64(0x9E3779B97F4A7C15)
    value, found, owners = np.zeros(len(octets), np.uint64), [], []
    for n in range(1, 6):
        value[: len(octets) - n + 1] = (value[: len(octets) - n + 1] + octets[n - 1 :] + np.uint64(1)) * prime
        if n >= 3:
            fits = left >= n
            found.append(value[fits])
            owners.append(owner[fits])
    # A word as a whole is the sum of its scrambled bytes and places.
    places = (np.arange(len(octets)) - np.repeat(starts, sizes)).astype(np.uint64)
    scrambled = (octets * np.uint64(257) + places + np.uint64(7)) * prime
    scrambled ^= scrambled >> np.uint64(29)
    found.append(np.add.reduceat(scrambled * prime, starts) if len(words) else value)
    owners.append(np.arange(len(words)))
    owners = np.concatenate(owners)
    order = np.argsort(owners, kind="stable")
    hashes = (np.concatenate(found)[order] >> np.uint64(20)) % np.uint64(buckets)
    counts = np.bincount(owners, minlength=len(words))
    return hashes.astype(np.int64), counts.cumsum() - counts


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


@dataclass
class ToxicityModel:
    """Weights of the classifier and the calibrated threshold of every language."""

    embedding: np.ndarray  # buckets x size
    filters: list[np.ndarray]  # per width: width x size x filters
    output: np.ndarray
    bias: float
    thresholds: np.ndarray

    def vectors(self, words: list[str]) -> np.ndarray:
        hashes, starts = letter_groups(words, len(self.embedding))
        counts = np.diff(starts, append=len(hashes))
        return np.add.reduceat(self.embedding[hashes], starts) / counts[:, None]

    def strongest(self, runs: list[list[str]]) -> tuple[np.ndarray, np.ndarray]:
        """The strongest response of every filter, and function words by language, per run."""
        # Blank words between runs keep the filters from reaching into the next one.
        gap = [""] * max(WIDTHS)
        flat = [w for run in runs for w in (*run, *gap)]
        codes, words = pd.factorize(np.array(flat, object))
        vectors = self.vectors(list(words))
        vectors[words == ""] = 0
        starts = np.cumsum([0, *(len(run) + len(gap) for run in runs)])[:-1]
        best = []
        for width, weights in zip(WIDTHS, self.filters):
            response = (vectors @ weights[0])[codes[: len(codes) - width + 1]]
            for i in range(1, width):
                response += (vectors @ weights[i])[codes[i : len(codes) - width + 1 + i]]
            best.append(np.maximum.reduceat(response, starts))
        speaks = np.stack([_SPEAKS.get(w, _SILENT) for w in words])
        return np.hstack(best), np.add.reduceat(speaks[codes], starts)

    def margins(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Log-odds of every text before calibration, and its language."""
        best = np.full((len(texts), len(self.output)), -np.inf)
        speaks = np.zeros((len(texts), len(FUNCTION_WORDS)), np.int64)
        for owners, runs in _filled(texts):
            strongest, counts = self.strongest(runs)
            np.maximum.at(best, owners, strongest)
            np.add.at(speaks, owners, counts)
        language = np.where(speaks.any(1), speaks.argmax(1), len(FUNCTION_WORDS))
        return np.maximum(best, 0) @ self.output + self.bias, language

    def margin(self, text: Column) -> Column:
        """``margin`` and ``language`` of every text, as ``margins`` gives them."""
        margins = self.margins

        @F.pandas_udf("margin double, language int")
        def margin(texts: pd.Series) -> pd.DataFrame:
            if texts.empty:
                return pd.DataFrame({"margin": [], "language": []})
            return pd.DataFrame(dict(zip(("margin", "language"), margins(texts.tolist()))))

        return margin(text)

    def score(self, text: Column, decision: float = 0.7) -> Column:
        """Probability that a text is toxic. A text on the threshold of its language has
        the score ``decision``. NULL and empty texts are scored like a text without words."""
        shift = np.log(decision / (1 - decision)) - self.thresholds
        margins = self.margins

        @F.pandas_udf("double")
        def score(texts: pd.Series) -> pd.Series:
            if texts.empty:
                return pd.Series([], dtype="float64")
            found, language = margins([t or "" for t in texts])
            return pd.Series(sigmoid(found + shift[language]))

        return score(text)


def _filled(texts: list[str], limit: int = 100_000) -> Iterator[tuple[list[int], list[list[str]]]]:
    """Runs of words of all texts with the number of their text, about ``limit`` words at a time."""
    owners, runs, held = [], [], 0
    for i, text in enumerate(texts):
        for run in word_runs(text):
            owners.append(i)
            runs.append(run)
            held += len(run)
            if held >= limit:
                yield owners, runs
                owners, runs, held = [], [], 0
    if runs:
        yield owners, runs


class _Trainer:
    """Adagrad steps on texts whose words and letter groups are numbered once."""

    def __init__(self, texts: list[str], labels: np.ndarray, buckets: int, size: int, filters: int, seed: int):
        self.labels, self.rng = labels, np.random.default_rng(seed)
        known: dict[str, int] = {}
        # Only numbers are kept of each text, as its words would take ten times the room.
        codes = [np.array([known.setdefault(w, len(known)) for run in word_runs(t) for w in run]
                          or [known.setdefault("", len(known))], np.int64) for t in texts]
        self.codes, self.ends = np.concatenate(codes), np.cumsum([len(c) for c in codes])
        self.hashes, self.starts = letter_groups(list(known), buckets)
        # Toxic texts are rare; together they count at least half as much as the clean ones.
        toxic = labels.sum()
        self.care = np.where(labels > 0, max(1.0, (len(labels) - toxic) / max(1, 2 * toxic)), 1.0)
        self.counts = np.diff(self.starts, append=len(self.hashes))
        self.embedding = self.rng.normal(0, 0.1, (buckets, size))
        self.embedding[:, 0] = self._leaning(buckets)
        self.filters = [self.rng.normal(0, 0.3, (w, size, filters)) for w in WIDTHS]
        for weights in self.filters:
            weights[0, 0] = 1  # every filter starts from the leaning of its first word
        self.output, self.bias = np.full(filters * len(WIDTHS), 0.3), np.array([-1.0])
        self.seen = [np.full_like(p, 1e-3) for p in (self.embedding, *self.filters, self.output, self.bias)]

    def _leaning(self, buckets: int) -> np.ndarray:
        """How much more often toxic texts hold each hash: a start from which the strongest
        responses soon fall on telling words."""
        held = np.ones((2, buckets))
        for i, label in enumerate(self.labels):
            words = np.unique(self.codes[self.ends[i - 1] if i else 0 : self.ends[i]])
            held[int(label), np.unique(self._groups(words)[0])] += 1
        share = held / (np.bincount(self.labels.astype(int), minlength=2) + 2)[:, None]
        leaning = np.log(share[1] / share[0])
        # What chance would explain counts for nothing.
        sure = np.maximum(np.abs(leaning) - 1.5 * np.sqrt((1 / held).sum(0)), 0)
        return np.clip(np.sign(leaning) * sure, -2, 2)

    def _groups(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        counts = self.counts[words]
        first = counts.cumsum() - counts
        return self.hashes[np.repeat(self.starts[words] - first, counts) + np.arange(counts.sum())], first

    def step(self, batch: np.ndarray, rate: float, dropout: float = 0.3) -> None:
        spans = [self.codes[self.ends[i - 1] if i else 0 : self.ends[i]] for i in batch]
        # Words left out at random: one word of a text must not be enough to know it again.
        spans = [np.where(self.rng.random(len(s)) < dropout, -1, s) for s in spans]
        gap = np.full(max(WIDTHS), -1)
        flat = np.concatenate([np.append(s, gap) for s in spans])
        words, codes = np.unique(flat, return_inverse=True)  # the first one is the blank
        groups, first = self._groups(words[1:])
        counts = self.counts[words[1:]]
        vectors = np.vstack([np.zeros(self.embedding.shape[1]),
                             np.add.reduceat(self.embedding[groups], first) / counts[:, None]])
        bounds = np.cumsum([0, *(len(s) + len(gap) for s in spans)])
        places, best = [], []
        for width, weights in zip(WIDTHS, self.filters):
            response = sum((vectors @ weights[i])[codes[i : len(codes) - width + 1 + i]] for i in range(width))
            place = np.stack([a + response[a:b].argmax(0) for a, b in zip(bounds, np.maximum(bounds[1:] - len(gap), bounds[:-1] + 1))])
            places.append(place)
            best.append(np.take_along_axis(response, place, 0))
        pooled = np.maximum(np.hstack(best), 0)
        error = (sigmoid(pooled @ self.output + self.bias) - self.labels[batch]) * self.care[batch] / len(batch)
        into = error[:, None] * self.output * (pooled > 0)
        moved, gradients = np.zeros_like(vectors), []
        for place, weights, own in zip(places, self.filters, np.split(into, len(WIDTHS), axis=1)):
            gradient = np.zeros_like(weights)
            for i in range(len(weights)):
                at = codes[place + i]
                gradient[i] = np.einsum("tfd,tf->df", vectors[at], own)
                np.add.at(moved, at, own[:, :, None] * weights[i].T)
            gradients.append(gradient)
        touched = np.flatnonzero(moved[1:].any(1))
        groups, first = self._groups(words[1:][touched])
        spread = np.repeat(moved[1:][touched] / counts[touched][:, None], counts[touched], axis=0)
        rows, inverse = np.unique(groups, return_inverse=True)
        change = np.zeros((len(rows), self.embedding.shape[1]))
        np.add.at(change, inverse, spread)
        self.seen[0][rows] += change**2
        self.embedding[rows] -= rate * change / np.sqrt(self.seen[0][rows])
        parameters = (*self.filters, self.output, self.bias)
        for p, g, seen in zip(parameters, (*gradients, pooled.T @ error, np.array([error.sum()])), self.seen[1:]):
            seen += g**2
            p -= rate * g / np.sqrt(seen)


def best_thresholds(
    margins: np.ndarray, labels: np.ndarray, languages: np.ndarray, counts: np.ndarray | None = None, least: int = 10, care: float = 3.0
) -> np.ndarray:
    """For every language, the middle of the margins that best part the classes. Flagging a
    share of the clean texts is ``care`` times as bad as missing that share of the toxic.
    Languages with fewer than ``least`` texts of a class take the threshold of all texts.
    ``counts`` has the number of texts behind each entry, one by default."""
    toxic = np.where(labels > 0, 1 if counts is None else counts, 0)
    clean = np.where(labels > 0, 0, 1 if counts is None else counts)

    def best(own: np.ndarray) -> float:
        values, place = np.unique(margins[own], return_inverse=True)
        below = [np.append(0, np.bincount(place, n[own]).cumsum()) for n in (toxic, clean)]
        caught, spared = 1 - below[0] / max(1, below[0][-1]), below[1] / max(1, below[1][-1])
        edges = np.concatenate([values[:1] - 2, values, values[-1:] + 2])
        gain = caught + care * spared
        top = np.flatnonzero(gain > gain.max() - 1e-9)
        return float((edges[top] + edges[top + 1]).mean() / 2)

    found = np.full(len(LANGUAGES), best(np.full(len(margins), True)) if len(margins) else 0.0)
    for i in range(len(LANGUAGES)):
        own = languages == i
        if min(toxic[own].sum(), clean[own].sum()) >= least:
            found[i] = best(own)
    return found


def train_shard(
    texts: list[str], labels: np.ndarray, epochs: int, buckets: int, size: int, filters: int, batch: int = 32, rate: float = 0.1, seed: int = 3
) -> np.ndarray:
    """Train on some texts and return all weights in one row, so that rows can be added up:
    embeddings of the hashes that occur, which ones these are, the other weights, and the
    numbers of models, toxic and clean texts."""
    trainer = _Trainer(texts, labels, buckets, size, filters, seed)
    for epoch in range(epochs):
        order = trainer.rng.permutation(len(labels))
        for start in range(0, len(order), batch):
            trainer.step(order[start : start + batch], rate / (1 + epoch))
    occurs = np.bincount(trainer.hashes, minlength=buckets) > 0
    parts = (trainer.embedding * occurs[:, None], occurs, *trainer.filters, trainer.output, trainer.bias,
             [1, labels.sum(), len(labels) - labels.sum()])
    return np.concatenate([np.ravel(p) for p in parts]).astype("f8")


def averaged_model(total: np.ndarray, buckets: int, size: int, filters: int) -> ToxicityModel:
    """The mean of trained models from the sum of their rows. An embedding is averaged over
    the models that met its hash."""
    shapes = [(buckets, size), (buckets, 1), *((w, size, filters) for w in WIDTHS), (filters * len(WIDTHS),), (1,)]
    parts = np.split(total[:-3], np.cumsum([np.prod(s) for s in shapes])[:-1])
    embedding, met, *weights, output, bias = (p.reshape(s) for p, s in zip(parts, shapes))
    n = total[-3]
    return ToxicityModel((embedding / np.maximum(met, 1)).astype("f4"), [(w / n).astype("f4") for w in weights],
                         output / n, float(bias[0] / n), np.zeros(len(LANGUAGES)))


def train_toxicity(
    docs: DataFrame, labels: DataFrame, shard_chars: int, buckets: int = 1 << 16, size: int = 12, filters: int = 6, epochs: int = 5
) -> ToxicityModel | None:
    """Train on all of ``docs(id, text)`` with a row in ``labels(id, label)``; None if a class is
    missing. Copies within a shard count once. Many shards see more texts together, so each
    goes over its own fewer times, but at least twice."""
    shards = max(1, -(-docs.agg(F.coalesce(F.sum(F.char_length("text")), F.lit(0))).first()[0] // shard_chars))
    rounds, pieces = max(2, epochs // shards), 64

    def train(texts: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        own = texts["id"].map(known.groupby("id")["label"].max())
        chosen = own[own.notna()].groupby(texts["text"]).max()
        if chosen.empty:
            return pd.DataFrame({"piece": [], "weights": []})
        row = train_shard(chosen.index.tolist(), (chosen.to_numpy() > 0).astype(float), rounds, buckets, size, filters)
        return pd.DataFrame({"piece": range(pieces), "weights": [p.tobytes() for p in np.array_split(row, pieces)]})

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(w) for w in rows["weights"])
        return pd.DataFrame({"piece": rows["piece"].iloc[:1], "weights": [total.tobytes()]})

    def dealt(rows: DataFrame):
        # More partitions than shards, so that few of them get two.
        return rows.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards))).repartition(4 * shards, "shard").groupBy("shard")

    schema = "piece int, weights binary"
    found = dealt(docs).cogroup(dealt(labels)).applyInPandas(train, schema).groupBy("piece").applyInPandas(add, schema).toPandas()
    if found.empty:
        return None
    total = np.concatenate([np.frombuffer(w) for w in found.sort_values("piece")["weights"]])
    return averaged_model(total, buckets, size, filters) if total[-2:].all() else None


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    shard_chars: int = 16 << 20,
) -> ToxicityModel:
    """Train the classifier on all rows of ``docs`` that ``labels`` marks with 0 or 1.

    Rows without a text, id or label take no part. A shard has about ``shard_chars``
    characters. Without texts of both classes the model calls every text clean. Scores
    depend on the text alone.
    """
    texts = docs.where((F.char_length(text_col) > 0) & F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    known = labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
    aside = F.pmod(F.xxhash64("text"), F.lit(5)) == 4  # by the text, so that copies stay together
    model = train_toxicity(texts.where(~aside), known, shard_chars)
    if model is None:
        size = len(WIDTHS)
        return ToxicityModel(np.zeros((1, 1)), [np.zeros((w, 1, 1)) for w in WIDTHS], np.zeros(size), -2.0, np.zeros(len(LANGUAGES)))
    # Margins to two places: a bounded number of rows, however many texts there are.
    scored = texts.where(aside).select("id", model.margin(F.col("text")).alias("m")).join(known, "id")
    counts = scored.groupBy(F.round(F.greatest(F.lit(-50.0), F.least(F.lit(50.0), "m.margin")), 2).alias("margin"), F.col("m.language").alias("language"), (F.col("label") > 0).alias("toxic")).count().toPandas()
    model.thresholds = best_thresholds(*(counts[c].to_numpy() for c in ("margin", "toxic", "language", "count")))
    return model

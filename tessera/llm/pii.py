"""Personal data in whole texts: exact patterns, and a trained tagger for what they miss.

Patterns find e-mail and IP addresses, card and phone numbers. A character-level
bidirectional LSTM with CRF transitions is trained on spans the patterns label, also in
rewritten forms, and adds numbers written another way, such as a phone number without its
country code. Every kind holds a digit or an at sign, so the tagger reads overlapping
windows around those characters and no span lies outside them. The spans of all windows
of a text are reconciled together, best first.
"""

from __future__ import annotations

import re
import zlib
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import stage
from tessera.llm.tagger import CharTagger

KINDS = ("email", "ip", "card", "phone")
SPAN_TYPE = "array<struct<kind:string,start:int,end:int,pattern:boolean>>"

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A number never starts inside a run of digits, so each run is tried once.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_TRIGGER = re.compile(r"[0-9@]")
_NOT_DIGIT = re.compile(r"[^0-9]+")

WINDOW, STRIDE = 64, 32


class Span(NamedTuple):
    start: int
    end: int
    kind: str
    pattern: bool = True


def is_valid(kind: str, found: str) -> bool:
    """Checks beside the pattern: part sizes, digit counts and the card check digit."""
    if kind == "email":
        return "@" in found
    if kind == "ip":
        parts = [p.lstrip("0") for p in found.split(".")]
        return len(parts) == 4 and all(p == "" or p.isdecimal() and len(p) < 4 and int(p) <= 255 for p in parts)
    digits = _NOT_DIGIT.sub("", found)
    if kind == "phone":
        return 10 <= len(digits) <= 15
    if not 14 <= len(digits) <= 19:
        return False
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """Leftmost, non-overlapping matches of each kind that pass its checks, by start."""
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        local = text[free:at]
        start = free + len(local.rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            found.append(Span(start, domain.end(), "email"))
        free = domain.end() if domain else at + 1
        at = text.find("@", free)
    for kind, pattern in (("ip", _IP), ("card", _CARD), ("phone", _PHONE)):
        found += [Span(*m.span(), kind) for m in pattern.finditer(text) if is_valid(kind, m[0])]
    return sorted(found, key=lambda s: (s.start, KINDS.index(s.kind)))


def _symbols() -> np.ndarray:
    """Symbol numbers for the tagger: letters, digits and spaces as classes, marks alone."""
    table = np.zeros(256, np.int64)
    for c in map(chr, range(256)):
        table[ord(c)] = 1 if c.isalpha() else 2 if c in "0123456789" else 3 if c.isspace() else 0
    for i, c in enumerate("@.+-()_%/:,=\""):
        table[ord(c)] = 4 + i
    return table


_SYMBOLS = _symbols()


def encode(text: str) -> np.ndarray:
    points = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
    return _SYMBOLS[np.where(points < 256, points, ord("a"))]


def windows(text: str) -> list[int]:
    """Starts of the overlapping windows that hold a digit or an at sign."""
    steps = {m.start() // STRIDE for m in _TRIGGER.finditer(text)}
    return sorted({max(0, s + d) * STRIDE for s in steps for d in (-1, 0)})


def rewritten(text: str, span: Span) -> list[str]:
    """Other ways to write a labelled number."""
    own = text[span.start : span.end]
    digits = _NOT_DIGIT.sub("", own)
    if span.kind == "phone":
        last = digits[-10:]
        return [f"({last[:3]}) {last[3:6]}-{last[6:]}", f"{last[:3]}-{last[3:6]}-{last[6:]}",
                f"{last[:3]}.{last[3:6]}.{last[6:]}"]
    if span.kind == "card":
        return [".".join(digits[i : i + 4] for i in range(0, len(digits), 4))]
    return []


def train_tagger(texts: Iterable[str], epochs: int = 12) -> CharTagger | None:
    """Train on short texts labelled by the patterns; None if they hold no span."""
    rows, labels = [], []

    def add(text: str, spans: list[Span]) -> None:
        marks = np.zeros(max(len(text), WINDOW), np.int64)
        for s in spans:
            marks[s.start : s.end] = 2 + 2 * KINDS.index(s.kind)
            marks[s.start] -= 1
        codes = np.zeros(len(marks), np.int64)
        codes[: len(text)] = encode(text)
        start = max(0, (len(text) - WINDOW) // 2)
        rows.append(codes[start : start + WINDOW])
        labels.append(marks[start : start + WINDOW])

    for text in texts:
        spans = pattern_spans(text)
        add(text, spans)
        for span in spans[:1]:
            for new in rewritten(text, span):
                other = text[: span.start] + new + text[span.end :]
                add(other, [Span(span.start, span.start + len(new), span.kind)])
    if not any(m.any() for m in labels):
        return None
    tagger = CharTagger(int(_SYMBOLS.max()) + 1, 1 + 2 * len(KINDS))
    tagger.fit(np.array(rows), np.array(labels), epochs)
    return tagger


def tagged_spans(texts: list[str], tagger: CharTagger) -> list[list[Span]]:
    """Valid spans on the best label paths, reconciled over the windows of each text."""
    places = [(i, w) for i, t in enumerate(texts) for w in windows(t)]
    found: list[list[tuple[float, Span]]] = [[] for _ in texts]
    for at in range(0, len(places), 2048):
        part = places[at : at + 2048]
        codes = np.zeros((len(part), WINDOW), np.int64)
        for row, (i, w) in zip(codes, part):
            own = encode(texts[i][w : w + WINDOW])
            row[: len(own)] = own
        labels, leads = tagger.decode(codes)
        for r in np.flatnonzero(labels.any(1)).tolist():
            i, w = part[r]
            size, own = min(WINDOW, len(texts[i]) - w), labels[r]
            for a in np.flatnonzero(own % 2 == 1).tolist():
                b = a + 1
                while b < size and own[b] == own[a] + 1:
                    b += 1
                # A span cut by the edge of a window is whole in the next one.
                if (a == 0 and w > 0) or (b == WINDOW and w + b < len(texts[i])) or b > size:
                    continue
                kind, sure = KINDS[own[a] // 2], float(leads[r, a:b].mean())
                if is_valid(kind, texts[i][w + a : w + b]):
                    found[i].append((sure, Span(w + a, w + b, kind, False)))
    return [reconcile(spans) for spans in found]


def reconcile(scored: list[tuple[float, Span]]) -> list[Span]:
    """The best spans first, each only if it touches none taken before; by start."""
    kept: list[Span] = []
    for _, span in sorted(scored, key=lambda x: (-x[0], x[1])):
        # Spans taken so far are apart, so only the neighbours can touch this one.
        at = bisect_left(kept, span)
        if (at == 0 or kept[at - 1].end <= span.start) and (at == len(kept) or span.end <= kept[at].start):
            kept.insert(at, span)
    return kept


def apart(spans: list[Span], taken: list[Span]) -> list[Span]:
    """The spans that overlap none of ``taken``, which is sorted by start."""
    starts = [t.start for t in taken]
    reach = [0, *accumulate((t.end for t in taken), max)]
    return [s for s in spans if reach[bisect_left(starts, s.end)] <= s.start]


def find_spans(texts: list[str], tagger: CharTagger | None) -> list[list[Span]]:
    """Pattern spans of every text, and tagged ones that touch none of them, by start."""
    exact = [pattern_spans(t) for t in texts]
    if tagger is None:
        return exact
    merged = []
    for own, more in zip(exact, tagged_spans(texts, tagger)):
        merged.append(sorted(own + apart(more, own), key=lambda s: (s.start, KINDS.index(s.kind))))
    return merged


def passages(text: str) -> list[tuple[str, str]]:
    """Short passages to train on, as kind and text: one for each kind that the patterns find,
    and one without a match, of kind "". Hashes choose among several."""

    def around(at: int) -> str:
        return text[max(0, at - 50) : at + 51]

    def order(passage: str) -> tuple[int, str]:
        return zlib.crc32(passage.encode("utf-8", "replace")), passage

    found: dict[str, str] = {}
    for s in pattern_spans(text):
        own = around(_TRIGGER.search(text, s.start).start())
        found[s.kind] = min(found.get(s.kind, own), own, key=order)
    others = {m.start() // 100: m.start() for m in _TRIGGER.finditer(text)}
    plain = next((p for p in sorted(map(around, others.values()), key=order) if not pattern_spans(p)), None)
    return [*found.items(), *([("", plain)] if plain else [])]


def training_passages(docs: DataFrame, text_col: str = "text", examples: int = 1500, seed: int = 5) -> list[str]:
    """At most ``examples`` different passages out of all of ``docs``, the same in every run.

    Each kind, and passages without a match, get equal shares as far as they go. A document
    gives at most one passage to each share, and a seeded hash chooses among documents.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame([p for t in batch["text"] for p in passages(t)], columns=["kind", "text"])

    texts = docs.select(F.col(text_col).alias("text")).where(F.col("text").rlike("[0-9@]"))
    found = stage(texts.mapInPandas(cut, "kind string, text string").distinct(), "passages")
    # The hash is even over [0, 1), so twice the wanted share of a kind surely holds enough.
    order = F.pmod(F.xxhash64("text", F.lit(seed)), F.lit(1 << 40)) / float(1 << 40)
    near = F.lit(False)
    for row in found.groupBy("kind").count().collect():
        near |= (F.col("kind") == row["kind"]) & (order < 2 * examples / row["count"])
    drawn = found.where(near).withColumn("order", order).toPandas().sort_values(["order", "text"])
    turn = drawn.groupby("kind").cumcount()
    dealt = drawn.assign(turn=turn).sort_values(["turn", "order", "text"])["text"]
    return dealt.drop_duplicates().head(examples).tolist()  # one passage can hold two kinds


def fit_tagger(docs: DataFrame, text_col: str = "text", examples: int = 1500) -> CharTagger | None:
    """Train the tagger on at most ``examples`` short passages from all of ``docs``. If the
    patterns match nowhere there is no tagger, only patterns."""
    return train_tagger(training_passages(docs, text_col, examples))


def personal_data(text: Column, tagger: CharTagger | None) -> Column:
    """All spans of a text as an array of ``kind``, ``start``, ``end`` (code points, end
    exclusive) and ``pattern`` (false for added ones). NULL and empty texts have none."""

    @F.pandas_udf(SPAN_TYPE)
    def find(texts: pd.Series) -> pd.Series:
        found = find_spans([t or "" for t in texts], tagger)
        return pd.Series(
            [[{"kind": s.kind, "start": s.start, "end": s.end, "pattern": s.pattern} for s in spans] for spans in found]
        )

    return find(text)


def mask_personal_data(text: Column, tagger: CharTagger | None) -> Column:
    """The text with every span replaced by its kind in brackets; NULL stays NULL.
    Overlapping spans are replaced together, under the kind of the first."""

    def mask(text: str, spans: list[Span]) -> str:
        parts, at = [], 0
        for s in spans:
            if s.start >= at:
                parts += [text[at : s.start], f"[{s.kind}]"]
            at = max(at, s.end)
        return "".join([*parts, text[at:]])

    @F.pandas_udf("string")
    def masked(texts: pd.Series) -> pd.Series:
        known = [t or "" for t in texts]
        found = find_spans(known, tagger)
        return pd.Series([None if t is None else mask(k, s) for t, k, s in zip(texts, known, found)], dtype=object)

    return masked(text)

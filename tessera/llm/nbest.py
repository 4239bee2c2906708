"""N-best segmentation of texts into vocabulary pieces, and decoding.

Every piece of a SentencePiece vocabulary is an edge of a lattice over the text, weighted
by its score. No piece runs across the start of a space-led word, so the lattice falls
apart into words. A forward Viterbi pass gives the best score up to every position of a
word; a backward A* search, for which these scores are exact estimates of what remains,
then yields its segmentations best first. A task solves each distinct word once while its
memory of words lasts.
"""

from __future__ import annotations

import heapq
import re
from array import array
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.common import slices

SPACE = "▁"
LATIN = "A-Za-zÀ-ÖØ-öø-ɏ"
_CODES = 0x110000  # number of Unicode code points


def word_pattern(pieces: list[str]) -> re.Pattern:
    """Cuts a text where no piece can run across.

    A word takes the spaces before it, as no piece has a space after text. Line breaks
    stand alone and Latin letters end before a punctuation mark, unless a piece joins them.
    """
    joined = "\n".join(pieces)
    marks = "".join(m for m in ".,;:!?" if not re.search(f"[{LATIN}]{re.escape(m)}", joined))
    if any("\n" in p for p in pieces):
        return re.compile(" *[^ ]+| +")
    return re.compile(rf" *[{LATIN}]++(?![^ \n{marks}])| *[^ \n]+| +|\n")


class Lattice:
    """Segments words with the pieces and scores of a SentencePiece model.

    A character outside the vocabulary is spelled with byte pieces at a score below all
    others. Spaces are the vocabulary's own space mark; the mark itself, where a text
    holds one, is spelled in bytes, so decoding always gives the text back.
    """

    def __init__(self, model: bytes, n: int, remember_bytes: int = 96 << 20):
        self.n, self._remember = n, remember_bytes
        reader = sentencepiece.SentencePieceProcessor(model_proto=model)
        normal = [i for i in range(len(reader))
                  if not (reader.is_control(i) or reader.is_unknown(i) or reader.is_byte(i) or reader.is_unused(i))]
        self.pieces = {reader.id_to_piece(i).replace(SPACE, " "): (i, reader.get_score(i)) for i in normal}
        # Beginnings of pieces, so that a search stops where no piece goes on.
        self._prefixes = {p[:k]: (None, 0.0) for p in self.pieces for k in range(1, len(p))}
        self._prefixes |= {p: ((i,), s) for p, (i, s) in self.pieces.items()}
        self.bytes = [reader.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        spelled = {i: p.encode() for p, (i, _) in self.pieces.items()}
        spelled |= {i: bytes([b]) for b, i in enumerate(self.bytes)}
        self.text = pa.array([spelled.get(i, b"") for i in range(len(reader))], pa.large_binary())
        self.longest = max(map(len, self.pieces))
        self.unknown = min(s for _, s in self.pieces.values()) - 10.0
        self._words = word_pattern(list(self.pieces))
        # The same beginnings as numbered states, for many words at a time: from a state and
        # a character to the next state, and the piece that ends there.
        state = {"": 0} | {p: i + 1 for i, p in enumerate(self._prefixes)}
        steps = sorted((state[p[:-1]] * _CODES + ord(p[-1]), i) for p, i in state.items() if p)
        self._steps, self._next = np.array(steps, np.int64).T.copy()
        ends = [(ids[0], score) if ids else (-1, 0.0) for ids, score in self._prefixes.values()]
        self._piece, self._score = (np.array(x) for x in zip((-1, 0.0), *ends))
        self._forget()

    def _forget(self) -> None:
        """Start an empty memory: the place of each word in the columns of best scores and
        losses, and where its best ids end in the column of ids."""
        self._held = 0
        self._known: dict[str, int] = {}
        self._searched: dict[str, list[tuple[float, tuple[int, ...]]]] = {}
        self._scores, self._losses = array("d"), array("d")
        self._ids, self._ends = array("i"), array("q", [0])

    def edges(self, word: str, end: int) -> Iterator[tuple[int, tuple[int, ...], float]]:
        """Edges that end at ``end``: where they start, their ids and their score."""
        for start in range(max(0, end - self.longest), end):
            found = self.pieces.get(word[start:end])
            if found:
                yield start, (found[0],), found[1]
            elif start == end - 1:
                octets = word[start].encode("utf-8", "replace")
                yield start, tuple(self.bytes[b] for b in octets), self.unknown * len(octets)

    def forward(self, word: str) -> tuple[list[float], float, tuple[int, ...]]:
        """Best score up to each position, how much the second-best path of the whole
        word loses (infinite if there is none), and the ids of the best path."""
        get, size = self._prefixes.get, len(word)
        best, second, back = [0.0] + [-np.inf] * size, [-np.inf] * (size + 1), [None] * (size + 1)
        for start in range(size):
            top, runner = best[start], second[start]
            for end in range(start + 1, size + 1):
                found = get(word[start:end])
                if found is None or found[0] is None:
                    if end == start + 1:
                        octets = word[start].encode("utf-8", "replace")
                        ids, score = tuple(self.bytes[b] for b in octets), self.unknown * len(octets)
                    elif found is None:
                        break  # no piece begins like this
                    else:
                        continue
                else:
                    ids, score = found
                total = top + score
                if total > best[end]:
                    second[end] = best[end] if best[end] > runner + score else runner + score
                    best[end], back[end] = total, (start, ids)
                elif total > second[end]:
                    second[end] = total
                if found is None:
                    break
        ids, at = [], len(word)
        while at:
            at, own = back[at]
            ids += reversed(own)
        return best, best[-1] - second[-1], tuple(reversed(ids))

    def _walk(self, codes: np.ndarray, left: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Every piece in some words: where it starts, its length and its state. ``left`` is
        the number of characters from each one to the end of its word."""
        at, state, found = np.arange(len(codes)), np.zeros(len(codes), np.int64), []
        for length in range(1, self.longest + 1):
            key = state * _CODES + codes[at + length - 1]
            place = np.minimum(np.searchsorted(self._steps, key), len(self._steps) - 1)
            known = self._steps[place] == key
            at, state = at[known], self._next[place[known]]
            whole = self._piece[state] >= 0
            found.append((at[whole], np.full(whole.sum(), length), state[whole]))
            more = left[at] > length
            at, state = at[more], state[more]
        return tuple(np.concatenate(x) for x in zip(*found))

    def forward_all(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Solve many words at once: the places of those solved, their best scores and losses
        of the second choice, how many ids the best path of each has, and all these ids.

        The forward pass goes through all words in step, one position at a time. Words with
        characters outside the vocabulary are left out.
        """
        sizes = np.array([len(w) for w in words])
        codes = np.frombuffer("".join(words).encode("utf-32-le", "replace"), "<u4").astype(np.int64)
        ends = sizes.cumsum()
        within = np.arange(len(codes)) - np.repeat(ends - sizes, sizes)
        start, length, state = self._walk(codes, np.repeat(sizes, sizes) - within)
        # Each word has a node before every character and one at its end.
        node = start + np.repeat(np.arange(len(words)), sizes)[start]
        target, offset = node + length, within[start] + length
        order = np.lexsort((node, target, offset))
        node, target, state = node[order], target[order], state[order]
        score, cuts = self._score[state], np.searchsorted(offset[order], np.arange(1, sizes.max() + 2))
        first = ends - sizes + np.arange(len(words))
        best, second = np.full((2, len(codes) + len(words)), -np.inf)
        best[first], back = 0.0, np.full(len(best), -1)
        for a, b in zip(cuts, cuts[1:]):
            if a == b:
                continue
            total, edge = best[node[a:b]] + score[a:b], np.arange(a, b)
            groups = np.flatnonzero(np.diff(target[a:b], prepend=-1))
            top = np.maximum.reduceat(total, groups)
            is_top = total == np.repeat(top, np.diff(groups, append=b - a))
            chosen = np.minimum.reduceat(np.where(is_top, edge, b), groups)
            total[chosen - a] = second[node[chosen]] + score[chosen]
            here = target[a:b][groups]
            best[here], second[here], back[here] = top, np.maximum.reduceat(total, groups), chosen
        last = first + sizes
        solved = np.flatnonzero(best[last] > -np.inf)
        at, owner, taken = last[solved], solved, []
        while len(at):
            edge = back[at]
            taken.append((owner, self._piece[state[edge]]))
            at = node[edge]
            on = at != first[owner]
            at, owner = at[on], owner[on]
        owner, ids = (np.concatenate(x[::-1]) for x in zip(*taken)) if taken else (solved, solved)
        order = np.argsort(owner, kind="stable")
        counts = np.bincount(owner, minlength=len(words))[solved]
        last = last[solved]
        return solved, best[last], best[last] - second[last], counts, ids[order]

    def search(self, word: str) -> list[tuple[float, tuple[int, ...]]]:
        """The ``n`` best segmentations of a word, as score and ids, best first."""
        best, found = self.forward(word)[0], []
        # Entries: minus the score of the best full path; where it stands, so that equal
        # scores are settled by going on to the start; and the edges taken from here to the end.
        serial = count()
        heap = [(-best[-1], len(word), next(serial), 0.0, None)]
        while heap and len(found) < self.n:
            cost, at, _, done, taken = heapq.heappop(heap)
            if at == 0:
                ids = []
                while taken:
                    own, taken = taken
                    ids += own
                found.append((-cost, tuple(ids)))
                continue
            for start, own, score in self.edges(word, at):
                heapq.heappush(heap, (-(best[start] + score + done), start, next(serial), done + score, (own, taken)))
        return found

    def encode_all(self, texts: list[str]) -> list[list[tuple[float, np.ndarray]]]:
        """``encode`` for some texts, solving the words of all of them together."""
        if self._held > self._remember:
            self._forget()
        # The vocabulary opens a text with a space.
        cut = [self._words.findall(" " + text) for text in texts]
        new = set().union(*cut).difference(self._known)
        short = sorted(w for w in new if len(w) <= 64)
        for start in range(0, len(short), 20_000):
            own = short[start : start + 20_000]
            solved, *columns = self.forward_all(own)
            self._learn([own[i] for i in solved.tolist()], *columns)
        for word in new.difference(self._known):
            best, loss, ids = self.forward(word)
            self._learn([word], *map(np.array, ([best[-1]], [loss], [len(ids)], ids)))
        return [self._segment(words) for words in cut]

    def encode(self, text: str) -> list[tuple[float, np.ndarray]]:
        """The ``n`` best segmentations of a whole text, best first."""
        return self.encode_all([text])[0]

    def _learn(self, words: list[str], scores: np.ndarray, losses: np.ndarray, counts: np.ndarray, ids: np.ndarray) -> None:
        self._known.update(zip(words, range(len(self._scores), len(self._scores) + len(words))))
        self._scores.frombytes(scores.astype(np.float64).tobytes())
        self._losses.frombytes(losses.astype(np.float64).tobytes())
        self._ends.frombytes((self._ends[-1] + counts.cumsum()).astype(np.int64).tobytes())
        self._ids.frombytes(ids.astype(np.int32).tobytes())
        self._held += 200 * len(words) + sum(map(len, words)) + 4 * len(ids)  # a short word takes about 200 bytes

    def _segment(self, words: list[str]) -> list[tuple[float, np.ndarray]]:
        """The ``n`` best segmentations of a text of known words.

        Only the ``n - 1`` words whose second choice costs least can differ from their best
        segmentation, as changing any one of them alone already beats the rest.
        """
        places = np.fromiter(map(self._known.__getitem__, words), np.int64, len(words))
        total = float(np.frombuffer(self._scores)[places].sum())
        open_words = self._cheapest(np.frombuffer(self._losses)[places])
        choices = [self._choices(words[i]) for i in open_words]
        # Put the ids of all words, each a run in the column of ids, one after another.
        stored = np.frombuffer(self._ends, np.int64)
        sizes = stored[places + 1] - stored[places]
        ends = np.cumsum(sizes)
        ids = np.frombuffer(self._ids, np.int32)[np.repeat(stored[places + 1] - ends, sizes) + np.arange(ends[-1])]
        del stored  # a column cannot grow while it is viewed
        # Best-first over how far down its list each open word goes.
        start = (0,) * len(choices)
        heap, seen, found = [(0.0, start)], {start}, []
        while heap and len(found) < self.n:
            cost, picks = heapq.heappop(heap)
            pieces, at = [], 0
            for i, options, pick in sorted(zip(open_words, choices, picks), key=lambda c: c[0]):
                pieces += [ids[at : ends[i] - sizes[i]], np.array(options[pick][1], np.int32)]
                at = ends[i]
            found.append((total - cost, np.concatenate([*pieces, ids[at:]])))
            for k, options in enumerate(choices):
                new = (*picks[:k], picks[k] + 1, *picks[k + 1 :])
                if new[k] < len(options) and new not in seen:
                    seen.add(new)
                    heapq.heappush(heap, (cost + options[picks[k]][0] - options[new[k]][0], new))
        return found

    def _choices(self, word: str) -> list[tuple[float, tuple[int, ...]]]:
        if word not in self._searched:
            self._searched[word] = found = self.search(word)
            self._held += sum(200 + 8 * len(ids) for _, ids in found)
        return self._searched[word]

    def _cheapest(self, losses: np.ndarray) -> list[int]:
        """Places of the ``n - 1`` smallest losses, ties to the earlier word."""
        few = min(self.n - 1, len(losses))
        if not few:
            return []
        near = np.flatnonzero(losses <= np.partition(losses, few - 1)[few - 1])
        return near[np.argsort(losses[near], kind="stable")][:few].tolist()

    def decode(self, segmentations: list[np.ndarray]) -> list[str]:
        """The texts of some segmentations."""
        if not segmentations:
            return []
        spelled = self.text.take(pa.array(np.concatenate(segmentations), pa.int32()))
        _, offsets, octets = spelled.buffers()
        ends = np.frombuffer(offsets, np.int64)[np.cumsum([0, *map(len, segmentations)])].tolist()
        octets = memoryview(octets or b"")
        return [str(octets[a:b], "utf-8", "replace")[1:] for a, b in zip(ends, ends[1:])]


def encode_nbest(
    docs: DataFrame, model_file: str, n: int = 4, id_col: str = "doc_id", text_col: str = "text", decode: bool = False
) -> DataFrame:
    """The ``n`` best segmentations of every text under a SentencePiece model file.

    Returns one row per document and segmentation: ``doc_id``, ``rank`` (from 1), ``score``
    (sum of piece scores) and ``ids``. With ``decode`` there is also ``text``, spelled by the
    ids again. Equal scores come in the same order each time. A text with fewer segmentations
    gives fewer rows; NULL reads as empty, which is the opening space alone. Repeated rows
    are segmented once each. An empty table gives no rows.
    """
    with open(model_file, "rb") as f:
        model = docs.sparkSession.sparkContext.broadcast(f.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = Lattice(model.value, n)
        for batch in slices(batches, "text", 1 << 20):
            found = lattice.encode_all([t or "" for t in batch.column("text").to_pylist()])
            rows = np.repeat(np.arange(len(found)), [len(f) for f in found])
            flat = [s for f in found for s in f]
            columns = {
                "doc_id": batch.column("doc_id").take(pa.array(rows)),
                "rank": pa.array([r for f in found for r in range(1, len(f) + 1)], pa.int32()),
                "score": pa.array([s for s, _ in flat], pa.float64()),
                "ids": pa.array([ids for _, ids in flat], pa.list_(pa.int32())),
            }
            if decode:
                columns["text"] = pa.array(lattice.decode([ids for _, ids in flat]), pa.string())
            yield pa.RecordBatch.from_pydict(columns)

    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    schema = T.StructType([
        texts.schema["doc_id"], T.StructField("rank", T.IntegerType()), T.StructField("score", T.DoubleType()),
        T.StructField("ids", T.ArrayType(T.IntegerType())), *([T.StructField("text", T.StringType())] if decode else []),
    ])
    return texts.mapInArrow(encode, schema)


def decode_ids(encoded: DataFrame, model_file: str, ids_col: str = "ids") -> DataFrame:
    """Add ``text``, decoded from the piece ids of every row; NULL ids give NULL. A column
    named ``text`` is replaced."""
    with open(model_file, "rb") as f:
        model = encoded.sparkSession.sparkContext.broadcast(f.read())

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        lattice = Lattice(model.value, 1)
        for batch in batches:
            out = pd.Series(None, index=batch.index, dtype=object)
            held = batch.notna()
            out[held] = lattice.decode(batch[held].tolist())
            yield out

    return encoded.withColumn("text", decode(ids_col))

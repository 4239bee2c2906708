"""Which tokens of two tokenizers cover the same bytes of a text.

Token-byte incidence matrices are kept in compressed rows. Their product ``A · Bᵀ``, built
row by row as Gustavson does, holds one entry for every pair of tokens that overlap. Where
tokens of both end at one byte the text is cut into groups, and the product of the
token-group matrices holds the pairs within a group. How often two ids are linked is
counted over the whole corpus, so that every link can be weighed by it.

No token of either tokenizer runs across a single space between two words. So each distinct
word of a block of texts is encoded and aligned once, and texts are lists of words.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tessera.llm.common import slices, stage
from tessera.llm.encoding import TextEncoder, byte_symbols, pieces

# A space, and what follows up to the next place that no token crosses.
_WORDS = re.compile(r"(?<=\S)(?= \S)")


@dataclass
class Incidence:
    """A 0/1 matrix in compressed rows: row ``i`` has ones in ``columns[starts[i]:starts[i + 1]]``."""

    starts: np.ndarray
    columns: np.ndarray
    width: int

    def transposed(self) -> Incidence:
        rows = np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))
        starts = np.concatenate([[0], np.bincount(self.columns, minlength=self.width).cumsum()])
        return Incidence(starts, rows[np.argsort(self.columns, kind="stable")], len(self.starts) - 1)


def product(left: Incidence, right: Incidence) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, column and value of every entry of ``left · right`` that is not zero, in order.

    Row ``i`` of the product is the sum of the rows of ``right`` that row ``i`` of ``left``
    names; equal columns within a row are then added up.
    """
    taken = np.diff(right.starts)[left.columns]
    rows = np.repeat(np.repeat(np.arange(len(left.starts) - 1), np.diff(left.starts)), taken)
    shift = np.repeat(right.starts[left.columns] - (taken.cumsum() - taken), taken)
    entries = np.sort(rows * right.width + right.columns[shift + np.arange(len(shift))], kind="stable")
    first = np.flatnonzero(np.diff(entries, prepend=-1))
    values = np.diff(first, append=len(entries))
    return entries[first] // max(1, right.width), entries[first] % max(1, right.width), values


def token_bytes(ends: np.ndarray) -> Incidence:
    """Tokens by bytes, for tokens that follow one another and end before ``ends``."""
    size = int(ends[-1]) if len(ends) else 0
    return Incidence(np.concatenate([[0], ends]), np.arange(size), size)


class TokenizerPair:
    """Encodes a text with both tokenizers; keeps what each id stands for."""

    def __init__(self, bpe_json: str, piece_model: bytes):
        spec = json.loads(bpe_json)
        for token in spec["added_tokens"]:  # their strings in a text are plain text
            spec["model"]["vocab"].pop(token["content"], None)
        self._first = TextEncoder(json.dumps(spec | {"added_tokens": []}))
        self._second = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        symbols, vocab = byte_symbols(), spec["model"]["vocab"]
        self.bytes_a = [b""] * (max(vocab.values()) + 1)
        for token, i in vocab.items():
            self.bytes_a[i] = bytes(symbols[c] for c in token)
        self.bytes_b = [
            bytes([int(piece[3:5], 16)]) if self._second.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in ((i, self._second.id_to_piece(i)) for i in range(self._second.get_piece_size()))
        ]
        self.sizes_a, self.sizes_b = (np.array([len(b) for b in table]) for table in (self.bytes_a, self.bytes_b))

    def encode(self, parts: list[str]) -> list[tuple[np.ndarray, np.ndarray] | None]:
        """Ids of parts that each begin with a space, which the second tokenizer adds by
        itself. None where the tokens do not spell the part."""
        found = []
        for part, b in zip(parts, self._second.encode([p[1:] for p in parts], num_threads=1)):
            a = np.frombuffer(self._first.encode(part), "<u4").astype(np.int64)
            text = part.encode()
            same = (b"".join(map(self.bytes_a.__getitem__, a.tolist())) == text
                    and b"".join(map(self.bytes_b.__getitem__, b)) == text)
            found.append((a, np.array(b, np.int64)) if same else None)
        return found


@dataclass
class Alignment:
    """Groups and links of the tokens of one text."""

    group_a: np.ndarray  # group of each token
    group_b: np.ndarray
    link_a: np.ndarray  # tokens of each overlapping pair
    link_b: np.ndarray
    group_links: np.ndarray  # token pairs within each group


def group_pairs(group_a: np.ndarray, group_b: np.ndarray, entries: int = 1 << 20) -> np.ndarray:
    """Token pairs within each group, from the product ``Gₐ · Gᵦᵀ`` of the token-group matrices.

    A long run in which the tokenizers never meet has as many pairs as the product of its token
    numbers. So the product is built for some rows at a time, with about ``entries`` entries.
    """
    width = int(group_a[-1]) + 1 if len(group_a) else 0
    by_group = Incidence(np.arange(len(group_b) + 1), group_b, width).transposed()
    until = np.diff(by_group.starts)[group_a].cumsum()
    found, start = np.zeros(width, np.int64), 0
    while start < len(group_a):
        before = until[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(until, before + entries, side="right")))
        rows, _, _ = product(Incidence(np.arange(end - start + 1), group_a[start:end], width), by_group)
        found += np.bincount(group_a[start:end][rows], minlength=width)
        start = end
    return found


def align(sizes_a: np.ndarray, sizes_b: np.ndarray) -> Alignment:
    """Align two tokenizations of the same bytes, given the bytes of each token."""
    ends_a, ends_b = sizes_a.cumsum(), sizes_b.cumsum()
    link_a, link_b, _ = product(token_bytes(ends_a), token_bytes(ends_b).transposed())
    cuts = np.intersect1d(ends_a, ends_b, assume_unique=True)
    group_a, group_b = np.searchsorted(cuts, ends_a), np.searchsorted(cuts, ends_b)
    return Alignment(group_a, group_b, link_a, link_b, group_pairs(group_a, group_b))


def written_groups(a: np.ndarray, b: np.ndarray, found: Alignment, names: list[bytes]) -> list[bytes]:
    """Pieces of ``a1,a2|b1;a3|b2,b3;``, one for each token in this order.

    ``names`` holds every id with a comma, then with a bar, then with a semicolon.
    """
    size = len(names) // 3
    name_a = a + size * np.append(np.diff(found.group_a) > 0, True)
    name_b = b + 2 * size * np.append(np.diff(found.group_b) > 0, True)
    order = np.argsort(np.concatenate([2 * found.group_a, 2 * found.group_b + 1]), kind="stable")
    return [names[i] for i in np.concatenate([name_a, name_b])[order].tolist()]


def _laid_out(words: list[str], size: int = 4096) -> list[list[int]]:
    """Places of the words in lists that can be joined and encoded as one text.

    Words that begin or end with further white space stand alone, and words beyond Latin-1
    come together, as they take longer.
    """
    together, alone = {True: [[]], False: [[]]}, []
    held = {True: 0, False: 0}
    for i, word in enumerate(words):
        if word[1:2].isspace() or word[-1].isspace():
            alone.append([i])
            continue
        kind = word.isascii() or max(word) < "\u0100"
        together[kind][-1].append(i)
        held[kind] += len(word)
        if held[kind] > size:
            together[kind].append([])
            held[kind] = 0
    return [own for own in (*together[True], *together[False], *alone) if own]


@dataclass
class AlignedWords:
    """What every distinct word adds to the texts that hold it."""

    exact: np.ndarray  # whether the tokens spell the word
    counts: np.ndarray  # words x (tokens A, tokens B, groups, links, pairs within groups)
    groups: list[bytes]
    links: np.ndarray  # id pairs of all words, in the order of ``link_words``
    link_words: np.ndarray


def align_words(words: list[str], pair: TokenizerPair, names: list[bytes]) -> AlignedWords:
    """Encode and align distinct words, many of them laid end to end at a time."""
    lists = _laid_out(words)
    encoded = pair.encode(["".join(words[i] for i in own) for own in lists])
    # A text that is not spelled holds a word that is not; find it by itself.
    single = [[i] for own, found in zip(lists, encoded) if not found for i in own]
    lists = [own for own, found in zip(lists, encoded) if found]
    encoded = [found for found in encoded if found]
    for own, found in zip(single, pair.encode([words[i] for i, in single])):
        if found:
            lists.append(own)
            encoded.append(found)

    exact, counts = np.zeros(len(words), bool), np.zeros((len(words), 5), np.int64)
    groups, none = [b""] * len(words), np.zeros(0, np.int64)
    if not lists:
        return AlignedWords(exact, counts, groups, none, none)
    order = np.array([i for own in lists for i in own])
    exact[order] = True
    a, b = (np.concatenate(ids) for ids in zip(*encoded))
    ends_a, ends_b = pair.sizes_a[a].cumsum(), pair.sizes_b[b].cumsum()
    found = align(pair.sizes_a[a], pair.sizes_b[b])
    ends = np.cumsum([len(words[i].encode()) for i in order])
    until_a, until_b = np.searchsorted(ends_a, ends) + 1, np.searchsorted(ends_b, ends) + 1
    until_group = found.group_a[until_a - 1] + 1
    until_link = np.searchsorted(found.link_a, until_a)
    until_pair = found.group_links.cumsum()[until_group - 1]
    counts[order] = np.diff(np.stack([until_a, until_b, until_group, until_link, until_pair], 1), axis=0, prepend=0)
    text, start = written_groups(a, b, found, names), 0
    for i, end in zip(order.tolist(), (until_a + until_b).tolist()):
        groups[i] = b"".join(text[start:end])
        start = end
    return AlignedWords(exact, counts, groups, a[found.link_a] << 32 | b[found.link_b],
                        np.repeat(order, np.diff(until_link, prepend=0)))


_COUNTS = ["n_a", "n_b", "n_groups", "n_links", "n_group_links"]
_LISTS = "pairs array<long>, counts array<long>, links binary, link_words binary"


def align_tokenizers(
    docs: DataFrame, bpe_file: str, piece_file: str, id_col: str = "doc_id", text_col: str = "text",
    block_chars: int = 8 << 20,
) -> DataFrame:
    """Align the tokens of a byte-level BPE file (A) and a sentencepiece model (B) on every text.

    Both encode the text after one space, without special tokens. Returns one row per
    document: ``doc_id``; ``n_a`` and ``n_b`` tokens; ``n_groups`` between places where both
    end a token; ``n_links`` overlapping pairs and ``n_group_links`` pairs within a group;
    ``n_best`` links whose two ids are linked as often as any other with the same B id, ties
    included; ``count_sum``, over all links, of how often their ids are linked in the corpus;
    and ``groups_sha256`` of the ids as ``a1,a2|b1;a3|b2,b3``.

    NULL and empty texts, and texts that either tokenizer changes, have no tokens: zeros and
    an empty string. An empty table gives an empty result, and repeated ids one row each.

    Texts are stored as lists of words in blocks of about ``block_chars`` characters, each
    with the links of its distinct words. Only the distinct id pairs of a block are counted,
    joined and sent back to it.
    """
    with open(bpe_file, encoding="utf-8") as f, open(piece_file, "rb") as g:
        files = docs.sparkSession.sparkContext.broadcast((f.read(), g.read()))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = TokenizerPair(*files.value)
        names = [f"{i}{mark}".encode() for mark in ",|;" for i in range(max(len(pair.bytes_a), len(pair.bytes_b)))]
        block = TaskContext.get().partitionId() << 32
        known, ids, texts, held = {}, [], [], 0
        for batch in slices(batches, "text"):
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                codes = [np.array([known.setdefault(w, len(known)) for w in _WORDS.split(part)], "<u4")
                         for part in (pieces(" " + text) if text else ())]
                ids.append(doc_id)
                texts.append(np.concatenate(codes) if codes else np.zeros(0, "<u4"))
                held += len(text or "")
                if held >= block_chars:
                    yield _block(block, ids, texts, align_words(list(known), pair, names), schema)
                    block, known, ids, texts, held = block + 1, {}, [], [], 0
        if ids:
            yield _block(block, ids, texts, align_words(list(known), pair, names), schema)

    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kept = f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, {', '.join(f'{c} long' for c in _COUNTS)}, groups_sha256 string"
    stored = StructType.fromDDL(f"block long, {kept}, words binary, {_LISTS}")
    schema = to_arrow_schema(stored)
    blocks = stage(texts.mapInArrow(encode, stored), "alignment")

    lists = blocks.where("pairs IS NOT NULL").select(
        F.col("block").alias("home"), F.posexplode(F.arrays_zip("pairs", "counts")).alias("place", "p"),
    ).select("home", "place", "p.*")
    counted = lists.groupBy("pairs").agg(F.sum("counts").alias("total"))
    # A second id has no more partners than the first vocabulary has ids.
    same_b = Window.partitionBy(F.col("pairs").bitwiseAND(0xFFFFFFFF))
    counted = counted.withColumn("best", F.col("total") == F.max("total").over(same_b))
    totals = lists.select("home", "place", "pairs").join(counted, "pairs").select("home", "place", "total", "best")

    def weigh(own: pd.DataFrame, totals: pd.DataFrame) -> pd.DataFrame:
        lists = own[own["links"].notna()].iloc[0]
        links, link_words = (np.frombuffer(lists[c], "<u4") for c in ("links", "link_words"))
        words = [np.frombuffer(w, "<u4") for w in own["words"]]
        out = own[["doc_id", *_COUNTS, "groups_sha256"]].copy()
        for name, column in (("n_best", "best"), ("count_sum", "total")):
            weight = np.zeros(len(totals), np.int64)
            weight[totals["place"]] = totals[column]
            by_word = np.zeros(1 + max((int(w.max()) for w in words if len(w)), default=0), np.int64)
            np.add.at(by_word, link_words, weight[links])
            out[name] = [int(by_word[w].sum()) for w in words]
        return out

    return blocks.drop("pairs", "counts").groupBy("block").cogroup(totals.groupBy("home")).applyInPandas(
        weigh, f"{kept}, n_best long, count_sum long").select("doc_id", *_COUNTS, "n_best", "count_sum", "groups_sha256")


def _block(block: int, ids: list, texts: list[np.ndarray], found: AlignedWords, schema: pa.Schema) -> pa.RecordBatch:
    """One row per text with its words. The first row holds the id pairs of the block, how
    often they are linked in it, and for every link of a word the place of its pair."""
    texts = [words if len(words) and found.exact[words].all() else words[:0] for words in texts]
    times = np.bincount(np.concatenate(texts), minlength=len(found.groups))
    used = times[found.link_words] > 0
    link_words = found.link_words[used]
    pairs, places = np.unique(found.links[used], return_inverse=True)
    counts = np.zeros(len(pairs), np.int64)
    np.add.at(counts, places, times[link_words])
    sums = zip(*(found.counts[words].sum(0).tolist() for words in texts))
    digests = [
        hashlib.sha256(b"".join(map(found.groups.__getitem__, words.tolist()))[:-1]).hexdigest() if len(words) else ""
        for words in texts
    ]
    once = (pairs.tolist(), counts.tolist(), places.astype("<u4").tobytes(), link_words.astype("<u4").tobytes())
    columns = [[block] * len(ids), ids, *map(list, sums), digests, [w.tobytes() for w in texts],
               *([value] + [None] * (len(ids) - 1) for value in once)]
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

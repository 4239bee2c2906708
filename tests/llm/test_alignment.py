"""Alignment of two tokenizers against loops over the tokens of the libraries."""

import hashlib
import os
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from tessera.llm.alignment import align, align_tokenizers, group_pairs, product, token_bytes
from tessera.llm.encoding import byte_symbols
from tessera.llm.jobs import document_token_alignment
from tessera.sources.tables import read_table


@pytest.fixture(scope="module")
def files(tokenizers_dir):
    return [os.path.join(tokenizers_dir, f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


@cache
def _libraries(bpe_file, piece_file):
    first = Tokenizer.from_file(bpe_file)
    first.encode_special_tokens = True
    return first, sentencepiece.SentencePieceProcessor(model_file=piece_file), byte_symbols()


def _spelled(files, text):
    """Ids and bytes of the tokens of both libraries."""
    first, second, symbols = _libraries(*files)
    a = first.encode(" " + text, add_special_tokens=False)
    b = second.encode(text)
    pieces = [second.id_to_piece(i) for i in b]
    return (a.ids, [bytes(symbols[c] for c in t) for t in a.tokens], b,
            [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, pieces)])


def _expected(files, rows):
    links, shape = {}, {}
    for key, text in rows:
        links[key], shape[key] = [], (0, 0, 0, "")
        if not text:
            continue
        a, bytes_a, b, bytes_b = _spelled(files, text)
        if not b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode():
            continue
        owners = [[i for i, t in enumerate(tokens) for _ in t] for tokens in (bytes_a, bytes_b)]
        links[key] = [(a[i], b[j]) for i, j in sorted(set(zip(*owners)))]
        ends = [{int(end): i + 1 for i, end in enumerate(np.cumsum([len(t) for t in tokens]))} for tokens in (bytes_a, bytes_b)]
        groups, at = [], [0, 0]
        for end in sorted(set(ends[0]) & set(ends[1])):
            to = [e[end] for e in ends]
            groups.append("|".join(",".join(map(str, ids[s:t])) for ids, s, t in zip((a, b), at, to)))
            at = to
        shape[key] = (len(a), len(b), len(groups), hashlib.sha256(";".join(groups).encode()).hexdigest())
    counts = Counter(pair for own in links.values() for pair in own)
    highest = defaultdict(int)
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    return {
        key: (*shape[key][:3], len(own), sum(counts[p] == highest[p[1]] for p in own), sum(counts[p] for p in own), shape[key][3])
        for key, own in links.items()
    }


COLUMNS = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]


def test_alignment_equals_loops(docs, empty, files):
    expected = _expected(files, [(r.doc_id, r.text) for r in docs.collect()])
    # Small blocks, so that pairs have to be counted across them.
    found = align_tokenizers(docs, *files, block_chars=2000).collect()
    assert {r.doc_id: tuple(r[c] for c in COLUMNS) for r in found} == expected
    assert len(found) == 44
    assert align_tokenizers(empty, *files).count() == 0


def test_job_on_odd_tables(spark, odd, files):
    rows = [(i, r.text) for i, r in enumerate(read_table(spark, odd, "documents").collect())]
    expected = Counter(_expected(files, rows).values())
    found = document_token_alignment(spark, odd).collect()
    assert Counter(tuple(r[c] for c in COLUMNS) for r in found) == expected


def test_texts_longer_than_a_part(spark, files):
    long = "Some ordinary words, repeated é. " * 40_000
    rows = [(1, long), (2, long + "▁"), (None, "a" * 30_000), (1, "short"), (3, "x")]
    table = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, row string").coalesce(1)
    found = {(r.doc_id, r.n_a): r for r in align_tokenizers(table, *files).collect()}
    a, _, b, _ = _spelled(files, long)
    assert len(found) == 5
    assert found[1, len(a)].n_b == len(b) and found[1, len(a)].n_links >= len(a)
    # The mark that stands for a space in pieces comes back as a space.
    assert found[2, 0].groups_sha256 == "" and found[2, 0].n_links == 0


def test_incidence_product():
    rng = np.random.default_rng(0)
    for _ in range(20):
        a, b = (np.diff(np.unique([0, 40, *rng.integers(1, 40, 12)])) for _ in range(2))
        dense = [np.repeat(np.eye(len(sizes), dtype=int), sizes, axis=1) for sizes in (a, b)]
        rows, columns, values = product(token_bytes(a.cumsum()), token_bytes(b.cumsum()).transposed())
        whole = np.zeros((len(a), len(b)), int)
        whole[rows, columns] = values
        assert (whole == dense[0] @ dense[1].T).all()
        found = align(a, b)
        groups = [np.eye(len(found.group_links), dtype=int)[g] for g in (found.group_a, found.group_b)]
        assert found.group_links.sum() == (groups[0] @ groups[1].T).sum()


def test_pairs_within_groups_come_from_the_product_in_slices():
    group_a, group_b = np.repeat([0, 1, 2, 3], [1, 7, 2, 1]), np.repeat([0, 1, 2, 3], [2, 9, 1, 1])
    for entries in (1, 10, 30, 1000):
        assert group_pairs(group_a, group_b, entries).tolist() == [2, 63, 2, 1]
    assert len(group_pairs(group_a[:0], group_b[:0])) == 0

"""Token counts, packing and segmentation against the tokenizer libraries and brute force."""

import os
import random
import string
import time
import tracemalloc
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tessera.llm.encoding import TextEncoder, pieces
from tessera.llm.nbest import Lattice, decode_ids, encode_nbest
from tessera.llm.packing import pack_documents
from tessera.llm.token_counts import token_counts


@pytest.fixture(scope="module")
def bpe(tokenizers_dir):
    return os.path.join(tokenizers_dir, "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def ids(docs, bpe):
    tokenizer = Tokenizer.from_file(bpe)
    return {r.doc_id: tokenizer.encode(r.text or "", add_special_tokens=False).ids for r in docs.collect()}


def test_counts(docs, empty, bpe, ids):
    for r in token_counts(docs, bpe).collect():
        assert (r.n_tokens, r.over_limit) == (len(ids[r.doc_id]), len(ids[r.doc_id]) > 512)
    assert token_counts(empty, bpe).count() == 0


def test_long_texts_split_without_changing_tokens(bpe):
    text = "one  two\n three é " * 300
    with open(bpe, encoding="utf-8") as f:
        encoder = TextEncoder(f.read())
    parts = list(pieces(text, 100))
    assert len(parts) > 20 and "".join(parts) == text
    assert b"".join(map(encoder.encode, parts)) == encoder.encode(text)


def test_packing_places_every_token_once(docs, empty, bpe, ids):
    rows = pack_documents(docs, bpe, length=128).collect()
    found, used = defaultdict(bytes), defaultdict(int)
    for r in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        assert r.start * 4 == len(found[r.doc_id]) and len(r.ids) == 4 * r.length
        found[r.doc_id] += r.ids
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == used[r.sequence_id]
        used[r.sequence_id] += r.length
    assert found == {i: np.array([*x, 0], "<u4").tobytes() for i, x in ids.items()}
    assert [used[s] for s in range(len(used) - 1)] == [128] * (len(used) - 1)
    assert pack_documents(empty, bpe).count() == 0


def _all_segmentations(lattice, text):
    found = []

    def extend(at, score, ids):
        if at == len(text):
            found.append((score, ids))
        for end in range(at + 1, len(text) + 1):
            for start, own, own_score in lattice.edges(text, end):
                if start == at:
                    extend(end, score + own_score, ids + own)

    extend(0, 0.0, ())
    return sorted(found, reverse=True)


def test_segmentations_are_the_best_ones(tokenizers_dir):
    with open(os.path.join(tokenizers_dir, "piece_bpe_32k.model"), "rb") as f:
        lattice = Lattice(f.read(), 5)
    for text in ("", "in the", "  then", "é漢▁x", "that is", "a\nb", "in, a.b"):
        found, every = lattice.encode(text), _all_segmentations(lattice, " " + text)
        assert np.allclose([s for s, _ in found], [s for s, _ in every[:5]])
        assert len({tuple(i) for _, i in found}) == len(found) == min(5, len(every))
        assert lattice.decode([i for _, i in found]) == [text] * len(found)


def test_memory_for_a_long_word_grows_with_its_length(tokenizers_dir):
    with open(os.path.join(tokenizers_dir, "piece_bpe_32k.model"), "rb") as f:
        lattice = Lattice(f.read(), 4)
    word = "".join(random.Random(9).choices(string.ascii_letters + string.digits, k=5000))
    tracemalloc.start()
    found = lattice.search(word)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(found) == 4 and peak < 20_000_000
    assert found[0][1] == lattice.forward(word)[2]


def test_segmentation_round_trip(docs, empty, tokenizers_dir):
    model = os.path.join(tokenizers_dir, "piece_bpe_32k.model")
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    rows = decode_ids(encode_nbest(docs, model, n=2), model).collect()
    assert {r.doc_id for r in rows} == set(texts) and all(r.text == texts[r.doc_id] for r in rows)
    at_once = encode_nbest(docs, model, n=2, decode=True).collect()
    assert sorted((r.doc_id, r["rank"], r.text) for r in at_once) == sorted((r.doc_id, r["rank"], r.text) for r in rows)
    assert encode_nbest(empty, model).count() == 0


def test_words_solved_together_and_alone_agree(tokenizers_dir):
    with open(os.path.join(tokenizers_dir, "piece_bpe_32k.model"), "rb") as f:
        lattice = Lattice(f.read(), 3)
    rng = random.Random(11)
    words = sorted({" " + "".join(rng.choices("abcdeinrst'-.éß漢\t", k=rng.randint(1, 12))) for _ in range(3000)})
    solved, scores, losses, counts, ids = lattice.forward_all(words)
    parts = np.split(ids, counts.cumsum()[:-1])
    together = {words[i]: (*row, part.tolist()) for i, *row, part in zip(solved, scores, losses, parts)}
    assert len(together) > 1000
    for word in words:
        best, loss, ids = lattice.forward(word)
        if word in together:
            assert together[word] == (best[-1], loss, list(ids))
        else:
            assert set(ids) & set(lattice.bytes)


def test_long_run_of_one_character_takes_seconds(tokenizers_dir):
    with open(os.path.join(tokenizers_dir, "piece_bpe_32k.model"), "rb") as f:
        lattice = Lattice(f.read(), 4)
    start = time.process_time()
    found = lattice.encode("a" * 100_000)
    assert time.process_time() - start < 20
    assert len({ids.tobytes() for _, ids in found}) == 4
    assert lattice.decode([found[3][1]]) == ["a" * 100_000]

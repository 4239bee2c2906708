"""Duplicate removal against brute force over small made-up texts."""

import hashlib
import random
import string
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from tessera.llm import suffix_dedup
from tessera.llm.exact_dedup import exact_duplicates
from tessera.llm.line_dedup import drop_shared_lines
from tessera.llm.simhash import beyond, bucket_links, fingerprint, near_duplicates
from tessera.llm.suffix_dedup import anchors, deal, marks_of, pack, remove_repeats, shared_leads, split_sorted, squeeze, suffixes, unsqueeze

FOLD = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
SPACE = " \t\n\x0b\x0c\r"


def _exact(rows):
    groups = defaultdict(list)
    for r in rows:
        groups[(r.text or "").translate(FOLD)].append(r.doc_id)
    return {(i, max(g), len(g), i == max(g), hashlib.sha256(t.encode()).hexdigest())
            for t, g in groups.items() for i in g}


def test_exact_duplicates(docs, empty):
    assert {tuple(r) for r in exact_duplicates(docs).collect()} == _exact(docs.collect())
    assert exact_duplicates(empty).count() == 0


def test_exact_duplicates_survive_identifier_clashes(docs):
    found = exact_duplicates(docs, identify=lambda c: F.char_length(c) % 2)
    assert {tuple(r) for r in found.collect()} == _exact(docs.collect())


def test_shared_lines(docs, empty):
    rows = docs.collect()
    key = lambda line: line.strip(SPACE).translate(FOLD)
    count = Counter(k for r in rows for k in {key(x) for x in (r.text or "").split("\n")})
    want = {}
    for r in rows:
        lines = (r.text or "").split("\n")
        kept = [x for x in lines if not key(x) or count[key(x)] < 10]
        want[r.doc_id] = ("\n".join(kept), r.key, len(lines), len(lines) - len(kept))
    found = drop_shared_lines(docs)
    assert found.columns == ["doc_id", "text", "key", "n_lines", "n_dropped"]
    assert {r.doc_id: tuple(r)[1:] for r in found.collect()} == want
    assert sum(w[3] for w in want.values()) > 0
    assert drop_shared_lines(empty).count() == 0


def test_shared_lines_keep_repeated_rows_and_rows_without_id(spark):
    rows = [(1, "same\nown"), (1, "same\nown"), (None, "same")] + [(i, "same") for i in range(8)]
    found = drop_shared_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(r.text for r in found) == [""] * 9 + ["own", "own"]


def test_bit_planes_count_like_popcount():
    rng = np.random.default_rng(0)
    differing = rng.integers(0, 1 << 63, (64, 4), dtype=np.uint64) & rng.integers(0, 1 << 63, (64, 4), dtype=np.uint64)
    differing[6:] &= rng.integers(0, 1 << 63, (58, 4), dtype=np.uint64) & np.uint64(0x1111)
    bits = np.unpackbits(differing.view(np.uint8), axis=1, bitorder="little").sum(0)
    for radius in (1, 3, 4, 7):
        far = beyond(differing, radius)
        found = np.ones(256, bool) if far is None else np.unpackbits(far.view(np.uint8), bitorder="little").astype(bool)
        assert (found == (bits > radius)).all()


def test_bucket_links_connect_what_is_close():
    rng = np.random.default_rng(1)
    centres = rng.integers(0, 1 << 63, 6, dtype=np.uint64)
    values = np.unique([int(centres[i % 6]) ^ 1 << int(b) for i, b in enumerate(rng.integers(0, 64, 300))]).astype(np.uint64)
    a, b = bucket_links(np.zeros(len(values), int), values, 4)
    assert len(a) == len(values) - 6
    assert all((int(x) ^ int(y)).bit_count() <= 4 for x, y in zip(a, b))


def test_near_duplicates(spark, docs, empty):
    random.seed(5)
    base = [" ".join(random.choice("abcdefgh") * 3 + str(random.randint(0, 99)) for _ in range(300)) for _ in range(8)]
    near = [(100 + i, t.replace("1", "2", i % 3), "k", 0) for i, t in enumerate(base * 3)]
    rows = docs.union(spark.createDataFrame(near, docs.schema))
    prints = {r.doc_id: fingerprint(r.text or "", 4) for r in rows.collect()}
    label = {i: i for i in prints}
    changed = True
    while changed:
        new = {i: min(label[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 4) for i in prints}
        changed, label = new != label, new
    assert {r.doc_id: r.component_id for r in near_duplicates(rows).collect()} == label
    assert near_duplicates(empty).count() == 0


def _without_repeats(rows):
    """Id, kept bytes, number of removed bytes and of their runs, by brute force."""
    seen, want = set(), []
    for i, text in rows:
        text = (text or "").encode()
        gone, own = bytearray(len(text)), [text[p : p + 50] for p in range(len(text) - 49)]
        for p, string50 in enumerate(own):
            if string50 in seen:
                gone[p : p + 50] = b"\1" * 50
        seen.update(own)
        kept = bytes(c for c, g in zip(text, gone) if not g)
        want.append((i, kept, sum(gone), len(bytes(gone).replace(b"\0", b" ").split())))
    return want


def test_repeated_passages_in_rows_without_id(spark):
    rng = random.Random(8)
    shared, one, two = ("".join(rng.choices(string.ascii_lowercase, k=80)) for _ in range(3))
    rows = [(1, shared), (None, shared + one), (None, two + shared), (None, two)]
    found = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(bytes(r.kept).decode() for r in found) == sorted([shared, one, two, two])


def test_frequent_leads_are_dealt_over_many_buckets(spark):
    rng = random.Random(6)
    words = ["".join(rng.choices(string.ascii_lowercase, k=6)) for _ in range(40)]
    rows = []
    for i in range(300):  # one phrase, and a run of dashes, among words that differ
        own = [" ".join(rng.choices(words, k=5)) for _ in range(3)]
        rows.append((i, f"{own[0]} in the middle of the {own[1]} {'-' * rng.randint(40, 90)} {own[2]}"))
    texts = [t.encode() for _, t in rows]
    marks = [marks_of(*anchors(t, 50)[3:]).view(np.int64) for t in texts]
    held = suffixes([i for i, _ in rows], [0] * len(rows), texts, marks, 50)
    counts = held["mark"].value_counts()
    frequent = counts[counts > 100].index.to_numpy()
    assert len(frequent) > 1
    for mark in frequent:
        own = held[held["mark"] == mark]
        dealt, _ = deal(own, 1, frequent, 200, 50)
        assert max(len(part) for _, part in dealt) < len(own) / 4
    found = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string").repartition(4), bucket_bytes=1000, bucket_suffixes=100)
    got = sorted((r.doc_id, bytes(r.kept), r.n_removed, r.n_spans) for r in found.collect())
    assert got == _without_repeats(rows)


def test_blocks_grow_no_faster_than_the_table(spark, monkeypatch):
    rng = random.Random(9)
    base = ["".join(rng.choices(string.ascii_lowercase, k=300)) for _ in range(30)]
    rows = [(i, rng.choice(base)[(a := rng.randint(0, 200)) :][:90] + rng.choice(base)[a:]) for i in range(300)]
    table = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    sent = spark.sparkContext.accumulator(0)

    def counted(rows):
        sent.add(1)
        return pack(rows)

    monkeypatch.setattr(suffix_dedup, "pack", counted)
    blocks = []
    for alone in (10_000, 4):  # each bucket for itself, then several together
        monkeypatch.setattr(suffix_dedup, "ALONE", alone)
        before = sent.value
        found = remove_repeats(table, bucket_suffixes=40, held_suffixes=5_000).collect()
        assert sorted((r.doc_id, bytes(r.kept), r.n_removed, r.n_spans) for r in found) == _without_repeats(rows)
        blocks.append(sent.value - before)
    assert 0 < blocks[1] < blocks[0] / 3


def test_repeated_passages(spark, empty):
    random.seed(4)
    base = ["".join(random.choice("ab c") for _ in range(200)) for _ in range(3)]
    rows = []
    for i in range(80):
        text = "".join(random.choice(base)[(a := random.randint(0, 150)) :][: random.randint(0, 120)] for _ in range(3))
        rows.append((i, random.choice([text, text + "é" * 40, "a" * random.randint(0, 130), None])))
    got = {r.doc_id: r for r in remove_repeats(
        spark.createDataFrame(rows, "doc_id long, text string"), bucket_bytes=2000, bucket_suffixes=50, held_suffixes=100).collect()}
    assert [(i, bytes(got[i].kept), got[i].n_removed, got[i].n_spans) for i, _ in rows] == _without_repeats(rows)
    assert remove_repeats(empty).count() == 0


def test_leads_are_found_across_bucket_boundaries():
    rng = np.random.default_rng(2)
    rows = rng.integers(0, 6, (3, 400), dtype=np.uint64)
    rows[2] = rng.integers(0, 40, 400)
    rows = np.hstack([rows, [[9] * 50, [9] * 50, range(50)]]).astype(np.uint64)  # one lead in 50 documents
    splitters = sorted(tuple(rows[:, i].tolist()) for i in range(0, 450, 30))
    parts = dict(split_sorted(rows, splitters))
    assert sum(p.shape[1] for p in parts.values()) == 450 and len(parts) > 10
    found = [shared_leads(unsqueeze(squeeze(p), p.shape[1])) for p in parts.values()]
    got = {(o, m) for f in found for o, m in f[["owner", "mark"]].itertuples(index=False)}
    owners = defaultdict(set)
    for high, low, owner in rows.T.tolist():
        owners[high, low].add(owner)
    for (high, low), own in owners.items():
        mark = int(marks_of(np.array([high], np.uint64), np.array([low], np.uint64)).view(np.int64)[0])
        assert len(own) < 2 or all((o, mark) in got for o in own)

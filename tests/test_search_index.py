"""The stored word index against weights and searches computed from all reviews."""

import math
import random
import re
from collections import Counter, defaultdict

import pytest
from tessera.plans.reviews import review_search, review_search_index, search_reviews
from tessera.sources.tables import read_table


def _tokens(text):
    text = "".join(c.lower() if c.isascii() else c for c in text).strip(" ")
    return [t for t in re.split("[^a-z0-9]+", text) if len(t) > 1 or t.isdigit()]


def _blocks(rows):
    docs = {i: Counter(_tokens(t)) for i, t in rows if t is not None}
    df = Counter(t for counts in docs.values() for t in counts)
    lists = defaultdict(list)
    for i, counts in sorted(docs.items()):
        weights = {t: n * math.log((len(docs) + 1) / (df[t] + 1)) for t, n in counts.items()}
        norm = math.sqrt(sum(w * w for w in weights.values()))
        for t, w in weights.items():
            lists[t].append((i, w / norm if norm else 0.0))
    return {(t, b // 128 + 1): (len(own[b : b + 128]), own[b][0], own[b : b + 128][-1][0], max(w for _, w in own[b : b + 128]))
            for t, own in lists.items() for b in range(0, len(own), 128)}


def _check(spark, folder, path):
    found = review_search_index(spark, folder, path).collect()
    expected = _blocks([tuple(r) for r in read_table(spark, folder, "hotel_reviews", ["review_id", "review"]).collect()])
    assert len(found) == len(expected)
    for r in found:
        assert tuple(r[2:]) == pytest.approx(expected[r.token, r.block], rel=1e-9, abs=1e-12)


def test_index_of_a_table(spark, sf0001, tmp_path):
    _check(spark, sf0001, str(tmp_path / "index"))
    by_index = search_reviews(spark, str(tmp_path / "index"))
    assert sorted(by_index.collect()) == sorted(review_search(spark, sf0001).collect())

"""Stored partial results, top phrases and ridge strengths against plain computations."""

import itertools
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tessera.plans import artists, reviews
from tessera.sources.tables import read_table


def _cube(lines):
    prices = defaultdict(list)
    for at, value in lines:
        fields = value.strip("\t").split(",")
        if len(fields) >= 12 and re.fullmatch("[0-9]+", fields[-7]) and int(fields[-7]) < 2**63:
            cell = (at.date().replace(day=1), fields[-12], fields[-8])
            for kept in itertools.product((True, False), repeat=3):
                prices[tuple(c if k else None for c, k in zip(cell, kept))].append(int(fields[-7]))
    return {c: (len(p), np.mean(p), np.var(p)) for c, p in prices.items()}


def _rows(df):
    rows = df.collect()
    found = {tuple(r[:3]): tuple(r[3:]) for r in rows}
    assert len(found) == len(rows)
    return found


def test_tag_coverage(spark, sf001, tmp_path):
    rows = read_table(spark, sf001, "artists", ["country_lastfm", "tags_lastfm", "listeners_lastfm"]).collect()
    tags, listeners = defaultdict(set), Counter()
    for country, own, n in rows:
        tags[country or ""] |= {t for p in (own or "").split(";") if (t := p.strip(" "))}
        listeners[country or ""] += n or 0
    order = sorted(tags, key=lambda c: (-listeners[c], c.encode()))
    found = artists.tag_coverage_by_country(spark, sf001, str(tmp_path / "s")).orderBy("rank").collect()
    assert [r.country_lastfm for r in found] == order and [r["rank"] for r in found] == list(range(1, len(order) + 1))
    covered = set()
    for r in found:
        covered |= tags[r.country_lastfm]
        assert r.own_tags == pytest.approx(len(tags[r.country_lastfm]), rel=0.05)
        assert r.covered_tags == pytest.approx(len(covered), rel=0.05)
    assert artists.tags_of_countries(spark, str(tmp_path / "s"), order[3:9]) == pytest.approx(
        len(set().union(*(tags[c] for c in order[3:9]))), rel=0.05)


def _tokens(text):
    text = "".join(c.lower() if c.isascii() else c for c in text).strip(" ")
    return [t for t in re.split("[^a-z0-9]+", text) if len(t) > 1 or t.isdigit()]


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_top_phrases(spark, request, which):
    folder = request.getfixturevalue(which)
    df = Counter()
    for (text,) in read_table(spark, folder, "hotel_reviews", ["review"]).where("review IS NOT NULL").collect():
        t = _tokens(text)
        df.update({" ".join(t[i : i + 3]) for i in range(len(t) - 2)})
    expected = sorted(df.items(), key=lambda x: (-x[1], x[0]))[:100]
    found = reviews.review_top_phrases(spark, folder).orderBy("rank").collect()
    assert [(r["rank"], r.phrase, r.df) for r in found] == [(i + 1, p, n) for i, (p, n) in enumerate(expected)]


def test_ridge_strengths(spark, sf0001):
    rows = read_table(spark, sf0001, "hotel_reviews", ["review_id", "review", "rating"]).where("review IS NOT NULL").collect()
    docs = [Counter(_tokens(r.review)) for r in rows]
    df = Counter(t for d in docs for t in d)
    vocabulary = sorted(df, key=lambda t: (-df[t], t))[:100]
    rated = [i for i, r in enumerate(rows) if r.rating and re.fullmatch("[0-9]+", r.rating) and 1 <= int(r.rating) <= 5]
    x = np.array([[docs[i][t] * np.log((len(docs) + 1) / (df[t] + 1)) for t in vocabulary] for i in rated])
    y, fold = np.array([float(rows[i].rating) for i in rated]), np.array([rows[i].review_id % 5 for i in rated])
    errors = {}
    for strength in reviews.STRENGTHS:
        own = []
        for f in np.unique(fold):
            a, b = x[fold != f], y[fold != f]
            # The penalty as further rows of a least-squares problem.
            design = np.vstack([np.column_stack([a, np.ones(len(a))]), np.sqrt(strength * len(a)) * np.eye(101)[:100]])
            theta = np.linalg.lstsq(design, np.append(b, np.zeros(100)), rcond=None)[0]
            own.append(np.mean((x[fold == f] @ theta[:100] + theta[100] - y[fold == f]) ** 2))
        errors[strength] = np.mean(own)
    found = reviews.rating_ridge_cv(spark, sf0001).collect()
    assert {r.strength: r.cv_mse for r in found} == pytest.approx(errors, rel=1e-6)
    assert [r.strength for r in found if r.chosen] == [min(errors, key=errors.get)]

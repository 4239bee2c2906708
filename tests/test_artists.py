"""Tag rankings and artist rollups, checked against reference SQL and hand-made rows."""

import pytest
from pyspark.sql import functions as F

from tessera.operators import tags as tg
from tessera.plans import artists as A

from .oracle import assert_same_rows

KEYS = {
    "artist_catalogue_merge": ["mbid"],
    "tag_leaders": ["tag", "mbid"],
    "top_tags": ["tag"],
    "top_tags_untrimmed": ["tag_raw"],
    "most_scrobbled_artist": ["mbid"],
    "top_tag_for_country": ["tag"],
    "top_countries_by_listeners": ["country_lastfm"],
    "artist_tag_pairs": ["mbid", "pos"],
    "top_tag_artist_pairs": ["mbid", "tag"],
    "tag_max_scrobbles": ["tag"],
    "leaders_per_tag": ["tag", "mbid"],
    "artists_by_scrobbles": ["pos"],
    "top_tag_per_country": ["country_lastfm"],
    "tag_cooccurrence": ["tag_a", "tag_b"],
    "listener_moments_by_country": ["country_lastfm"],
    "save_top_tags_table": ["tag"],
    "load_artists": ["mbid"],
}


ITEMS = [
    ("a", "A", "United Kingdom", "rock; pop", 10, 500),
    ("b", "B", "United Kingdom", "pop; rock", 20, 500),
    ("c", "C", "United States", "rock; jazz; ", 30, 300),
    ("d", "D", "", "", 40, 100),
    ("e", "E", "United Kingdom; United States", "rock", 5, None),
]


@pytest.fixture
def items(spark):
    return spark.createDataFrame(
        ITEMS,
        "mbid string, artist_lastfm string, country_lastfm string, tags_lastfm string, "
        "listeners_lastfm int, scrobbles_lastfm int",
    )


def test_top_tags_small(items):
    rows = tg.top_tags(items).collect()
    assert [(r.tag, r.count_tag) for r in rows] == [("rock", 4), ("pop", 2), ("jazz", 1)]


def test_top_tags_untrimmed_small(items):
    rows = tg.top_tags_untrimmed(items).collect()
    assert [(r.tag_raw, r.count_tag) for r in rows] == [
        ("rock", 3), (" ", 1), (" jazz", 1), (" pop", 1), (" rock", 1), ("pop", 1),
    ]
    assert rows[1].tag == ""


def test_top_tag_for_country_tie_breaks_by_tag(items):
    uk = items.where(F.col("country_lastfm") == "United Kingdom")
    assert [(r.tag, r.count_tag) for r in tg.top_tags(uk, k=1).collect()] == [("pop", 2)]


def test_tag_leaders_keep_ties(items):
    rows = tg.tag_leaders(items, k=2).collect()
    got = sorted((r.tag, r.mbid, r.scrobbles_lastfm) for r in rows)
    assert got == [("pop", "a", 500), ("pop", "b", 500), ("rock", "a", 500), ("rock", "b", 500)]


def test_null_scores_never_lead(spark):
    df = spark.createDataFrame(
        [("x", "X", "solo", None), ("y", "Y", "solo; duo", None), ("z", "Z", "duo", 3)],
        "mbid string, artist_lastfm string, tags_lastfm string, scrobbles_lastfm int",
    )
    got = sorted((r.tag, r.mbid) for r in tg.leaders_per_tag(df).collect())
    assert got == [("duo", "z")]


def test_repeated_tag_in_one_list_counts_twice_but_leads_once(spark):
    df = spark.createDataFrame(
        [("x", "X", "a; a; b", 5), ("y", "Y", "b", 1)],
        "mbid string, artist_lastfm string, tags_lastfm string, scrobbles_lastfm int",
    )
    counts = {r.tag: r.count_tag for r in tg.top_tags(df).collect()}
    assert counts == {"a": 2, "b": 2}
    got = sorted((r.tag, r.mbid) for r in tg.tag_leaders(df).collect())
    assert got == [("a", "x"), ("b", "x")]


def test_approx_top_tags_within_bound(spark, sf001):
    exact = {r.tag: r.count_tag for r in A.top_tags(spark, sf001, k=1000).collect()}
    total = sum(exact.values())
    counts = sorted(exact.values(), reverse=True)
    c10 = counts[9]
    approx = {r.tag: r.approx_count for r in A.approx_top_tags(spark, sf001).collect()}
    assert len(approx) <= 10
    for tag, c in approx.items():
        assert abs(c - exact[tag]) <= 0.001 * total
    for tag, c in exact.items():
        if c > c10 + 0.002 * total:
            assert tag in approx


def test_approx_distinct_tags_within_five_percent(spark, sf001):
    exact = A.tag_max_scrobbles(spark, sf001).count()
    got = A.approx_distinct_tags(spark, sf001).first().distinct_tags
    assert abs(got - exact) <= 0.05 * exact


def test_save_top_tags_table_replaces(spark, sf001):
    A.save_top_tags_table(spark, sf001, table="top_tags_twice")
    again = A.save_top_tags_table(spark, sf001, table="top_tags_twice")
    assert again.count() == 10


def test_load_artists_twice_same_rows(spark, sf001):
    A.load_artists(spark, sf001, table="artists_twice")
    df = A.load_artists(spark, sf001, table="artists_twice")
    assert df.count() == spark.read.parquet(f"{sf001}/artists.parquet").count()

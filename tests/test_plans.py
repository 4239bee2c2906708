"""Plan shape: no Python evaluation, no Cartesian products, pruned scans."""

import pytest

from tessera.plans import artists, vectors


def _plan(df, capsys):
    df.explain(mode="formatted")
    return capsys.readouterr().out


def test_scan_reads_only_needed_columns(spark, sf001, capsys):
    plan = _plan(artists.top_tags(spark, sf001), capsys)
    schemas = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert schemas and all("tags_lastfm" in s and "mbid" not in s for s in schemas)


def test_top_k_does_not_sort_everything(spark, sf001, capsys):
    plan = _plan(artists.top_tags(spark, sf001), capsys)
    assert "TakeOrderedAndProject" in plan


def test_country_filter_is_pushed_to_the_scan(spark, sf001, capsys):
    plan = _plan(artists.top_tag_for_country(spark, sf001), capsys)
    assert "PushedFilters: [IsNotNull(country_lastfm), EqualTo(country_lastfm,United Kingdom)]" in plan

"""Similar tag sets and misspelt names against comparing all pairs."""

import itertools
import random
from collections import Counter
from fractions import Fraction

from pyspark.sql import functions as F

from tessera.operators.set_pairs import meeting_points, similar_sets
from tessera.plans.artists import artist_name_groups, similar_artists
from tessera.sources.tables import read_table


def _write(spark, tmp_path, rows):
    spark.createDataFrame(rows, "mbid string, artist_lastfm string, tags_lastfm string").write.parquet(f"{tmp_path}/artists.parquet")
    return str(tmp_path)


def _similar(rows):
    sets = {m: {t for p in (tags or "").split(";") if (t := p.strip(" "))} for m, _, tags in rows}
    sets = {m: s for m, s in sets.items() if len(s) >= 5}
    return {(a, b): (len(sets[a] & sets[b]), len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
            for a, b in itertools.combinations(sorted(sets), 2) if 5 * len(sets[a] & sets[b]) >= 3 * len(sets[a] | sets[b])}


def _pairs(df):
    rows = df.collect()
    found = {(r.mbid_a, r.mbid_b): (r.n_shared, r.similarity) for r in rows}
    assert len(found) == len(rows)
    return found


def test_similar_tag_sets(spark, tmp_path):
    rng, rows = random.Random(2), []
    tags = [f"tag {i}" for i in range(25)] + ["Rock", "rock", "a:b", "1:a"]
    kinds = [rng.sample(tags, rng.randint(4, 12)) for _ in range(25)]
    for i in range(400):
        own = [t for t in rng.choice(kinds) if rng.random() > 0.15] + rng.sample(tags, rng.randint(0, 2))
        rng.shuffle(own)
        rows.append((f"m{i:03}", "x", " ; ".join(own)))
    rows += [("n1", "x", None), ("n2", "x", ""), ("n3", "x", "a;b;c;d;a; a ;;"), ("n4", "x", rows[0][2] + ";"), ("n5", "x", rows[0][2])]
    expected = _similar(rows)
    assert len(expected) > 500
    assert _pairs(similar_artists(spark, _write(spark, tmp_path, rows))) == expected


def test_sets_of_frequent_members_seldom_meet(spark):
    """Where every member is frequent, only few pairs of sets may be compared."""
    rng, tags = random.Random(5), range(200)
    sets = sorted({tuple(sorted(rng.sample(tags, rng.randint(5, 12)))) for _ in range(3000)})
    df = spark.createDataFrame([(i, list(s)) for i, s in enumerate(sets)], "set long, codes array<long>")
    points = df.select("set", F.size("codes").alias("size"), F.inline(meeting_points(F.col("codes"), Fraction(3, 5), 5, 16)))
    held = Counter((r["size"], r.other, r.first, r.second) for r in points.collect())
    met = sum(n * held[other, size, *members] for (size, other, *members), n in held.items()) / 2
    assert met < 0.01 * len(sets) ** 2 / 2


def test_large_sets_are_compared_with_small_ones(spark):
    rng, rows = random.Random(6), []
    for i in range(300):
        first = 20 * rng.randrange(4)
        rows.append((i, [f"t{t}" for t in range(first, first + 30) if rng.random() < rng.choice([0.5, 0.9, 1.0])]))
    found = similar_sets(spark.createDataFrame(rows, "id long, tags array<string>"), "id", "tags", Fraction(3, 5)).collect()
    sets = [set(t) for _, t in rows]
    expected = {(a, b): len(sets[a] & sets[b]) for a, b in itertools.combinations(range(300), 2)
                if 5 * len(sets[a] & sets[b]) >= 3 * len(sets[a] | sets[b])}
    assert len(found) == len(expected) > 1000 and {(r.id_a, r.id_b): r.n_shared for r in found} == expected


def test_similar_artists_of_a_table(spark, sf0001):
    rows = [tuple(r) for r in read_table(spark, sf0001, "artists", ["mbid", "artist_lastfm", "tags_lastfm"]).collect()]
    assert _pairs(similar_artists(spark, sf0001)) == _similar(rows)


def _one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return len(b) - len(a) <= 1 and (a[i:] == b[i + 1 :] or a[i + 1 :] == b[i + 1 :])


def _groups(names):
    counts = Counter(n for n in names if n)
    fold = {n: "".join(c.lower() if c.isascii() else c for c in n) for n in counts}
    group = {n: n for n in counts}
    for a, b in itertools.combinations(counts, 2):
        x, y = fold[a], fold[b]
        if x == y or (min(len(x), len(y)) >= 8 and abs(len(x) - len(y)) <= 1 and _one_edit(x, y)):
            old, new = group[a], group[b]
            group = {n: new if g == old else g for n, g in group.items()} if old != new else group
    found = {}
    for n in counts:
        own = [m for m in counts if group[m] == group[n]]
        found[n] = (counts[n], min(own, key=lambda m: (-counts[m], m)), len(own))
    return found


def test_misspelt_names(spark, tmp_path):
    rng = random.Random(3)
    names = ["The Wanderers", "THE WANDERERS", "the wandererss", "The Wandrers", "The Wanderess", "Abc", "ABC", "Abd", "漢字漢字漢字漢字", "漢字漢字漢字漢",
             "漢字漢字漢字漢X", "aaaaaaaa", "aaaaaaaaa", "aaaaaaaaaaaa", "", None, "Été Sonore", "été sonore", " The Wanderers"]
    chain = "long chain of names"
    for i in range(12):  # every name is one edit from the next only
        chain = chain[:i] + "#" + chain[i + 1 :]
        names.append(chain)
    base = ["silver morning", "silver mornings", "river of glass"]
    for _ in range(80):
        word = rng.choice(base)
        i = rng.randrange(len(word))
        names.append(word[:i] + rng.choice(["", "q", word[i] * 2]) + word[i + 1 :])
    names += rng.choices(names, k=60)
    folder = _write(spark, tmp_path, [(str(i), n, "") for i, n in enumerate(names)])
    found = artist_name_groups(spark, folder).collect()
    assert {r.artist_lastfm: (r.n_entries, r.group_name, r.group_size) for r in found} == _groups(names)
    assert len(found) == len({n for n in names if n})

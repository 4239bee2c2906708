"""Removal of passages that an earlier document already holds, by sorted suffixes.

Of every ``length``-byte string, the suffix that counts starts at its anchor: the 16 bytes
in it with the smallest hash. Equal strings have equal anchors, so only about one suffix
in twenty needs sorting.

First the suffixes are range-partitioned by their leading bytes and their document, under
sampled splitters. Each bucket is sorted key word by key word and neighbours are compared;
a lead at the edge of a bucket may go on in the next one, so it stays open. Most leads occur
in one document only and are settled here. Around the others, the strings themselves are
then compared byte by byte. A lead with very many suffixes would be too much for one task:
its strings are dealt one by one, by a hash of all their bytes.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.common import slices, stage

WORD, LEAD = 8, 16
LAST = (1 << 63) - 1
RANGE = ["doc", "tag", "start", "end"]  # the tag is a hash of the text, as rows without an id share one ``doc``
SINGLE = -1  # in place of an anchor: the row has one string, not a suffix
ALONE, SHARES = 128, 8  # above so many buckets, up to so many travel together and are compared in turn


def words_at(text: bytes) -> np.ndarray:
    """The 8 bytes from every position on, as one number."""
    octets = np.frombuffer(text, np.uint8)
    words = np.zeros(max(0, len(text) - WORD + 1), np.uint64)
    for k in range(WORD):
        words <<= np.uint64(8)
        words |= octets[k : k + len(words)]
    return words


def mix(numbers: np.ndarray) -> np.ndarray:
    """Spread numbers over 64 bits."""
    mixed = (numbers ^ numbers >> np.uint64(29)) * np.uint64(0x9E3779B97F4A7C15)
    return mixed ^ mixed >> np.uint64(32)


def window_hashes(text: bytes, length: int) -> np.ndarray:
    """A hash of the ``length`` bytes from every position on. Each pass joins two windows,
    which overlap in the last one."""
    hashes, reach = words_at(text), WORD
    while reach < length:
        step = min(reach, length - reach)
        hashes = mix(hashes[:-step]) * np.uint64(3) + hashes[step:]
        reach += step
    return hashes


def marks_of(high: np.ndarray, low: np.ndarray) -> np.ndarray:
    """A hash of leads given as two words."""
    return mix(mix(high) * np.uint64(3) + low)


def anchors(text: bytes, length: int) -> tuple[np.ndarray, ...]:
    """Runs of string starts with one anchor: first start, end of starts, anchor, and the
    two words of its lead."""
    count = len(text) - length + 1
    if count < 1:
        return (np.empty(0, np.int64),) * 3 + (np.empty(0, np.uint64),) * 2
    words = words_at(text)
    mixed = marks_of(words[:-WORD], words[WORD:])
    # The leftmost smallest hash of a doubling range, then of the exact width.
    width, reach, at = length - LEAD + 1, 1, np.arange(len(mixed))
    while reach < width:
        step = min(reach, width - reach)
        left, right = at[:-step], at[step:]
        at = np.where(mixed[right] < mixed[left], right, left)
        reach += step
    first = np.flatnonzero(np.concatenate([[True], at[1:count] != at[: count - 1]]))
    at = at[first]
    return first, np.append(first[1:], count), at, words[at], words[at + WORD]


def sort_by_words(words: np.ndarray) -> np.ndarray:
    """The order of columns by their words from top to bottom.

    Each pass sorts by one word, and only the columns that still tie go on to the next,
    grouped by the place where their tie starts.
    """
    order = np.argsort(words[0], kind="stable")
    places, group = np.arange(len(order)), np.zeros(len(order), np.int64)
    for above, below in zip(words, words[1:]):
        rows = order[places]
        new = np.append(True, (above[rows[1:]] != above[rows[:-1]]) | (group[1:] != group[:-1]))
        starts = np.flatnonzero(new)
        sizes = np.diff(np.append(starts, len(rows)))
        tied = np.repeat(sizes > 1, sizes)
        places, group = places[tied], np.repeat(starts, sizes)[tied]
        if not len(places):
            break
        rows = order[places]
        order[places] = rows[np.lexsort((below[rows], group))]
    return order


def repeated(held: pd.DataFrame, length: int) -> pd.DataFrame:
    """Byte ranges of ``held`` whose strings also start in a document with a smaller id.

    ``held`` has all suffixes in a range of leads: ``doc``, ``tag``, ``start``, ``anchor`` (its offset in
    ``part``) and ``part``, the bytes of the strings anchored there.
    """
    codes = pa.array(held["part"], pa.large_binary()).dictionary_encode()
    code, parts = codes.indices.to_numpy(), codes.dictionary.to_pylist()
    docs, tags, starts = (held[c].to_numpy() for c in ("doc", "tag", "start"))
    lowest = np.full(len(parts), LAST, np.int64)
    np.minimum.at(lowest, code, docs)
    sizes = np.array([len(p) for p in parts])
    copied = lowest[code] < docs
    found = [(docs[copied], tags[copied], starts[copied], starts[copied] + sizes[code[copied]])]

    # What is left are first holders of a part. Sort their suffixes by words of 8 bytes.
    rows = np.flatnonzero(~copied)
    if len(rows) > 1:
        offsets = held["anchor"].to_numpy()[rows]
        own = [parts[c] for c in code[rows]]
        padded = -(-length // 8) * 8
        suffixes = np.frombuffer(b"".join(p[o : o + length].ljust(padded, b"\0") for p, o in zip(own, offsets)),
                                 np.uint8).reshape(len(own), padded)
        # Machine byte order, one row per word: sorting is several times faster that way.
        words = np.ascontiguousarray(suffixes.view(">u8").T, np.uint64)
        order = sort_by_words(words)
        differ = suffixes[order[1:]] != suffixes[order[:-1]]
        common = np.where(differ.any(1), differ.argmax(1), length)
        near = np.zeros(len(own), np.int64)
        near[order[1:]] = common
        near[order[:-1]] = np.maximum(near[order[:-1]], common)
        # A shared string has at most ``offset`` bytes before the anchor.
        open_rows = np.flatnonzero(near + offsets >= length)
        held_bytes = b"".join([own[i] for i in open_rows])
        counts = np.array([len(own[i]) - length + 1 for i in open_rows], np.int64)
        row = np.repeat(rows[open_rows], counts)
        within = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
        at = starts[row] + within
        # Where each string starts in ``held_bytes``: every part before adds its last bytes.
        place = np.arange(len(row)) + np.repeat(np.arange(len(counts)) * (length - 1), counts)
        # Strings with a hash of their own are alone; the others are compared byte by byte.
        twice = pd.Series(window_hashes(held_bytes, length)[place]).duplicated(keep=False).to_numpy()
        row, at, place = row[twice], at[twice], place[twice]
        if len(row):
            strings = [held_bytes[k : k + length] for k in place.tolist()]
            code = pa.array(strings, pa.large_binary()).dictionary_encode().indices.to_numpy()
            lowest = np.full(code.max() + 1, LAST, np.int64)
            np.minimum.at(lowest, code, docs[row])
            hit = lowest[code] < docs[row]
            found.append((docs[row][hit], tags[row][hit], at[hit], at[hit] + length))
    return merge(pd.DataFrame({name: np.concatenate(x) for name, x in zip(RANGE, zip(*found))}))


def single_strings(held: pd.DataFrame, length: int) -> tuple[pd.DataFrame, np.ndarray, pd.DataFrame]:
    """The strings of some suffixes, each with the ranges it covers in its first holder; a
    hash of each; and the ranges of all later holders."""
    parts = held["part"].tolist()
    counts = np.array([len(p) - length + 1 for p in parts], np.int64)
    row = np.repeat(np.arange(len(parts)), counts)
    start = held["start"].to_numpy()[row] + np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
    strings = pa.array([p[k : k + length] for p, n in zip(parts, counts.tolist()) for k in range(n)], pa.large_binary())
    codes = strings.dictionary_encode()
    code, docs, tags = codes.indices.to_numpy(), held["doc"].to_numpy()[row], held["tag"].to_numpy()[row]
    lowest = np.full(len(codes.dictionary), LAST, np.int64)
    np.minimum.at(lowest, code, docs)
    later = docs > lowest[code]
    known = pd.DataFrame({"doc": docs, "tag": tags, "start": start, "end": start + length})[later]
    # A long run of one character is one range of one string.
    first = merge(pd.DataFrame({"doc": code, "tag": tags, "start": start, "end": start + length})[~later])
    code = first["doc"].to_numpy()
    hashes = window_hashes(b"".join(codes.dictionary.to_pylist()), length)[::length]
    return (first.assign(doc=lowest[code], anchor=SINGLE, part=codes.dictionary.take(pa.array(code)).to_pylist()),
            hashes[code], known)


def repeated_singles(held: pd.DataFrame) -> pd.DataFrame:
    """Ranges of single strings that a document with a smaller id holds too."""
    return held.loc[held["doc"] > held.groupby("part")["doc"].transform("min"), RANGE]


def merge(ranges: pd.DataFrame) -> pd.DataFrame:
    """Unite overlapping and touching ranges of each document."""
    if ranges.empty:
        return ranges
    ranges = ranges.sort_values(["doc", "tag", "start"], ignore_index=True)
    reach = ranges.groupby(["doc", "tag"])["end"].cummax()
    own = ranges[["doc", "tag"]]
    new = (own != own.shift()).any(axis=1) | (ranges["start"] > reach.shift())
    return ranges.assign(end=reach).groupby(new.cumsum()).agg(
        doc=("doc", "first"), tag=("tag", "first"), start=("start", "first"), end=("end", "last"))


def leading_words(owners: list[int], texts: list[bytes], length: int) -> np.ndarray:
    """One column for each anchored suffix: the two words of its lead, and its document."""
    found = [anchors(text, length)[3:] for text in texts]
    high, low = (np.concatenate(x) for x in zip(*found))
    return np.stack([high, low, np.repeat(np.array(owners, np.int64), [len(x) for x, _ in found]).view(np.uint64)])


def split_sorted(rows: np.ndarray, splitters: list[tuple[int, ...]]) -> Iterator[tuple[int, np.ndarray]]:
    """Sort columns by their words and cut them at the splitters: bucket and columns."""
    rows = rows[:, sort_by_words(rows)]
    places = range(rows.shape[1])
    cuts = [bisect_left(places, s, key=lambda i: tuple(rows[:, i].tolist())) for s in splitters]
    for bucket, (a, b) in enumerate(zip([0, *cuts], [*cuts, len(places)])):
        if b > a:
            yield bucket, rows[:, a:b]


def shared_leads(rows: np.ndarray) -> pd.DataFrame:
    """Documents and hashed leads of a bucket, for each lead that two documents hold or that
    may go on in a neighbouring bucket."""
    rows = rows[:, sort_by_words(rows)]
    new = np.append(True, (rows[:2, 1:] != rows[:2, :-1]).any(0))
    starts = np.flatnonzero(new)
    ends = np.append(starts[1:], len(new)) - 1
    shared = rows[2, starts] != rows[2, ends]
    shared[[0, -1]] = True
    high, low, owner = rows[:, shared[np.cumsum(new) - 1]]
    return pd.DataFrame({"owner": owner.view(np.int64), "mark": marks_of(high, low).view(np.int64)}).drop_duplicates()


def squeeze(rows: np.ndarray) -> bytes:
    """Compress words byte plane by byte plane: sorted and small numbers then take little room."""
    planes = np.ascontiguousarray(rows).view(np.uint8).reshape(-1, WORD).T
    return pa.compress(planes.tobytes(), "zstd", asbytes=True)


def unsqueeze(block: bytes, count: int) -> np.ndarray:
    planes = pa.decompress(block, 3 * WORD * count, "zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(WORD, -1).T).view(np.uint64).reshape(3, count)


def each_bucket(batches: Iterator[pa.RecordBatch], answer: Callable[[list], pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Call ``answer`` with all blocks of a bucket; batches come sorted by bucket."""
    held, current = [], None
    for batch in batches:
        for bucket, count, block in zip(*(batch.column(c) for c in ("bucket", "count", "block"))):
            if bucket != current and held:
                yield answer(held)
                held = []
            current = bucket
            held.append((block.as_py(), count.as_py()))
    if held:
        yield answer(held)


def _blocks(found: list[tuple[int, int, bytes]]) -> pa.RecordBatch:
    bucket, count, block = zip(*found)
    return pa.RecordBatch.from_arrays(
        [pa.array(bucket, pa.int32()), pa.array(count, pa.int32()), pa.array(block, pa.binary())],
        ["bucket", "count", "block"])


def pack(rows: pd.DataFrame) -> tuple[int, bytes]:
    """Rows as one compressed block, about half the size of the same rows in a shuffle, and
    its size before compression."""
    plain = pa.RecordBatch.from_pandas(rows[_WIRE.names], schema=_WIRE, preserve_index=False, nthreads=1).serialize()
    # Compressed as a whole: column by column, small blocks would take several times as long.
    return plain.size, pa.compress(plain, "zstd", asbytes=True)


def unpack(blocks: list[tuple[bytes, int]]) -> Iterator[pd.DataFrame]:
    """The rows of some blocks, one share at a time."""
    rows = pa.Table.from_batches(
        [pa.ipc.read_record_batch(pa.decompress(block, size, "zstd"), _WIRE) for block, size in blocks]).combine_chunks()
    share = rows["share"].to_numpy()
    order = np.argsort(share, kind="stable")
    for own in np.split(order, np.flatnonzero(np.diff(share[order])) + 1):
        yield rows.take(pa.array(own)).to_pandas()


# ``part`` is NULL for ranges that are already known to repeat.
_WIRE = pa.schema([("share", pa.int8()), ("doc", pa.int64()), ("tag", pa.int64()), ("start", pa.int64()), ("end", pa.int64()),
                   ("anchor", pa.int32()), ("part", pa.binary())])


def suffixes(docs: list[int], tags: list[int], texts: list[bytes], marks: list[np.ndarray], length: int) -> pd.DataFrame:
    """The anchored suffixes of some documents whose hashed lead is among their ``marks``."""
    columns = []
    for doc, tag, text, wanted in zip(docs, tags, texts, marks):
        first, end, at, high, low = anchors(text, length)
        own = marks_of(high, low).view(np.int64)
        keep = np.isin(own, wanted)
        first, end = first[keep], end[keep]
        parts = [text[a:b] for a, b in zip(first.tolist(), (end + (length - 1)).tolist())]
        columns.append((np.full(len(first), doc), np.full(len(first), tag), first, at[keep] - first, own[keep], parts))
    doc, tag, start, anchor, mark, parts = zip(*columns)
    return pd.DataFrame({
        "doc": np.concatenate(doc), "tag": np.concatenate(tag), "start": np.concatenate(start), "end": 0,
        "anchor": np.concatenate(anchor), "mark": np.concatenate(mark),
        "part": pd.Series([p for own in parts for p in own], dtype=object)})


def deal(
    held: pd.DataFrame, buckets: int, frequent: np.ndarray, spread: int, length: int, shares: int = 1
) -> tuple[list[tuple[int, pd.DataFrame]], pd.DataFrame]:
    """Suffixes by bucket, those with frequent leads as single strings in ``spread`` buckets
    of their own, and ranges found to repeat on the way. Equal strings have the same one of
    the ``shares`` of their bucket."""
    hot = held["mark"].isin(frequent)
    rest = held[~hot]
    rest = rest.assign(share=rest["mark"] // buckets % shares)
    dealt = list(rest.groupby(rest["mark"] % buckets))
    held, known = held[hot], [pd.DataFrame(columns=RANGE, dtype="int64")]
    for at in range(0, len(held), 20_000):
        singles, hashes, later = single_strings(held.iloc[at : at + 20_000], length)
        singles["share"] = (hashes // np.uint64(spread) % np.uint64(shares)).astype(np.int64)
        dealt += singles.groupby(buckets + (hashes % np.uint64(spread)).astype(np.int64))
        known.append(merge(later))
    return dealt, pd.concat(known)


def _encoded(texts: pa.Array) -> list[bytes]:
    return [(t or "").encode("utf-8", "replace") for t in texts.to_pylist()]


def find_shared_leads(texts: DataFrame, length: int, sample_rows: int, bucket_bytes: int, held_suffixes: int) -> DataFrame:
    """``owner`` and ``mark`` (hashed lead) of all suffixes whose lead another document may hold."""
    count, size = texts.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            rows = leading_words(batch.column("owner").to_pylist(), _encoded(batch.column("text")), length)
            # A hash of lead and document chooses, so that long texts do not fill the sample.
            rows = rows[:, mix(marks_of(rows[0], rows[1]) ^ rows[2]) % np.uint64(16) == 0]
            yield pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in rows], ["high", "low", "owner"])

    buckets = max(1, -(-size // bucket_bytes))
    drawn = texts.select("owner", "text").sample(min(1.0, max(sample_rows, 20 * buckets) / max(1, count)), seed=1)
    sample = drawn.mapInArrow(draw, "high long, low long, owner long").toPandas().to_numpy(np.int64).T
    sample = np.ascontiguousarray(sample).view(np.uint64)
    sample = sample[:, sort_by_words(sample)]
    places = np.unique(np.arange(1, buckets) * sample.shape[1] // buckets) if sample.size else []
    splitters = [tuple(sample[:, i].tolist()) for i in places]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def blocks() -> pa.RecordBatch:
            return _blocks([(b, rows.shape[1], squeeze(rows)) for b, rows in split_sorted(np.hstack(held), splitters)])

        held, total = [], 0
        for batch in slices(batches, "text"):
            held.append(leading_words(batch.column("owner").to_pylist(), _encoded(batch.column("text")), length))
            total += held[-1].shape[1]
            if total > held_suffixes:
                yield blocks()
                held, total = [], 0
        if total:
            yield blocks()

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return each_bucket(batches, lambda blocks: pa.RecordBatch.from_pandas(
            shared_leads(np.hstack([unsqueeze(*b) for b in blocks])), preserve_index=False))

    return (texts.select("owner", "text").mapInArrow(cut, "bucket int, count int, block binary")
            .repartition("bucket").sortWithinPartitions("bucket")
            .mapInArrow(compare, "owner long, mark long"))


def remove_repeats(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    length: int = 50,
    sample_rows: int = 1000,
    bucket_bytes: int = 16 << 20,
    bucket_suffixes: int = 50_000,
    held_suffixes: int = 1_000_000,
) -> DataFrame:
    """Remove every byte covered by a ``length``-byte string that also starts in a
    document with a smaller id, judged on the texts as they came.

    Returns one row per document: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (runs
    of removed bytes) and ``kept``, the remaining bytes. Texts are UTF-8 bytes, so a cut may
    split a character. NULL reads as empty; ids are integers, and a row without one counts
    as the last. Identical rows give identical results, and an empty table gives no rows.

    The splitters come from about ``sample_rows`` documents, or 20 for each bucket if that is
    more. A bucket of the first comparison has the leads of about ``bucket_bytes`` of text, one
    of the second about ``bucket_suffixes`` suffixes; a lead with more than that many has its
    strings dealt one by one. A task holds about ``held_suffixes`` leads before it sends them on.
    Each time it sends a block to every bucket, so on large tables up to eight buckets share
    their blocks; otherwise the number of blocks would grow with the square of the table.
    """
    if length < LEAD:
        raise ValueError(f"length must be at least {LEAD}")
    doc, tag = F.coalesce(F.col(id_col).cast("long"), F.lit(LAST)), F.xxhash64(text_col)
    # Never NULL: a filter for it in one join only would keep the joins from sharing a shuffle.
    owner = F.when(doc == LAST, tag).otherwise(doc).alias("owner")
    texts = docs.select(F.col(id_col).alias("doc_id"), owner, tag.alias("tag"), F.col(text_col).alias("text"))
    leads = stage(find_shared_leads(texts, length, sample_rows, bucket_bytes, held_suffixes), "shared_leads")
    buckets = max(1, -(-leads.count() // bucket_suffixes))
    # Fewer than one lead for each bucket can be that frequent.
    often = leads.groupBy("mark").count().where(F.col("count") > bucket_suffixes).toPandas()
    frequent, spread = often["mark"].to_numpy(np.int64), max(1, -(-20 * int(often["count"].sum()) // bucket_suffixes))
    shares = min(SHARES, -(-(buckets + spread) // ALONE))
    buckets, spread = -(-buckets // shares), -(-spread // shares)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def blocks() -> pa.RecordBatch:
            rows = pd.concat(held, ignore_index=True)
            # Of equal parts, the first holder alone has to travel.
            lowest = rows.groupby("part")["doc"].transform("min")
            known = rows["doc"] > lowest
            ready = rows[known]
            ready = merge(ready.assign(end=ready["start"] + ready["part"].str.len())[RANGE])
            dealt, later = deal(rows[~known], buckets, frequent, spread, length, shares)
            found = [(b, *pack(own)) for b, own in dealt]
            ready = merge(pd.concat([ready, later]))
            if len(ready):
                found.append((int(ready["doc"].iloc[0] % buckets), *pack(ready.assign(share=0, anchor=0, part=None))))
            return _blocks(found)

        held, total = [], 0
        for batch in slices(batches, "text"):
            marks = batch.column("marks")
            held.append(suffixes(batch.column("doc").to_pylist(), batch.column("tag").to_pylist(), _encoded(batch.column("text")),
                                 [m.values.to_numpy() for m in marks], length))
            total += len(held[-1])
            if total > held_suffixes // 5:
                yield blocks()
                held, total = [], 0
        if total:
            yield blocks()

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def answer(blocks: list[tuple[bytes, int]]) -> pa.RecordBatch:
            found = []
            for rows in unpack(blocks):
                ready, single = rows["part"].isna(), rows["anchor"] == SINGLE
                found += [rows.loc[ready, RANGE], repeated_singles(rows[single])]
                if not (ready | single).all():
                    found.append(repeated(rows[~ready & ~single], length))
            return pa.RecordBatch.from_pandas(pd.concat(found).astype("int64"), preserve_index=False)

        return each_bucket(batches, answer)

    # Both joins read the texts from this one shuffle.
    placed = texts.repartition("owner")
    ranges = (
        placed.join(leads.groupBy("owner").agg(F.collect_list("mark").alias("marks")), "owner")
        .select(F.coalesce("doc_id", F.lit(LAST)).cast("long").alias("doc"), "tag", "text", "marks")
        .mapInArrow(cut, "bucket int, count int, block binary")
        .repartition("bucket").sortWithinPartitions("bucket")
        .mapInArrow(compare, "doc long, tag long, start long, end long")
        .groupBy(F.when(F.col("doc") == LAST, F.col("tag")).otherwise(F.col("doc")).alias("owner"))
        .agg(F.collect_list(F.struct("tag", "start", "end")).alias("ranges"))
    )

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            out = []
            for text, ranges in zip(batch.column("text").to_pylist(), batch.column("ranges").to_pylist()):
                text = (text or "").encode("utf-8", "replace")
                kept, at, spans = [], 0, 0
                for start, end in sorted((r["start"], r["end"]) for r in ranges or ()):
                    if start > at or not spans:
                        spans += 1
                        kept.append(text[at:start])
                    at = max(at, end)
                kept = b"".join([*kept, text[at:]])
                out.append((len(text), len(text) - len(kept), spans, kept))
            n_bytes, removed, spans, kept = zip(*out)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n_bytes, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(spans, pa.int64()), pa.array(kept, pa.binary())],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    schema = T.StructType([texts.schema["doc_id"], *(T.StructField(n, T.LongType()) for n in (
        "n_bytes", "n_removed", "n_spans")), T.StructField("kept", T.BinaryType())])
    own = F.filter("ranges", lambda r: r["tag"] == F.col("tag")).alias("ranges")  # an id may have two texts
    return placed.join(ranges, "owner", "left").select("doc_id", "text", own).mapInArrow(apply, schema)

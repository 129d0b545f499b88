"""Removal of passages that an earlier document already has.

A word is removed when it lies in a window of ``width`` words that also occurs in
a document with a smaller key. Comparing every document with every index would
grow with the square of the corpus, so passages are routed by their content: in
each window, the run of ``GRAM`` words with the least hash is its anchor, and
neighbouring windows with the same anchor form a segment. Equal windows have
equal anchors and meet in the same shard.

1. Buckets of documents send their anchors' tags to the shards, which answer
   with those that more than one document has.
2. The segments of these go to the shards, each distinct one once per bucket.
   A shard builds a compressed FM-index of them and searches every segment in it
   for the smallest document that has each window.
3. The answers return to the buckets, where the covered words are removed.

Messages are packed per bucket and shard, so a passage in a third of all
documents costs a shard one entry per bucket. A template with words of its own in
each document has a different segment in each, all with one anchor. The windows
of such crowded anchors are therefore sent one by one, as hashes, to the shards
that their whole content selects. Texts are shuffled once; the three
steps read the same exchange.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwheel.llm.fm_index import WordIndex
from cartwheel.llm.text import WordHashes, carried

GRAM = 5
LAST = 2**63 - 1
MIX, BASE = np.uint64(0x9E3779B97F4A7C15), 0xD6E8FEB86659FD93
WORD = re.compile(rb"[\x20\t-\r]*[^\x20\t-\r]+")


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * MIX
    return x ^ (x >> np.uint64(29))


@dataclass
class Segments:
    """Runs of windows that share an anchor, over the words of a bucket's documents in a row."""

    words: np.ndarray     # hash of every word
    document: np.ndarray  # row of each segment's document
    start: np.ndarray     # its first window
    windows: np.ndarray   # how many windows it has
    anchor: np.ndarray    # hash of its anchor
    content: np.ndarray   # hash of all its words


def content_hashes(words: np.ndarray, start: np.ndarray, sizes: np.ndarray | int) -> np.ndarray:
    """Hash of each stretch of ``sizes`` words."""
    powers, inverse = (np.cumprod(np.r_[np.uint64(1), np.full(len(words) - 1, base, np.uint64)], dtype=np.uint64)
                       for base in (BASE, pow(BASE, -1, 2**64)))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(words * powers, dtype=np.uint64)))
    return mixed((sums[start + sizes] - sums[start]) * inverse[start] + np.asarray(sizes).astype(np.uint64))


def each_window(start: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """First word of every window of the segments."""
    ends = np.cumsum(windows)
    return np.repeat(start - (ends - windows), windows) + np.arange(int(windows.sum()))


def find_segments(hashes: list[np.ndarray], width: int) -> Segments:
    words = np.concatenate([np.zeros(0, np.uint64), *hashes])
    sizes = np.array([len(h) for h in hashes], np.int64)
    count = len(words) - width + 1
    if count <= 0 or sizes.max() < width:
        none = np.zeros(0, np.int64)
        return Segments(words, none, none, none, none.astype(np.uint64), none.astype(np.uint64))
    grams = words[: len(words) - GRAM + 1].copy()
    for k in range(1, GRAM):
        grams = mixed(grams) + words[k : k + len(grams)]
    grams = mixed(grams)
    order = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
    least, reach, span = order, 1, width - GRAM + 1
    while reach < span:  # least of ``reach`` grams, doubled each time
        step = min(reach, span - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    anchor = (least[:count] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    document = np.repeat(np.arange(len(sizes)), sizes)
    whole = document[:count] == document[width - 1 :]
    new = np.r_[True, (anchor[1:] != anchor[:-1]) | (document[1:count] != document[: count - 1])]
    start = np.flatnonzero(new & whole)
    stop = np.flatnonzero(np.r_[new[1:] | ~whole[1:], True] & whole)
    windows = stop - start + 1
    content = content_hashes(words, start, windows + width - 1)
    return Segments(words, document[start], start, windows, mixed(grams[anchor[start]] + np.uint64(1)), content)


def route(anchor: np.ndarray, shards: int) -> np.ndarray:
    """Shard (high half) and tag (low half) of each anchor."""
    return ((anchor >> np.uint64(32)) % np.uint64(shards) << np.uint64(32)) | (anchor & np.uint64(0xFFFFFFFF))


def joined(table: pa.Table, column: str, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(table[column].to_pylist()), kind)


def read_bucket(texts: pa.Table, width: int) -> tuple[np.ndarray, Segments]:
    """Keys of the bucket's documents, NULL last, and their segments."""
    hashes = WordHashes()
    keys = np.array([LAST if k is None else k for k in texts["_key"].to_pylist()], np.int64)
    return keys, find_segments([hashes.of((t.as_py() or "").encode().split()) for t in texts["_text"]], width)


def least_by(groups: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct groups in order, the place of the row with the least value in each, and each row's group."""
    order = np.lexsort((values, groups))
    new = np.r_[True, groups[order][1:] != groups[order][:-1]] if len(order) else np.zeros(0, bool)
    member = np.empty(len(order), np.int64)
    member[order] = np.cumsum(new) - 1
    return groups[order][new], order[new], member


def by_shard(routes: np.ndarray) -> list[tuple[int, slice]]:
    """The stretch of each shard in ascending routes."""
    shard = (routes >> np.uint64(32)).astype(np.int64)
    cuts = np.flatnonzero(np.r_[True, shard[1:] != shard[:-1]]).tolist() if len(shard) else []
    return [(int(shard[s]), slice(s, e)) for s, e in zip(cuts, [*cuts[1:], len(shard)])]


def bucket_tags(bucket: int, texts: pa.Table, width: int, shards: int) -> pa.Table:
    """For each shard: the bucket's tags, whether several documents have them, and their distinct segments (or 65535)."""
    _, found = read_bucket(texts, width)
    routes = route(found.anchor, shards)
    order = np.lexsort((found.content, routes))
    routes, document, content = routes[order], found.document[order], found.content[order]
    first = np.r_[True, routes[1:] != routes[:-1]] if len(routes) else np.zeros(0, bool)
    new = np.flatnonzero(first)
    often = distinct = new
    if len(new):
        often = np.minimum.reduceat(document, new) != np.maximum.reduceat(document, new)
        distinct = np.add.reduceat((first | np.r_[True, content[1:] != content[:-1]]).astype(np.int64), new)
    routes, distinct = routes[new], np.minimum(distinct, 65535).astype("<u2")
    out = [(shard, routes[s].astype("<u4").tobytes(), often[s].tobytes(), distinct[s].tobytes())
           for shard, s in by_shard(routes)]
    kinds = [pa.int32(), *[pa.binary()] * 3]
    columns = [pa.array(c, k) for c, k in zip(zip(*out) if out else [()] * 4, kinds)]
    return pa.table([pa.array([bucket] * len(out), pa.int32()), *columns],
                    names=["bucket", "shard", "tags", "often", "distinct"])


def answer_tags(table: pa.Table, crowd: int) -> pa.Table:
    """In a shard: the tags that several documents have, for each bucket; apart, those of over ``crowd`` segments."""
    tags = joined(table, "tags", "<u4")
    _, place = np.unique(tags, return_inverse=True)
    shared = np.bincount(place, 1 + joined(table, "often", "u1")) > 1
    crowded = shared & (np.bincount(place, joined(table, "distinct", "<u2")) > crowd)
    shared, crowded = (shared & ~crowded)[place], crowded[place]
    ends = np.cumsum([0, *[len(t) // 4 for t in table["tags"].to_pylist()]]).tolist()
    told = [[tags[s:e][some[s:e]].tobytes() for s, e in zip(ends, ends[1:])] for some in (shared, crowded)]
    return pa.table({"bucket": table["bucket"], "shard": table["shard"], "tags": pa.array(told[0], pa.binary()),
                     "crowded": pa.array(told[1], pa.binary())})


def bucket_segments(bucket: int, texts: pa.Table, answers: pa.Table, width: int, shards: int) -> pa.Table:
    """For each shard: the bucket's distinct segments with shared anchors, and single windows of crowded anchors.

    Rows of single windows have no ``windows`` and no ``words``. A window goes
    with its least and its greatest key, so that the answer reaches a bucket
    that has it in several documents.
    """
    keys, found = read_bucket(texts, width)
    routes = route(found.anchor, shards)
    shared, crowded = (np.isin(routes, np.concatenate([np.zeros(0, np.uint64), *[
        np.frombuffer(tags, "<u4").astype(np.uint64) | np.uint64(shard << 32)
        for shard, tags in zip(answers["shard"].to_pylist(), answers[column].to_pylist())]]))
        for column in ("tags", "crowded"))
    some = np.flatnonzero(shared)
    _, first, _ = least_by(found.content[some], keys[found.document[some]])
    some = some[first]
    some = some[np.argsort(routes[some], kind="stable")]
    sizes = found.windows[some] + width - 1
    words = found.words[each_window(found.start[some], sizes)]
    cuts = np.concatenate(([0], np.cumsum(sizes)))
    out = [(shard, found.content[some[s]].tobytes(), found.windows[some[s]].astype("u1").tobytes(),
            keys[found.document[some[s]]].tobytes(), words[cuts[s.start] : cuts[s.stop]].tobytes())
           for shard, s in by_shard(routes[some])]
    if crowded.any():
        count = found.windows[crowded]
        content = content_hashes(found.words, each_window(found.start[crowded], count), width)
        key = np.repeat(keys[found.document[crowded]], count)
        least, greatest = least_by(content, key)[1], least_by(content, ~key)[1]
        some = np.concatenate((least, greatest[key[greatest] > key[least]]))
        some = some[np.argsort(route(content[some], shards), kind="stable")]
        out += [(shard, content[some[s]].tobytes(), b"", key[some[s]].tobytes(), b"")
                for shard, s in by_shard(route(content[some], shards))]
    kinds = [pa.int32(), *[pa.binary()] * 4]
    columns = [pa.array(c, k) for c, k in zip(zip(*out) if out else [()] * 5, kinds)]
    return pa.table([pa.array([bucket] * len(out), pa.int32()), *columns],
                    names=["bucket", "shard", "content", "windows", "owner", "words"])


def split_single(table: pa.Table) -> tuple[pa.Table, pa.Table]:
    """Rows of segments, and rows of single windows."""
    single = pc.equal(pc.binary_length(table["windows"]), 0)
    return table.filter(pc.invert(single)), table.filter(single)


def answer_shard(table: pa.Table, width: int) -> pa.Table:
    """In a shard: tell each bucket the windows that a smaller key has too."""
    segments, single = split_single(table)
    answers = [search_shard(segments, width)] if segments.num_rows else []
    return pa.concat_tables(answers + ([match_windows(single)] if single.num_rows else []))


def match_windows(table: pa.Table) -> pa.Table:
    """The answers for single windows, which are equal if their hashes are."""
    content, owner = joined(table, "content", "<u8"), joined(table, "owner", "<i8")
    _, first, member = least_by(content, owner)
    best = owner[first][member]
    ends = np.cumsum([0, *[len(x) // 8 for x in table["content"].to_pylist()]]).tolist()
    told = [s + np.flatnonzero(best[s:e] < owner[s:e]) for s, e in zip(ends, ends[1:])]
    return pa.table({"bucket": table["bucket"], "content": pa.array([content[t].tobytes() for t in told], pa.binary()),
                     "windows": pa.array([b""] * len(told), pa.binary()),
                     "owners": pa.array([best[t].tobytes() for t in told], pa.binary())})


def search_shard(table: pa.Table, width: int) -> pa.Table:
    """The answers for segments: all distinct ones are indexed, and each is searched."""
    content, windows = joined(table, "content", "<u8"), joined(table, "windows", "u1").astype(np.int64)
    owner, words = joined(table, "owner", "<i8"), joined(table, "words", "<u8")
    _, first, member = least_by(content, owner)
    sizes = windows + width - 1
    begins = np.cumsum(sizes) - sizes
    own = sizes[first]
    starts = np.cumsum(own) - own
    places = np.repeat(begins[first] - starts, own) + np.arange(int(own.sum()))
    index = WordIndex(words[places], own, owner[first], width)
    at, least = index.least_owners(np.arange(len(first)), own)
    owners = np.full(int(own.sum()), LAST, np.int64)
    owners[at] = least
    best = np.minimum.reduceat(owners, starts)

    news = best[member] < owner  # else the bucket knows already
    lengths = [len(x) // 8 for x in table["content"].to_pylist()]
    out = []
    for bucket, s, n in zip(table["bucket"].to_pylist(), np.cumsum([0, *lengths]).tolist(), lengths):
        told = s + np.flatnonzero(news[s : s + n])
        if len(told):
            count = windows[told]
            ends = np.cumsum(count)
            each = np.repeat(starts[member[told]] - (ends - count), count) + np.arange(ends[-1])
            out.append((bucket, content[told].tobytes(), windows[told].astype("u1").tobytes(), owners[each].tobytes()))
    kinds = [pa.int32(), pa.binary(), pa.binary(), pa.binary()]
    return pa.table([pa.array(c, k) for c, k in zip(zip(*out) if out else [()] * 4, kinds)],
                    names=["bucket", "content", "windows", "owners"])


def removed_words(texts: pa.Table, answers: pa.Table, width: int) -> np.ndarray:
    """Which words of a bucket's documents, in a row, an earlier document has in the same window."""
    keys, found = read_bucket(texts, width)
    key = keys[found.document]
    _, first, member = least_by(found.content, key)
    gone = np.repeat(key[first][member] < key, found.windows)
    ends = np.cumsum(found.windows)
    window = each_window(found.start, found.windows)
    answers, single = split_single(answers)
    content, owners = joined(answers, "content", "<u8"), joined(answers, "owners", "<i8")
    if len(content):
        counts = joined(answers, "windows", "u1").astype(np.int64)
        order = np.argsort(content)
        at = np.minimum(np.searchsorted(content[order], found.content), len(content) - 1)
        known = content[order][at] == found.content
        begins = (np.cumsum(counts) - counts)[order][at]
        place = np.repeat(begins - (ends - found.windows), found.windows) + np.arange(len(gone))
        told = np.repeat(known, found.windows)
        gone[told] |= owners[place[told]] < np.repeat(key, found.windows)[told]
    content, owners = joined(single, "content", "<u8"), joined(single, "owners", "<i8")
    if len(content):
        order, own = np.argsort(content), content_hashes(found.words, window, width)
        at = order[np.minimum(np.searchsorted(content[order], own), len(content) - 1)]
        gone |= (content[at] == own) & (owners[at] < np.repeat(key, found.windows))
    steps = np.zeros(len(found.words) + 1, np.int64)
    steps[window[gone]] += 1
    steps[window[gone] + width] -= 1  # windows have different starts
    return np.cumsum(steps[:-1]) > 0


def remove_repeats(documents: DataFrame, key: str = "doc_id", text: str = "text", width: int = 13,
                   keep: list[str] | None = None, bucket_size: int = 8_000_000, crowd: int = 4000) -> DataFrame:
    """The ``keep`` columns of every row (all others by default) with the text that is new in it.

    ``kept_text`` is the text without the removed words and the white space
    before them, ``n_words`` and ``n_removed`` count words. Keys are integers;
    rows with equal keys do not remove each other's words, and a NULL key
    counts as larger than all others. NULL texts have no words and give an
    empty ``kept_text``. Input columns with the new names are replaced.
    ``bucket_size`` is about how many characters are handled together. Anchors
    with more than ``crowd`` segments are spread over the shards.
    """
    new = ["kept_text", "n_words", "n_removed"]
    keep = [c for c in (documents.columns if keep is None else keep) if c not in (*new, text)]
    parts = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    letters = documents.agg(F.sum(F.length(text))).first()[0] or 0
    buckets = max(parts, -(-letters // bucket_size))
    rows = documents.select(carried(keep), F.col(key).cast("bigint").alias("_key"), F.col(text).alias("_text"))
    rows = rows.withColumn("_bucket", F.pmod(F.xxhash64("_key", F.length("_text")), F.lit(buckets)).cast("int"))
    texts = rows.groupBy("_bucket")

    def cut(table: pa.Table, answers: pa.Table) -> pa.Table:
        gone = removed_words(table, answers, width)
        kept, counts, removed, at = [], [], [], 0
        for value in table["_text"]:
            raw = (value.as_py() or "").encode()
            size = len(raw.split())
            own = gone[at : at + size]
            at += size
            counts.append(size)
            removed.append(int(own.sum()))
            if removed[-1]:
                raw = b"".join(word for word, out in zip(WORD.findall(raw), own.tolist()) if not out)
            kept.append(raw.decode())
        return pa.table([table["_kept"], pa.array(kept, pa.string()), pa.array(counts, pa.int64()),
                         pa.array(removed, pa.int64())], names=["_kept", *new])

    tags = texts.applyInArrow(lambda number, table: bucket_tags(number[0].as_py(), table, width, buckets),
                              "bucket int, shard int, tags binary, often binary, distinct binary")
    shared = tags.groupBy("shard").applyInArrow(
        lambda table: answer_tags(table, crowd), "bucket int, shard int, tags binary, crowded binary")
    segments = texts.cogroup(shared.groupBy("bucket")).applyInArrow(
        lambda number, table, answers: bucket_segments(number[0].as_py(), table, answers, width, buckets),
        "bucket int, shard int, content binary, windows binary, owner binary, words binary")
    answers = segments.groupBy("shard").applyInArrow(
        lambda table: answer_shard(table, width), "bucket int, content binary, windows binary, owners binary")
    schema = T.StructType([rows.schema["_kept"], T.StructField("kept_text", T.StringType()),
                           T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())])
    return texts.cogroup(answers.groupBy("bucket")).applyInArrow(cut, schema).select("_kept.*", *new)

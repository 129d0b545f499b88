"""Removed words against looking every window up, and the index against plain searching."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa

from cartwheel.llm.fm_index import WordIndex
from cartwheel.llm.repeated_passages import answer_tags, bucket_segments, bucket_tags, remove_repeats
from made_texts import sentence

LAST = 2**63 - 1


def plain_removal(rows, width):
    first = {}
    for key, text in rows:
        words = (text or "").encode().split()
        for k in range(len(words) - width + 1):
            window = tuple(words[k:k + width])
            first[window] = min(first.get(window, LAST), LAST if key is None else key)
    for key, text in rows:
        words = (text or "").encode().split()
        gone = set()
        for k in range(len(words) - width + 1):
            if first[tuple(words[k:k + width])] < (LAST if key is None else key):
                gone |= set(range(k, k + width))
        yield key, len(words), len(gone), b" ".join(w for k, w in enumerate(words) if k not in gone).decode()


def check(frame, width=13, **options):
    got = remove_repeats(frame, width=width, bucket_size=3000, **options).collect()
    mine = Counter((r.doc_id, r.n_words, r.n_removed, b" ".join(r.kept_text.encode().split()).decode()) for r in got)
    assert mine == Counter(plain_removal([(r.doc_id, r.text) for r in frame.select("doc_id", "text").collect()], width))


def test_odd_rows(odd_documents, no_documents):
    check(odd_documents)
    assert remove_repeats(no_documents).count() == 0
    assert "a.b" in remove_repeats(odd_documents).columns


def test_shared_passages_of_all_lengths(spark):
    passages = [sentence(50 + k, 10 + k, 30) for k in range(12)]
    rows = [(k, " ".join([sentence(k, 15), passages[k % 12], sentence(900 + k, 9, 5), passages[(5 * k + 1) % 12]]))
            for k in range(80)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    check(frame)
    check(frame, width=10)


def test_words_that_share_half_a_hash_differ(spark):
    """The XXH64 hashes of the two words end in the same 32 bits."""
    one, other = "n13962", "n46450"
    rows = [(2 * k + i, f"{sentence(k, 12)} {word} {sentence(100 + k, 12)}")
            for k in range(20) for i, word in enumerate((one, other))]
    check(spark.createDataFrame(rows, "doc_id long, text string"))


def template(k):
    return f"{sentence(1, 20)} name{k} {sentence(2, 20)} {sentence(100 + k % 90, 15)}"


def test_crowded_anchors_remove_the_same_words(spark):
    frame = spark.createDataFrame([(k // 2 if k % 7 else None, template(k)) for k in range(200)], "doc_id long, text string")
    check(frame, crowd=0)
    check(frame, crowd=20)
    check(frame, width=10, crowd=20)


def test_a_template_is_spread_over_the_shards():
    shards, texts = 16, pa.table({"_key": list(range(6000)), "_text": [template(k) for k in range(6000)]})
    tags = bucket_tags(0, texts, 13, shards)
    answers = pa.concat_tables([answer_tags(tags.slice(k, 1), 500) for k in range(tags.num_rows)])
    sent = Counter()
    for row in bucket_segments(0, texts, answers, 13, shards).to_pylist():
        sent[row["shard"]] += len(row["content"]) + len(row["words"])
    assert len(sent) == shards and max(sent.values()) < 2 * sum(sent.values()) / shards


def test_untouched_texts_stay_as_they_are(spark):
    text = "  two  spaces\n\nand lines  "
    assert remove_repeats(spark.createDataFrame([(1, text)], "doc_id long, text string")).first().kept_text == text


def test_index_finds_least_owners():
    rng = np.random.default_rng(5)
    for width in (9, 13):
        passages = [rng.integers(0, 3, rng.integers(width, 40)) for _ in range(60)]
        owners = rng.integers(0, 1000, len(passages))
        sizes = np.array([len(p) for p in passages])
        index = WordIndex(np.concatenate(passages).astype("<u4"), sizes, owners, width)
        places, least = index.least_owners(np.arange(len(passages)), sizes)
        found = dict(zip(places.tolist(), least.tolist()))
        at = 0
        windows = [{tuple(p[k:k + width]) for k in range(len(p) - width + 1)} for p in passages]
        for passage in passages:
            for k in range(len(passage) - width + 1):
                window = tuple(passage[k:k + width])
                assert found.pop(at + k) == min(o for o, own in zip(owners, windows) if window in own)
            at += len(passage)
        assert not found

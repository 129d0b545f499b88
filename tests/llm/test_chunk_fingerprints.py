"""Chunk boundaries and fingerprints, and the pairing of each document with the next."""

from __future__ import annotations

import hashlib
from collections import Counter

from made_texts import sentence
from cartwheel.llm.chunk_fingerprints import (GEAR, LEAST, MOST, chunk_ends, chunks, containment, edited_fingerprints,
                                              fingerprints, read_back, rolling, written_out)


def test_rolling_hash_is_the_gear_hash():
    raw = sentence(5, 40).encode()
    h, expected = 0, []
    for byte in raw:
        h = (2 * h + int(GEAR[byte])) % 2**32
        expected.append(h)
    assert rolling(raw).tolist() == expected


def test_chunks_cover_the_text_within_bounds():
    raw = sentence(6, 3000).encode() + b"z" * 1000
    sizes = [e - s for s, e in zip([0, *chunk_ends(raw)], chunk_ends(raw))]
    assert sum(sizes) == len(raw) and max(sizes) <= MOST and min(sizes[:-1]) >= LEAST


def test_an_insertion_changes_few_chunks():
    text = sentence(7, 1000)
    shifted = text[:2000] + "!" + text[2000:]
    assert 0.9 < containment(chunks(text), chunks(shifted)) < 1
    assert containment(chunks(text), chunks(sentence(8, 1000))) < 0.05
    assert read_back(written_out(chunks(text))) == chunks(text)
    assert containment({}, {}) == 1 and containment({}, chunks("a")) == 0


def test_edits_use_the_next_document(spark):
    texts = {k: sentence(k, 20 + k) for k in range(0, 90, 3)} | {5: None, 7: ""}
    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(5)
    got = {r.doc_id: r for r in edited_fingerprints(rows).collect()}
    order = sorted(texts)
    for key, following in zip(order, order[1:] + order[:1]):
        body, new = texts[key] or "", texts[following] or ""
        size = len(body) // 4
        edited = body[:len(body) - size] + new[:size]
        assert got[key].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest() and got[key].n_chars == len(body)
        assert got[key].near_edited == containment(chunks(body), chunks(edited))
        assert got[key].near_next == containment(chunks(body), chunks(new))


def test_odd_rows(odd_documents, no_documents):
    got = edited_fingerprints(odd_documents).collect()
    assert Counter(r.doc_id for r in got) == Counter(r.doc_id for r in odd_documents.collect())
    assert {r.fingerprint for r in got} == {r.fingerprint for r in fingerprints(odd_documents).collect()}
    assert edited_fingerprints(no_documents).count() == 0

"""SimHash bits and groups against comparing all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import xxhash

from cartwheel.llm.components import connected
from cartwheel.llm.simhash_groups import fingerprint, link, simhash_groups
from made_texts import sentence


def plain_fingerprint(text, width=3):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[k:k + width]) for k in range(max(1, len(words) - width + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(rows):
    prints = [plain_fingerprint(text) for _, text in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 2 and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    keys = lambda g: [k for (k, _), own in zip(rows, group) if own == g and k is not None]
    return [(k, p, min(keys(g), default=None)) for (k, _), p, g in zip(rows, prints, group)], len(set(group))


def test_groups_equal_all_pairs(spark, odd_documents, no_documents):
    rows = [(r.doc_id, r.text) for r in odd_documents.collect() if len(r.text or "") < 10_000]
    base = sentence(9, 120)
    for k in range(60):  # near copies, each with a word changed
        words = base.split()
        words[k] = f"new{k % 7}"
        rows.append((1000 - k, " ".join(words)))
    got = simhash_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    none = lambda row: tuple((x is None, x or 0) for x in row)
    mine = sorted(((r.doc_id, r.fingerprint % 2**64, r.component_id) for r in got), key=none)
    wanted, groups = plain_groups(rows)
    assert mine == sorted(wanted, key=none)
    leaders = [r for r in got if r.leads]
    assert len(leaders) == groups and all(r.doc_id == r.component_id for r in leaders)
    assert simhash_groups(no_documents).count() == 0
    assert simhash_groups(odd_documents, keep=odd_documents.columns).count() == odd_documents.count()


def test_bit_planes_find_every_close_couple():
    rng = np.random.default_rng(3)
    prints = rng.integers(0, 2**63, 12, dtype=np.uint64)[rng.integers(0, 12, 900)]
    for _ in range(4):
        prints = prints ^ (np.uint64(1) << rng.integers(0, 64, 900).astype(np.uint64))
    prints = np.unique(prints)
    wanted = {(int(a), int(b)) for k, a in enumerate(prints) for b in prints[k + 1:] if (int(a) ^ int(b)).bit_count() <= 2}
    for block in (4096, 100):  # the smaller one divides the bucket
        found = {(min(a, b), max(a, b)) for x, y in link(prints, np.zeros(len(prints)), 2, block)
                 for a, b in zip(x.tolist(), y.tolist())}
        assert found == wanted


def test_components_of_chains_and_stars(spark):
    rng = random.Random(4)
    edges = [(k, k + 1) for k in range(0, 40)] + [(100, 100 + k) for k in range(30)] + [(300, 300), (None, 5)]
    rng.shuffle(edges)
    got = dict(map(tuple, connected(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert got == {k: 0 for k in range(1, 41)} | {100 + k: 100 for k in range(1, 30)}


def test_word_free_texts_have_no_bits():
    assert fingerprint(None, 3) == fingerprint(" \n", 3) == 0

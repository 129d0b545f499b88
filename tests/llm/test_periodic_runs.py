"""Runs against a plain search at every period, over made-up word lists and odd rows."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from cartwheel.llm.jobs import summarise_periodic_runs
from cartwheel.llm.periodic_runs import find_runs, periodic_runs


def plain_runs(words: list) -> dict[tuple[int, int], int]:
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end > start and end + period - start >= max(24, 3 * period):
                found.setdefault((start, end + period), period)
            start = end + 1
    return found


def test_runs_equal_a_plain_search():
    rng, total = random.Random(5), 0
    for _ in range(300):
        texts = []
        for _ in range(rng.randint(1, 4)):
            words, size = [], rng.randint(0, 260)
            while len(words) < size:
                part = [rng.randrange(rng.choice([1, 2, 3, 3000])) for _ in range(rng.randint(1, 40))]
                words += (part * 40)[: rng.randint(1, max(24, 5 * len(part)))] if rng.random() < 0.5 else part
            texts.append(words)
        wanted, start = {}, 0
        for words in texts:
            wanted |= {(s + start, e + start): q for (s, e), q in plain_runs(words).items()}
            start += len(words) + 1
        codes = np.concatenate([np.array([*words, -1 - k]) for k, words in enumerate(texts)])
        assert find_runs(codes, np.array([*map(len, texts)])) == wanted
        total += len(wanted)
    assert total > 300


def test_long_periods_and_long_constant_texts():
    for size, period in ((300_000, 70_001), (300_000, 1)):
        assert find_runs(np.append(np.arange(size) % period, -1), np.array([size])) == {(0, size): period}


def test_texts_with_odd_rows(spark, odd_documents, no_documents):
    rows = odd_documents.select("text", periodic_runs("text").alias("found")).collect()
    for row in rows:
        words = (row.text or "").encode().split()
        wanted = plain_runs(words) if len(words) < 5000 else {}
        assert [(r.start, r.length, r.period) for r in row.found.runs] == sorted(
            (s, e - s, q) for (s, e), q in wanted.items())
        dropped = {i for (s, e), q in wanted.items() for i in range(s + q, e)}
        assert row.found.collapsed.encode() == b" ".join(w for i, w in enumerate(words) if i not in dropped)
    assert sum(len(row.found.runs) for row in rows) >= 1
    assert summarise_periodic_runs(no_documents).count() == 0


def test_summary_takes_the_run_with_most_periods(spark):
    text = " ".join(["a", "b"] * 12 + ["x"] + ["c"] * 24 + ["y"] + ["d"] * 24)
    row = summarise_periodic_runs(spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")).orderBy(
        "doc_id").collect()
    assert row[0][1:6] == (3, 25, 24, 1, 24_000)
    assert row[1][1:6] == (0, None, None, None, None)
    assert row[1].runs_sha256 == row[1].collapsed_sha256

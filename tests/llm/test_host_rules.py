"""Quality counts against plain counting, and host verdicts."""

from __future__ import annotations

import re
from collections import Counter

from cartwheel.llm.host_rules import COUNTS, apply_host_rules


def counted(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
    often = Counter(windows)
    repeated = {k + j for k, window in enumerate(windows) if often[window] > 1 for j in range(3)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
            len(repeated))


def test_counts(odd_documents):
    got = Counter((r.doc_id, *[r[c] for c in COUNTS]) for r in apply_host_rules(odd_documents).collect())
    assert got == Counter((r.doc_id, *counted(r.text)) for r in odd_documents.collect())


def test_bad_host_goes_with_its_good_documents(spark):
    good = " ".join(f"word{k}" for k in range(60))
    rows = [(k, "short", "junk") for k in range(40)] + [(100, good, "junk"), (200, good, "tiny"), (201, "short", "tiny")]
    rows += [(300 + k, good, f"fine{k % 8}") for k in range(80)]
    judged = {r.doc_id: r for r in apply_host_rules(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert not judged[100].kept and not judged[100].base_failed
    assert judged[200].kept, "one failure in two documents is too little to reject a host"
    assert all(judged[300 + k].kept for k in range(80)) and not judged[201].kept


def test_empty_table(no_documents):
    assert apply_host_rules(no_documents).count() == 0

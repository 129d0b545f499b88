"""Spans against plain regular expressions, and identifiers found by their labels.

All addresses, numbers and accounts here are made up for the tests.
"""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from cartwheel.llm.personal_data import KINDS, find_personal_data, redact

PATTERNS = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]
TEXTS = [
    None, "", "a@b.com_x@y.com a@b.c.@d.e @@a@@b.c a@b@c.de", "1.2.3.4.5.6.7.8 1.2.3 999.1.1.1 001.02.3.4",
    "4111 1111 1111 1111 5-4111111111111111 4111111111111111 2 4111-1111-1111-1112",
    "+1 (559) 555-3817 and +1 (559) 555-3817 4111111111111111 +12", "\U0001F600 x@y.zz é +49 30 1234567.",
    "12345678901234567890123 4012888888881881\n4012888888881881", "a" * 20_000 + "@", "1" * 20_000,
]


def luhn(number):
    doubled = [int(c) * (1 + k % 2) for k, c in enumerate(reversed(number))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def plain_spans(text):
    for kind, pattern in enumerate(PATTERNS):
        for match in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", match[0])
            if (kind == 0 or kind == 1 and max(map(int, match[0].split("."))) <= 255
                    or kind == 2 and 12 <= len(digits) <= 19 and luhn(digits) or kind == 3 and 9 <= len(digits) <= 15):
                yield match.start(), kind, match.end()


def test_base_spans(spark, odd_documents, no_documents):
    rows = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    got = {r.doc_id: [tuple(s) for s in r.base_spans] for r in find_personal_data(rows).collect()}
    assert got == {k: sorted(plain_spans(text)) for k, text in enumerate(TEXTS)}
    assert find_personal_data(odd_documents).count() == odd_documents.count()
    assert find_personal_data(no_documents).count() == 0


def test_labels_reveal_identifiers(spark):
    texts = [f"Client {k}, contact no: +49 30 12345{k:02d}. Thanks" for k in range(5)]
    texts += ["contact no: KD-8841x7 again", "order no: 99887766 x", "in 2026-11-24 and contact 12345678"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = find_personal_data(rows).withColumn("clean", redact(F.col("text"), F.col("spans"))).collect()
    clean = {r.doc_id: r.clean for r in found}
    assert clean[0] == "Client 0, contact no: [PHONE]. Thanks" and clean[5] == "contact no: [IDENTIFIER] again"
    assert clean[6] == texts[6] and clean[7] == texts[7]
    assert [KINDS[s.kind] for r in found if r.doc_id == 5 for s in r.spans] == ["identifier"]


def test_plain_words_reveal_identifiers(spark):
    texts = [f"Please call me on +49 30 12345{k:02d}, thanks {k}" for k in range(5)]
    texts += [f"Write, {'abcde'[k]}@made-up.example belongs to me" for k in range(5)]
    texts += ["you can call me on KD-8841x7.", "So 8841-AC7 belongs to us", "it weighs 99887766 grams"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = find_personal_data(rows).withColumn("clean", redact(F.col("text"), F.col("spans"))).collect()
    clean = {r.doc_id: r.clean for r in found}
    assert clean[10] == "you can call me on [IDENTIFIER]." and clean[11] == "So [IDENTIFIER] belongs to us"
    assert clean[12] == texts[12]


def test_overlapping_spans_are_redacted_once(spark):
    row = spark.createDataFrame([("x +1 4111111111111 y a@b.cc",)], "text string")
    found = find_personal_data(row).select(redact(F.col("text"), F.col("spans"))).first()[0]
    assert "4111" not in found and found.endswith(" y [EMAIL]") and found.startswith("x ")


def test_many_matches_in_one_text(spark):
    """Sixty thousand addresses take seconds, and long words beside them are read whole."""
    one = "made{k}@up.example, {k}-2026-{k} and 1.2.3.{d}\n"
    text = "".join(one.format(k=k, d=k % 256) for k in range(30_000))
    rows = spark.createDataFrame([(1, text), (2, "q" * 300 + " w" * 3 + "x" * 300 + ": a@b.cc " + "y" * 300)], "doc_id long, text string")
    found = find_personal_data(rows).withColumn("clean", redact(F.col("text"), F.col("spans")))
    found = found.collect()
    spans = {r.doc_id: [tuple(s) for s in r.base_spans] for r in found}
    assert spans[1] == sorted(plain_spans(text)) and len(spans[1]) >= 60_000
    clean = {r.doc_id: r.clean for r in found}
    assert clean[1].count("[EMAIL]") == clean[1].count("[IP]") == 30_000 and "made" not in clean[1]
    assert clean[2] == "q" * 300 + " w" * 3 + "x" * 300 + ": [EMAIL] " + "y" * 300


def test_redaction_over_block_ends(spark):
    text = "é" * 4090 + " a@b.cc " + "\U0001F600\n" * 5000 + " +49 30 1234567"
    row = spark.createDataFrame([(text,)], "text string")
    found = find_personal_data(row).select(redact(F.col("text"), F.col("spans"))).first()[0]
    assert found == "é" * 4090 + " [EMAIL] " + "\U0001F600\n" * 5000 + " [PHONE]"

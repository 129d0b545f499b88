"""Small document tables with odd rows, made up for these tests."""

from __future__ import annotations

import os

import pytest

from made_texts import sentence

SCHEMA = "doc_id bigint, text string, source string, _key string, `a.b` string, kept string, spans string, fingerprint int"


def as_rows(texts: list[tuple[int | None, str | None]]) -> list[tuple]:
    return [(key, text, None if key is None else f"host{key % 3}", "x", "y", "z", "s", 1) for key, text in texts]


ODD = [
    (1, sentence(1, 80)), (2, sentence(1, 80)), (2, sentence(1, 80)), (3, None), (4, ""), (None, sentence(2, 60)),
    (None, None), (5, " \n\t "), (6, sentence(3, 30_000)), (7, sentence(1, 40) + "\n" + sentence(4, 40)),
    (8, "é \U0001F600 one"), (8, "another text with the same key"), (9, "x" * 50_000), (10, "a b " * 200),
    (11, "line one\nline one\n\n\nline two # $ %"), (12, "nul \x00 and \u00a0 space"),
]


@pytest.fixture(scope="session")
def odd_documents(spark):
    """NULL and repeated keys, repeated rows, empty and very long texts, and columns named like the operators' own."""
    return spark.createDataFrame(as_rows(ODD), SCHEMA)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def tokenizer() -> str:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()

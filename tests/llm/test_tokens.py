"""Encoding against the tokenizers library, decoding as a round trip, and packing against plain best-fit."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest
from tokenizers import Tokenizer

from cartwheel.llm.byte_bpe import PairIndexEncoder, decode, encode, vocabulary
from cartwheel.llm.packing import best_fit, pack, sequences, token_ids

ODD_TEXTS = ["", "a", "<|endoftext|>", "x <|endoftext|>  <|endoftext|>y", "a" * 21, "    a   \n\n b\t", "it's we'll I'VE",
             "\x1c\x1d \x85a\xa0b", "日本語 テスト 🎉🎉", "٣٤٥ ⅷ²", "=====------=", "\x00abc",
             "".join(map(chr, range(1, 0x2FFF)))]


def test_ids_equal_the_library(tokenizer):
    library = Tokenizer.from_str(tokenizer)
    encoder = PairIndexEncoder(vocabulary(tokenizer), limit=50)  # forgets between batches
    for texts in (ODD_TEXTS, ODD_TEXTS[::-1], ["only one"], []):
        ids, starts = encoder.encode(texts)
        got = [ids[s:e].tolist() for s, e in zip(starts, starts[1:])]
        assert got == [x.ids for x in library.encode_batch(texts, add_special_tokens=False)]


@pytest.mark.parametrize("space", [" ", "\n"])
def test_ids_of_very_long_white_space(space, tokenizer):
    text = "one" + space * 2_000_000 + "two"
    pieces = vocabulary(tokenizer).pieces
    assert b"".join(pieces[k] for k in token_ids(text, tokenizer)).decode() == text


def test_round_trip(odd_documents, no_documents, tokenizer):
    rows = odd_documents.select("text", encode("text", tokenizer).alias("ids"))
    assert all(r.back == (r.text or "") for r in rows.withColumn("back", decode("ids", tokenizer)).collect())
    assert no_documents.select(decode(encode("text", tokenizer), tokenizer)).count() == 0


@pytest.mark.parametrize("capacity", [1, 7, 64])
def test_plan_equals_best_fit_piece_by_piece(capacity):
    rng = random.Random(capacity)
    for _ in range(60):
        counts = {rng.randint(1, capacity): rng.randint(1, 40) for _ in range(8)}
        seats, filled = Counter(), defaultdict(list)
        for length, first, pieces, rows, sequence, place in best_fit(counts, capacity):
            for k in range(pieces):
                seats[length, first + k] += 1
                filled[sequence + k % rows].append((place + k // rows * length, length))
        assert seats == Counter((length, k) for length, n in counts.items() for k in range(n))
        for parts in filled.values():
            parts.sort()
            assert [at for at, _ in parts] == [sum(n for _, n in parts[:k]) for k in range(len(parts))]
            assert sum(n for _, n in parts) <= capacity
        bins = []
        for length in sorted(counts, reverse=True):
            for _ in range(counts[length]):
                if room := [b for b in bins if b[0] >= length]:
                    min(room)[0] -= length
                else:
                    bins.append([capacity - length])
        assert len(filled) == len(bins)


def test_packed_documents(odd_documents, no_documents, tokenizer):
    packed = pack(odd_documents, tokenizer, capacity=64, with_ids=True)
    rows = packed.collect()
    library = Tokenizer.from_str(tokenizer)
    wanted = Counter(tuple([r.doc_id, *library.encode(r.text or "", add_special_tokens=False).ids, 2])
                     for r in odd_documents.collect())
    alone = [k for k, n in Counter(r.doc_id for r in odd_documents.collect()).items() if n == 1]
    for key in alone:
        own = sorted((r for r in rows if r.doc_id == key), key=lambda r: r.piece)
        assert tuple([key, *[i for r in own for i in r.ids]]) in wanted
        assert [r.start for r in own] == [sum(x.length for x in own[:k]) for k in range(len(own))]
        assert all(r.length == 64 for r in own[1:])
    assert sum(r.length for r in rows) == sum((len(ids) - 1) * n for ids, n in wanted.items())
    whole = sequences(packed).collect()
    assert max(len(r.ids) for r in whole) <= 64 and sum(len(r.ids) for r in whole) == sum(r.length for r in rows)
    assert pack(no_documents, tokenizer).count() == 0

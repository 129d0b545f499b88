"""Byte-pair encoding with an index from each pair to its places.

The pre-tokens of a batch are encoded together: their bytes lie in one linked
array, and every mergeable pair has a list of the places where it occurs. Merges
are taken by ascending rank; each is applied to all its places at once, and only
the lists of the pairs beside those places change. A token is made by a single
merge and can be used by later ones only, so one pass over the ranks suffices.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = r"\t-\r\x20\x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000"
# How byte-level vocabularies of this family cut text before merging.
PRE_TOKEN = rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"


def byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary file."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


class ByteVocabulary:
    """Token ids, token bytes, merges and added tokens of a byte-level BPE file in JSON."""

    def __init__(self, text: str):
        file = json.loads(text)
        letters = byte_letters()
        of = lambda token: bytes(letters[c] for c in token)
        vocab = file["model"]["vocab"]
        self.ids = {of(token): k for token, k in vocab.items()}
        self.added = {token["content"]: token["id"] for token in file["added_tokens"]}
        self.pieces = [b""] * (1 + max([*self.ids.values(), *self.added.values()]))
        for token, k in self.ids.items():
            self.pieces[k] = token
        for token, k in self.added.items():
            self.pieces[k] = token.encode()
        self.bytes = np.frombuffer(b"".join(self.pieces), np.uint8)
        self.sizes = np.array([len(piece) for piece in self.pieces])
        self.starts = np.cumsum(self.sizes) - self.sizes
        merges = [pair.split(" ") if isinstance(pair, str) else pair for pair in file["model"]["merges"]]
        self.left, self.right, self.made = np.array(
            [(vocab[a], vocab[b], vocab[a + b]) for a, b in merges], np.int64).reshape(-1, 3).T


@lru_cache(maxsize=2)
def vocabulary(text: str) -> ByteVocabulary:
    return ByteVocabulary(text)


def runs(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The runs of ``values`` with the given starts and sizes, one after another."""
    ends = np.cumsum(sizes)
    return values[np.repeat(starts - (ends - sizes), sizes) + np.arange(ends[-1] if len(ends) else 0)]


class Places(dict):
    """The number of every pre-token seen; new ones are noted in ``fresh``."""

    fresh: list[bytes]

    def __missing__(self, token: str) -> int:
        place = self[token] = len(self)
        self.fresh.append(token.encode())
        return place


class PairIndexEncoder:
    """Encodes texts; remembers the ids of up to ``limit`` distinct pre-tokens between batches."""

    def __init__(self, words: ByteVocabulary, limit: int = 300_000):
        self.words, self.limit = words, limit
        self.size = len(words.pieces)
        keys = words.left * self.size + words.right
        self.rank_order = np.argsort(keys)
        self.keys = keys[self.rank_order]
        self.byte_ids = np.array([words.ids[bytes([b])] for b in range(256)], np.int64)
        self.cut = regex.compile(PRE_TOKEN)
        self.split = regex.compile("(" + "|".join(map(regex.escape, words.added)) + ")") if words.added else None
        self.forget()

    def forget(self) -> None:
        self.place = Places({token: k for k, token in enumerate(self.words.added)})
        self.ids = np.array([*self.words.added.values()], np.int32)
        self.starts = np.arange(len(self.place) + 1)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each pair, or -1."""
        keys = left * self.size + right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.rank_order[at], -1)

    def merge(self, tokens: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all ``tokens`` in a row, and how many each has."""
        lengths = np.fromiter(map(len, tokens), np.int64, len(tokens))
        symbols = self.byte_ids[np.frombuffer(b"".join(tokens), np.uint8)]
        ends = np.cumsum(lengths)
        after, before = np.arange(1, len(symbols) + 1), np.arange(-1, len(symbols) - 1)
        after[ends - 1] = -1
        before[ends - lengths] = -1
        index: dict[int, list[np.ndarray]] = {}
        active: list[int] = []

        def enter(at: np.ndarray) -> None:
            """Add the pairs that begin at these places to their lists."""
            ranks = self.ranks(symbols[at], symbols[after[at]])
            known = ranks >= 0
            at, ranks = at[known], ranks[known]
            order = np.argsort(ranks, kind="stable")
            at, ranks = at[order], ranks[order]
            cuts = np.flatnonzero(np.r_[True, ranks[1:] != ranks[:-1]]) if len(ranks) else np.array([], np.int64)
            for s, e, rank in zip(cuts.tolist(), [*cuts[1:].tolist(), len(at)], ranks[cuts].tolist()):
                if rank not in index:
                    index[rank] = []
                    heappush(active, rank)
                index[rank].append(at[s:e])

        enter(np.flatnonzero(after >= 0))
        heapify(active)
        while active:
            rank = heappop(active)
            at = index.pop(rank)
            at = at[0] if len(at) == 1 else np.unique(np.concatenate(at))
            left, right = self.words.left[rank], self.words.right[rank]
            at = at[(symbols[at] == left) & (after[at] >= 0)]
            at = at[symbols[after[at]] == right]
            if left == right and len(at) > 1:  # of overlapping places, every second counts
                new = np.r_[True, at[1:] != after[at[:-1]]]
                first = np.maximum.accumulate(np.where(new, np.arange(len(at)), 0))
                at = at[(np.arange(len(at)) - first) % 2 == 0]
            if not len(at):
                continue
            gone = after[at]
            symbols[at], symbols[gone] = self.words.made[rank], -1
            after[at] = follows = after[gone]
            inner = follows >= 0
            before[follows[inner]] = at[inner]
            ahead = before[at]
            enter(np.unique(np.concatenate((ahead[ahead >= 0], at[inner]))))
        alive = symbols >= 0
        return symbols[alive], np.add.reduceat(alive.astype(np.int64), ends - lengths)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and the place where each text's ids begin (one more than texts)."""
        if len(self.place) > self.limit:
            self.forget()
        place, places = self.place, []
        place.fresh = []
        for text in texts:
            tokens = []
            for k, part in enumerate(self.split.split(text) if self.split else [text]):
                tokens += [part] if k % 2 else self.cut.findall(part)
            places.append(np.fromiter(map(place.__getitem__, tokens), np.int64, len(tokens)))
        if place.fresh:
            ids, counts = self.merge(place.fresh)
            self.ids = np.concatenate((self.ids, ids.astype(np.int32)))
            self.starts = np.concatenate((self.starts, self.starts[-1] + np.cumsum(counts)))
        ids = [runs(self.ids, self.starts[at], self.starts[at + 1] - self.starts[at]) for at in places]
        ends = np.cumsum([0, *map(len, ids)])
        return np.concatenate([np.zeros(0, np.int32), *ids]), ends


def slices(batch: pa.Array, letters: int = 4_000_000) -> Iterator[list[str]]:
    """The texts of a batch in groups of about ``letters`` characters; NULL counts as empty."""
    group, held = [], 0
    for text in batch:
        group.append(text.as_py() or "")
        held += len(group[-1])
        if held >= letters:
            yield group
            group, held = [], 0
    if group:
        yield group


def encode(text: str | Column, tokenizer: str) -> Column:
    """Token ids (array<int>) of a text column; ``tokenizer`` is the content of a byte-level BPE file.

    Added tokens that occur in a text become their own id. NULL and empty
    texts give an empty array.
    """
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = PairIndexEncoder(vocabulary(tokenizer))
        for batch in batches:
            parts = []
            for texts in slices(batch):
                values, starts = encoder.encode(texts)
                parts.append(pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(values, pa.int32())))
            yield pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))

    return F.arrow_udf(ids, "array<int>")(text)


def decode(ids: str | Column, tokenizer: str) -> Column:
    """Text of an array of token ids; bytes that are no UTF-8 become U+FFFD, and NULL stays NULL."""
    def texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        words = vocabulary(tokenizer)
        for batch in batches:
            found = []
            for row in batch:
                ids = row.values.to_numpy() if row.is_valid else None
                found.append(None if ids is None else runs(words.bytes, words.starts[ids], words.sizes[ids]).tobytes()
                             .decode("utf-8", "replace"))
            yield pa.array(found, pa.string())

    return F.arrow_udf(texts, "string")(ids)

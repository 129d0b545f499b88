"""Stretches in which a text repeats itself with a fixed period, and texts without those repeats.

A run of period q contains, near its start, a block that comes again q words
later. At each dyadic scale, blocks of eight words are compared with the windows
that follow them at the distances of that scale. The comparison is a convolution:
the sum of squared differences between a block and every place of a window is
computed exactly by a number-theoretic transform, and is 0 where the block occurs.
Each such distance is then extended over all words that repeat at it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from cartwheel.llm.byte_bpe import slices

BLOCK, SIZE = 8, 64
REACH = SIZE - BLOCK + 1
# A prime with roots of unity of order 64. Words count as values below 957, so that
# a block's squared differences add up to less than the prime and stay exact.
PRIME, ROOT, VALUES = 7_340_033, pow(3, 7_340_032 // SIZE, 7_340_033), 957
LEAST_LENGTH, LEAST_PERIODS = 24, 3

RUNS = "struct<runs:array<struct<start:bigint,length:bigint,period:bigint>>,collapsed:string>"


def powers(rows: int, columns: int, root: int, scale: int = 1) -> np.ndarray:
    return np.array([[pow(root, i * k, PRIME) * scale % PRIME for k in range(columns)] for i in range(rows)], float)


FORWARD = powers(SIZE, SIZE, ROOT)
MIRRORED = powers(BLOCK, SIZE, pow(ROOT, -1, PRIME))
BACK = powers(SIZE, REACH, pow(ROOT, -1, PRIME), pow(SIZE, -1, PRIME))


def reduced(values: np.ndarray) -> np.ndarray:
    """Whole numbers below 2**52 modulo the prime; exact in double precision."""
    return values - PRIME * np.floor(values / PRIME)


def occurrences(values: np.ndarray, blocks: np.ndarray, low: int, high: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Blocks and the distances from ``low`` up to ``high`` at which they occur again, in portions."""
    places = np.lib.stride_tricks.sliding_window_view(np.pad(values, (0, high + SIZE)), SIZE)
    squares = np.cumsum(np.pad(values, (1, high + SIZE + BLOCK)) ** 2)
    squares = squares[BLOCK:] - squares[:-BLOCK]
    offsets = np.arange(low, high, REACH)
    portion = max(1, 8192 // len(offsets))
    for first in range(0, len(blocks), portion):
        own = blocks[first : first + portion]
        spectrum = reduced(places[own, :BLOCK] @ MIRRORED)
        for skipped in range(0, len(offsets), 8192):
            ahead = offsets[skipped : skipped + 8192]
            at = (own[:, None] + ahead).ravel()
            # Stacks of 64 windows keep each matrix product small, and so in this thread.
            windows = np.zeros((-(-len(at) // SIZE), SIZE, SIZE))
            windows.reshape(-1, SIZE)[: len(at)] = places[at]
            product = reduced(windows @ FORWARD).reshape(-1, SIZE)
            product[: len(at)] *= np.repeat(spectrum, len(ahead), axis=0)
            common = reduced(reduced(product).reshape(-1, SIZE, SIZE) @ BACK).reshape(-1, REACH)[: len(at)]
            differences = np.repeat(squares[own], len(ahead))[:, None] + squares[at[:, None] + np.arange(REACH)] - 2 * common
            row, column = np.nonzero(differences == 0)
            distance = at[row] + column - own[row // len(ahead)]
            inside = distance < high
            yield own[row // len(ahead)][inside], distance[inside]


def repeated_from(codes: np.ndarray, at: int, period: int) -> int:
    """First place from ``at`` on whose word differs from the one a period later."""
    step, last = SIZE, len(codes) - period
    while at < last:
        end = min(at + step, last)
        differs = codes[at:end] != codes[at + period : end + period]
        if differs.any():
            return at + int(differs.argmax())
        at, step = end, 2 * step
    return last


def find_runs(codes: np.ndarray, sizes: np.ndarray) -> dict[tuple[int, int], int]:
    """Period by (start, end) of every run in texts of the given ``sizes``, which lie in ``codes`` one after another.

    Each text is followed by a code that occurs nowhere else.
    """
    found: dict[tuple[int, int], int] = {}
    values = np.where(codes < 0, 0, codes % VALUES).astype(float)
    backwards = codes[::-1]
    length = np.repeat(sizes, sizes + 1)
    end = np.repeat(np.cumsum(sizes + 1), sizes + 1) - 1
    period, until = np.ones(len(codes), np.int64), np.zeros(len(codes), np.int64)
    low, high = 1, 2 * BLOCK
    while len(sizes) and max(LEAST_LENGTH, LEAST_PERIODS * low) <= sizes.max():
        spacing = max(low, BLOCK)
        blocks = np.arange(0, len(codes), spacing)
        blocks = blocks[(length[blocks] >= max(LEAST_LENGTH, LEAST_PERIODS * low)) & (blocks + low + BLOCK <= end[blocks])]
        seeds = []
        for at, distance in occurrences(values, blocks, low, high):
            # The first block in a run is followed by at least this many words that repeat.
            sure = np.maximum(LEAST_LENGTH, LEAST_PERIODS * distance) - distance - spacing
            fits = (until[at] < at + distance + BLOCK) | (distance % period[at] != 0)
            fits &= at + sure + distance < len(codes)
            at, distance, sure = at[fits], distance[fits], sure[fits]
            for part in range(5):
                same = codes[at + sure * part // 4] == codes[at + sure * part // 4 + distance]
                at, distance, sure = at[same], distance[same], sure[same]
            seeds.append(np.stack((distance, at)))
        distances, places = np.concatenate(seeds or [np.zeros((2, 0), np.int64)], axis=1)
        for k in np.lexsort((places, distances)).tolist():
            at, q = int(places[k]), int(distances[k])
            if until[at] >= at + q + BLOCK and q % period[at] == 0:
                continue  # a multiple of the period of a run found before
            stop = repeated_from(codes, at, q) + q
            start = len(codes) - q - repeated_from(backwards, len(codes) - q - at, q)
            if stop - start >= max(LEAST_LENGTH, LEAST_PERIODS * q) and (start, stop) not in found:
                found[start, stop] = q
                period[start:stop], until[start:stop] = q, stop
        low, high = high, 2 * high
    return found


class Numbers(dict):
    """A number for every distinct word."""

    def __missing__(self, word: bytes) -> int:
        value = self[word] = len(self)
        return value


def periodic_runs(text: str | Column) -> Column:
    """``runs`` of a text and the text ``collapsed`` to the first period of each run.

    A run is a stretch of words (maximal runs of characters other than ASCII white
    space) in which each word equals the one a period later, for the smallest such
    period; it has at least 24 words and three periods, and cannot be extended.
    Runs are ordered by ``start`` and period, and count words from 0. ``collapsed``
    joins the remaining words by single spaces. NULL and empty texts have no runs
    and collapse to an empty text; texts of any length are searched whole.
    """
    def of(texts: list[str]) -> tuple[list, list]:
        numbers, words = Numbers(), [text.encode().split() for text in texts]
        sizes = np.array([len(own) for own in words])
        codes = np.concatenate([np.append(np.fromiter(map(numbers.__getitem__, own), np.int64, len(own)), -1 - k)
                                for k, own in enumerate(words)])
        starts = np.cumsum(sizes + 1) - sizes - 1
        runs, kept = [[] for _ in texts], [None] * len(texts)
        for (start, stop), period in find_runs(codes, sizes).items():
            k = int(np.searchsorted(starts, start, "right")) - 1
            if kept[k] is None:
                kept[k] = np.ones(sizes[k], bool)
            start, stop = start - int(starts[k]), stop - int(starts[k])
            runs[k].append({"start": start, "length": stop - start, "period": period})
            kept[k][start + period : stop] = False
        for own in runs:
            own.sort(key=lambda run: (run["start"], run["period"]))
        return runs, [b" ".join(own if keep is None else compress(own, keep)).decode() for own, keep in zip(words, kept)]

    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
        for batch in batches:
            runs, collapsed = [], []
            for texts in slices(batch, letters=1_000_000):
                found = of(texts)
                runs += found[0]
                collapsed += found[1]
            yield pa.StructArray.from_arrays([pa.array(runs, pa.list_(run)), pa.array(collapsed, pa.string())],
                                             ["runs", "collapsed"])

    return F.arrow_udf(search, RUNS)(text)

"""A compressed full-text index over word sequences, searched backwards.

The Burrows-Wheeler transform of the indexed words lies in a wavelet matrix: one
packed bit vector per bit of a word's number, with a running count for every 64
bits. A search narrows a range of sorted suffixes word by word from the right.
"""

from __future__ import annotations

import numpy as np


def ranked(first: np.ndarray, second: np.ndarray | None = None) -> np.ndarray:
    """Dense ranks of the values, or of the pairs."""
    keys = first if second is None else first * (int(second.max(initial=0)) + 1) + second
    return np.unique(keys, return_inverse=True)[1].astype(np.int64)


def ahead(ranks: np.ndarray, steps: int) -> np.ndarray:
    """The rank found ``steps`` places later, one higher; 0 past the end."""
    out = np.zeros(len(ranks), np.int64)
    out[: max(0, len(ranks) - steps)] = ranks[steps:] + 1
    return out


class WaveletMatrix:
    def __init__(self, symbols: np.ndarray, alphabet: int):
        self.levels = []
        for level in reversed(range(max(1, int(alphabet - 1).bit_length()))):
            bit = (symbols >> level) & 1 == 1
            packed = np.packbits(np.pad(bit, (0, 64 - len(bit) % 64)), bitorder="little").view("<u8")
            counts = np.concatenate(([0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)))
            self.levels.append((level, packed, counts, len(bit) - int(counts[-1])))
            symbols = np.concatenate((symbols[~bit], symbols[bit]))
        self.order = symbols  # equal symbols lie together in the end

    def follow(self, symbols: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Where the prefix up to each place ends among the occurrences of the symbol on the lowest level."""
        for level, packed, counts, zeros in self.levels:
            word = places >> 6
            below = (np.uint64(1) << (places & 63).astype(np.uint64)) - np.uint64(1)
            ones = counts[word] + np.bitwise_count(packed[word] & below)
            places = np.where((symbols >> level) & 1 == 1, zeros + ones, places - ones)
        return places


class WordIndex:
    """Finds windows of ``width`` words in passages, each with an owner number; width is from 9 to 16."""

    def __init__(self, words: np.ndarray, sizes: np.ndarray, owners: np.ndarray, width: int):
        """``words`` are the passages in a row (unsigned integers), ``sizes`` their lengths."""
        ends = np.cumsum(sizes + 1)
        text = np.zeros(int(ends[-1]) if len(ends) else 0, np.int64)  # 0 ends a passage
        inside = np.ones(len(text), bool)
        inside[ends - 1] = False
        text[inside] = ranked(words) + 1
        self.text, self.ends, self.width = text, ends - 1, width

        ranks = text
        for step in (1, 2, 4):
            ranks = ranked(ranks, ahead(ranks, step))
        windows = ranked(ranks, ahead(ranks, width - 8))
        suffixes = np.argsort(windows, kind="stable")
        windows = windows[suffixes]
        new = np.flatnonzero(np.r_[True, windows[1:] != windows[:-1]])
        owner = np.repeat(owners, sizes + 1)[suffixes]
        self.least = np.minimum.reduceat(owner, new)
        self.group = windows
        self.bounds = np.append(new, len(text))

        before = text[suffixes - 1]
        alphabet = int(text.max(initial=0)) + 1
        self.matrix = WaveletMatrix(before, alphabet)
        counts = np.bincount(text, minlength=alphabet)
        place = np.zeros(alphabet, np.int64)
        order = self.matrix.order
        starts = np.flatnonzero(np.r_[True, order[1:] != order[:-1]])
        place[order[starts]] = starts
        self.shift = np.cumsum(counts) - counts - place

    def extend(self, low: np.ndarray, high: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ranges of the suffixes that begin with the word and go on as those of the given ranges."""
        both = self.matrix.follow(np.concatenate((words, words)), np.concatenate((low, high)))
        shift = self.shift[words]
        return both[: len(low)] + shift, both[len(low) :] + shift

    def least_owners(self, passages: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Matching statistics at ``width`` of indexed passages, read from the right.

        Returns, for every window, its place in the words of all passages in
        a row, and the least owner of a passage that has the same window.
        """
        low, high = np.zeros(len(passages), np.int64), np.full(len(passages), len(self.text))
        ends, begins = self.ends[passages], np.cumsum(sizes) - sizes
        places, owners = [], []
        for step in range(1, int(sizes.max(initial=0)) + 1):
            on = sizes >= step
            if not on.all():
                passages, sizes, low, high, ends, begins = (x[on] for x in (passages, sizes, low, high, ends, begins))
            low, high = self.extend(low, high, self.text[ends - step])
            if step >= self.width:  # let go of the word on the right: widen to all that share the window
                group = self.group[low]
                low, high = self.bounds[group], self.bounds[group + 1]
                places.append(begins + sizes - step)
                owners.append(self.least[group])
        none = np.zeros(0, np.int64)
        return np.concatenate([none, *places]), np.concatenate([none, *owners])

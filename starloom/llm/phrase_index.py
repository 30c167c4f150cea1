"""A full-text index over word numbers: find all places of many phrases at once."""

from __future__ import annotations

import numpy as np

from starloom.llm.token_store import WaveletMatrix

#: One position in so many is stored; the others are a few steps away.
SAMPLING = 8


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Positions in the order of the suffixes that start there.

    Each 0 ends a run of words and differs from every other 0, so comparisons
    stop at the end of a run.  Sorted prefixes double in length each round.
    """
    ends = symbols == 0
    ranks = np.where(ends, np.cumsum(ends) - 1, symbols + int(ends.sum())).astype(np.int64)
    step = 1
    order = np.argsort(ranks, kind="stable")
    while True:
        ordered = ranks[order]
        fresh = np.concatenate([[False], ordered[1:] != ordered[:-1]])
        ranks[order] = np.cumsum(fresh)
        if int(fresh.sum()) + 1 >= len(symbols):
            return order
        following = np.zeros(len(symbols), np.int64)
        following[:-step] = ranks[step:]
        ranks = ranks * len(symbols) + following
        order = np.argsort(ranks, kind="stable")
        step *= 2


class PhraseIndex:
    """An FM-index: the word before each sorted suffix, in a wavelet matrix.

    ``symbols`` are word numbers from 1, in runs that each end with a 0.
    """

    def __init__(self, symbols: np.ndarray):
        suffixes = suffix_array(symbols)
        before = symbols[suffixes - 1]
        self.matrix = WaveletMatrix.build(before.astype(np.uint32), int(symbols.max()).bit_length())
        counts = np.bincount(symbols)
        self.first_rows = np.cumsum(counts) - counts
        self.sampled = (suffixes % SAMPLING == 0) | (before == 0)
        self.sample_numbers = np.cumsum(self.sampled) - 1
        self.positions = suffixes[self.sampled]

    def _rows_before(self, symbols: np.ndarray, rows: np.ndarray) -> np.ndarray:
        return self.first_rows[symbols] + self.matrix.count(symbols, rows)

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(phrase number, position) of every occurrence.  Phrases are rows of
        word numbers, the first ``lengths`` of each row counting; the search
        extends them from their last word to the first."""
        low = np.zeros(len(phrases), np.int64)
        high = np.full(len(phrases), self.matrix.length)
        for step in range(phrases.shape[1]):
            open_ones = np.flatnonzero((lengths > step) & (high > low))
            words = phrases[open_ones, lengths[open_ones] - 1 - step]
            known = words < len(self.first_rows)
            high[open_ones[~known]] = 0
            open_ones, words = open_ones[known], words[known]
            low[open_ones] = self._rows_before(words, low[open_ones])
            high[open_ones] = self._rows_before(words, high[open_ones])
        counts = np.maximum(high - low, 0)
        numbers = np.repeat(np.arange(len(phrases)), counts)
        rows = np.arange(len(numbers)) - np.repeat(np.cumsum(counts) - counts, counts) + low[numbers]
        return numbers, self._locate(rows)

    def _locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of rows: step to the word before until one is stored."""
        steps, rows = np.zeros(len(rows), np.int64), rows.copy()
        walking = np.flatnonzero(~self.sampled[rows])
        while len(walking):
            words = self.matrix.at(rows[walking])
            rows[walking] = self._rows_before(words, rows[walking])
            steps[walking] += 1
            walking = walking[~self.sampled[rows[walking]]]
        return self.positions[self.sample_numbers[rows]] + steps

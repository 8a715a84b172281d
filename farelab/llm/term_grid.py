"""A K2-treap over a grid of terms and documents.

The grid has a row for each term, a column for each document, and in each cell
how much the term weighs in the document. The grid is cut into quarters again
and again; only quarters with a cell are kept, each with the largest weight in
it. For a range of documents, the sum of its terms' largest weights bounds the
score of every document in the range, so a search can open the most promising
ranges first and leave all those whose bound is too low.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass
from itertools import count

import numpy as np

#: Ranges of documents that are opened together.
_AT_ONCE = 128


@dataclass
class Level:
    """The squares of one size, and behind them an empty one."""

    quarters: np.ndarray  #: four for each square: where they are on the next level, at its empty square if they have no cell
    peaks: np.ndarray  #: the largest weight in each square of the next level, and 0 for the empty one


def _spread(numbers: np.ndarray, bits: int) -> np.ndarray:
    """The bits of each number with a free bit before each of them."""
    out = np.zeros(len(numbers), dtype=np.int64)
    for k in range(bits):
        out |= (numbers >> k & 1) << 2 * k
    return out


class TermGrid:
    """Weights of terms in documents; both are numbered from 0, and all weights are above 0."""

    def __init__(self, terms: np.ndarray, documents: np.ndarray, weights: np.ndarray) -> None:
        self.depth = max(1, int(max(terms.max(initial=0), documents.max(initial=0))).bit_length())
        code = _spread(terms, self.depth) << 1 | _spread(documents, self.depth)
        order = np.argsort(code)
        code, peaks = code[order], np.append(weights[order], 0)
        del order
        self.levels: list[Level] = []
        for _ in range(self.depth if len(code) else 0):
            starts = np.diff(code >> 2, prepend=-1) != 0
            first = np.flatnonzero(starts)
            quarters = np.full(4 * len(first) + 4, len(code), dtype=np.int32)
            quarters[4 * np.cumsum(starts) - 4 + (code & 3)] = np.arange(len(code), dtype=np.int32)
            self.levels.insert(0, Level(quarters, peaks))
            code, peaks = code[first] >> 2, np.append(np.maximum.reduceat(peaks, first), 0)

    def best(self, terms: np.ndarray, factors: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray]:
        """The documents with the `top` highest sums of factor * weight over the terms, and these sums.

        Only sums above 0 count. Of equal sums the one with the smaller number
        comes first. Terms must differ, and factors must not be below 0.
        """
        documents, scores = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        inside = terms < 1 << self.depth
        terms, factors = terms[inside], factors[inside]
        if not self.levels or not len(terms):
            return documents, scores
        number = count()
        # Ranges of one size, best first: their bound, their numbers, and each term's square in them.
        waiting = [(0, next(number), 0, np.zeros(1, dtype=np.int64), np.zeros((1, len(terms)), dtype=np.int64))]
        while waiting:
            bound, _, depth, ranges, squares = heapq.heappop(waiting)
            if len(scores) == top and -bound < scores[-1]:
                break
            level, below = self.levels[depth], self.depth - depth - 1
            half = 4 * squares + ((terms >> below & 1) << 1)
            squares = level.quarters[np.concatenate([half, half + 1])]
            ranges = np.concatenate([2 * ranges, 2 * ranges + 1])
            bounds = level.peaks[squares] @ factors
            open_ = bounds > 0
            if len(scores) == top:
                open_ &= (bounds > scores[-1]) | ((bounds == scores[-1]) & (ranges << below < documents[-1]))
            order = np.flatnonzero(open_)
            order = order[np.lexsort((ranges[order], -bounds[order]))]
            if below:
                for low in range(0, len(order), _AT_ONCE):
                    own = order[low : low + _AT_ONCE]
                    heapq.heappush(waiting, (-int(bounds[own[0]]), next(number), depth + 1, ranges[own], squares[own]))
            else:
                documents, scores = np.append(documents, ranges[order]), np.append(scores, bounds[order])
                order = np.lexsort((documents, -scores))[:top]
                documents, scores = documents[order], scores[order]
        return documents, scores

"""Hashes of words and of runs of k words, for many texts at once.

Words are the runs of bytes between ASCII white space after lower-casing A-Z.
A word's hash is a polynomial over its bytes, computed for all words of a
buffer in a few numpy passes, so there is no Python loop over words. All
hashes are 64 bits wide; two different shingles of the corpus that are ever
compared collide with a chance of about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: Bytes of text that are hashed at a time; bounds the memory of a task.
PIECE_BYTES = 1 << 20

_WHITE = np.zeros(256, dtype=bool)
_WHITE[[9, 10, 11, 12, 13, 32]] = True
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _Powers:
    """Powers of the polynomial's base and of its inverse, grown as needed."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(0, dtype=np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            for name, base in (("up", _BASE), ("down", _INVERSE)):
                factors = np.full(n, base, dtype=np.uint64)
                factors[0] = 1
                setattr(self, name, np.multiply.accumulate(factors))
        return self.up, self.down


_POWERS = _Powers()


def _hash_buffer(buffer: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The hash and the first byte's place of every word of a buffer."""
    data = np.frombuffer(buffer, dtype=np.uint8)
    inside = np.zeros(len(data) + 2, dtype=np.int8)
    inside[1:-1] = ~_WHITE[data]
    edges = np.flatnonzero(np.diff(inside))
    if not len(edges):
        return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
    starts = edges[::2]
    up, down = _POWERS.upto(len(data))
    terms = np.empty(len(data) + 1, dtype=np.uint64)
    np.multiply(data, up[: len(data)], out=terms[:-1], dtype=np.uint64, casting="unsafe")
    terms[-1] = 0
    sums = np.add.reduceat(terms, edges)[::2]
    lengths = (edges[1::2] - starts).astype(np.uint64)
    return mix(sums * down[starts] + lengths), starts


def _word_hashes(text: bytes) -> np.ndarray:
    """Hashes of one text's words, a piece at a time, cut at white space."""
    out, at = [], 0
    while at < len(text):
        end = at + PIECE_BYTES
        while end < len(text) and not _WHITE[text[end]]:
            end += 1
        out.append(_hash_buffer(text[at:end])[0])
        at = end
    return np.concatenate(out) if out else np.zeros(0, dtype=np.uint64)


def word_hashes(texts: list[str | None]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Word hashes of all texts, in groups of about `PIECE_BYTES`.

    Yields the number of the group's first text, the hashes of its words in
    order, and where each of its texts starts and ends among them.
    """
    first, group, size = 0, [], 0
    for i, text in enumerate([*texts, None]):
        raw = (text or "").encode("utf-8", "replace").lower()
        if group and (i == len(texts) or size + len(raw) > PIECE_BYTES):
            if len(group) == 1:
                hashes = _word_hashes(group[0])
                bounds = np.array([0, len(hashes)])
            else:
                hashes, starts = _hash_buffer(b" ".join(group))
                text_starts = np.cumsum([0, *(len(x) + 1 for x in group)])
                bounds = np.searchsorted(starts, text_starts)
            yield first, hashes, bounds
            first, group, size = i, [], 0
        group.append(raw)
        size += len(raw)


def shingle_sets(texts: list[str | None], words: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The distinct shingles of each text, sorted within the text.

    A text with fewer words than a shingle has its whole sequence as its only
    shingle; a text without words has none. Yields, for groups of texts, the
    first text's number, the shingles, and each text's bounds among them.
    """
    for first, hashes, bounds in word_hashes(texts):
        counts = np.diff(bounds)
        runs = hashes[: max(0, len(hashes) - words + 1)].copy()
        for k in range(1, words):
            runs = mix(runs) + hashes[k : k + len(runs)]
        owner = np.repeat(np.arange(len(counts)), counts)
        place = np.arange(len(hashes)) - bounds[owner]
        whole = place[: len(runs)] <= (counts[owner] - words)[: len(runs)]
        short = np.flatnonzero((counts > 0) & (counts < words))
        sizes = np.where(counts < words, counts > 0, counts - words + 1)
        ends = np.cumsum(sizes)
        values = np.empty(ends[-1], dtype=np.uint64)
        is_short = np.zeros(len(values), dtype=bool)
        is_short[ends[short] - 1] = True
        values[~is_short] = mix(runs[whole])
        if len(short):
            only = np.zeros(len(short), dtype=np.uint64)
            for k in range(words - 1):
                has = counts[short] > k
                only[has] = mix(only[has] + np.uint64(k + 1)) + hashes[bounds[short[has]] + k]
            values[is_short] = mix(only ^ np.uint64(_BASE))
        fresh = np.ones(len(values), dtype=bool)
        for start, end in zip(ends - sizes, ends):
            values[start:end].sort()
        fresh[1:] = values[1:] != values[:-1]
        fresh[(ends - sizes)[sizes > 0]] = True
        kept = np.concatenate([[0], np.cumsum(fresh)])
        yield first, values[fresh], kept[np.concatenate([[0], ends])]

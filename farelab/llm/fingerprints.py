"""Document fingerprints by one-permutation MinHash.

Each word shingle is hashed once; the high bits of the hash choose a bin and
the bin keeps the least of its hashes. An empty bin takes the value of a full
one that a fixed sequence of random bins leads to (optimal densification), so
sets that agree also agree in what they borrow. Only a few low-order bits of
each bin are stored; chance agreements of these bits are taken out of the
likeness.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelab.llm.shingles import mix, word_hashes
from farelab.llm.store import stored

#: Bins of a fingerprint, low-order bits kept of each, and words of a shingle.
BINS, BITS, WORDS = 256, 4, 5


def _probes() -> np.ndarray:
    """For each bin, the bins to borrow from, in order: every other bin comes up at last."""
    rng = np.random.default_rng(11)
    return np.stack([rng.permutation(BINS) for _ in range(BINS)], axis=1)


_PROBES = _probes()


def shingle_hashes(hashes: np.ndarray, bounds: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's shingles and the text's number; short texts are one shingle."""
    counts = np.diff(bounds)
    padded = np.concatenate([hashes, np.zeros(words, dtype=np.uint64)])
    owner = np.repeat(np.arange(len(counts)), counts)
    place = np.arange(len(hashes)) - bounds[owner]
    first = (place == 0) | (place <= counts[owner] - words)
    at, owner, left = np.flatnonzero(first), owner[first], (counts[owner] - place)[first]
    joined = np.zeros(len(at), dtype=np.uint64)
    short = left < words
    for k in range(words):
        part = padded[at + k]
        if short.any():
            part = np.where(left > k, part, np.uint64(k))
        joined = mix(joined) + part
    return mix(joined), owner


def fingerprints(texts: list[str | None]) -> list[bytes]:
    """The packed fingerprint of each text; empty for a text without words."""
    packed: list[bytes] = []
    for _, hashes, bounds in word_hashes(texts):
        sets = len(bounds) - 1
        values, owner = shingle_hashes(hashes, bounds, WORDS)
        least = np.full(sets * BINS, np.iinfo(np.uint64).max, dtype=np.uint64)
        bins = (values >> np.uint64(56)).astype(np.int64)
        np.minimum.at(least, owner * BINS + bins, (values << np.uint64(8)) >> np.uint64(1))
        least = least.reshape(sets, BINS)
        full = least != np.iinfo(np.uint64).max
        some = full.any(axis=1)
        filled, open_ = least.copy(), ~full & some[:, None]
        for probe in _PROBES:
            row, column = np.nonzero(open_)
            if not len(row):
                break
            hit = full[row, probe[column]]
            filled[row[hit], column[hit]] = least[row[hit], probe[column[hit]]]
            open_[row[hit], column[hit]] = False
        low = (mix(filled) & np.uint64((1 << BITS) - 1)).astype(np.uint8)
        both = (low[:, ::2] << BITS) | low[:, 1::2]
        packed += [row.tobytes() if has else b"" for row, has in zip(both, some)]
    return packed


def likeness(a: bytes, b: bytes) -> float:
    """The estimated share of common shingles, from 0 to 1, without chance agreements."""
    if not a or not b:
        return float(a == b)
    differ = np.frombuffer(a, dtype=np.uint8) ^ np.frombuffer(b, dtype=np.uint8)
    same = np.count_nonzero(differ & 15 == 0) + np.count_nonzero(differ >> 4 == 0)
    chance = 1 / (1 << BITS)
    return max(0.0, (same / BINS - chance) / (1 - chance))


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """The fingerprint of each text. Takes doc_id and text; returns doc_id and fingerprint (binary)."""

    def fill(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"].array, "fingerprint": fingerprints(batch["text"].tolist())})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(
        fill, "doc_id long, fingerprint binary"
    )


def _compared(ids: list, texts: list[str]) -> pd.DataFrame:
    """Compare each text but the last with the one behind it."""
    edited = []
    for text, following in zip(texts, texts[1:]):
        half = len(text) // 2
        edited.append(text[: len(text) - half] + following[:half])
    prints, found = fingerprints(texts), fingerprints(edited)
    rows = pd.DataFrame(
        {
            "doc_id": pd.array([None if pd.isna(i) else i for i in ids[:-1]], dtype="Int64"),
            "n_chars": [len(t) for t in texts[:-1]],
            "edited_sha256": pd.Series(
                [hashlib.sha256(t.encode("utf-8", "replace")).hexdigest() for t in edited], dtype=object
            ),
            "fingerprint": prints[:-1],
            "edited_fingerprint": found,
            "near_edited": [likeness(p, q) for p, q in zip(prints, found)],
            "near_next": [likeness(p, q) for p, q in zip(prints, prints[1:])],
        }
    )
    return rows.assign(part=0, edge=0, text=None)


def _edge(doc_id: int | None, text: str, part: int, edge: int) -> pd.DataFrame:
    row = dict.fromkeys(c.split()[0] for c in _COMPARED.split(", "))
    row |= {"doc_id": None if pd.isna(doc_id) else doc_id, "text": text, "part": part, "edge": edge}
    return pd.DataFrame([row], dtype=object)


_FIRST, _LAST = 1, 2
_COMPARED = (
    "doc_id long, n_chars long, edited_sha256 string, fingerprint binary, edited_fingerprint binary, "
    "near_edited double, near_next double, part int, edge int, text string"
)


def _compare_sorted(batches: Iterator[pd.DataFrame], texts: int = 1000) -> Iterator[pd.DataFrame]:
    """Compare neighbours within a task; its first and last text go on to be joined with other tasks'."""
    part = TaskContext.get().partitionId()
    ids: list = []
    held: list[str] = []
    for batch in batches:
        for low in range(0, len(batch), texts):
            rows = batch.iloc[low : low + texts]
            if not held and len(rows):
                yield _edge(rows["doc_id"].iat[0], rows["text"].iat[0], part, _FIRST)
            ids, held = ids[-1:] + rows["doc_id"].tolist(), held[-1:] + rows["text"].tolist()
            if len(held) > 1:
                yield _compared(ids, held)
    if held:
        yield _edge(ids[-1], held[-1], part, _LAST)


def _compare_edges(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Compare each task's last text with the next task's first, and the very last with the very first."""
    start = last = None
    for batch in batches:
        for doc_id, text, edge in zip(batch["doc_id"], batch["text"], batch["edge"]):
            if edge == _LAST:
                last = (doc_id, text)
            elif last is None:
                start = (doc_id, text)
            else:
                yield _compared([last[0], doc_id], [last[1], text])
    if last:
        yield _compared([last[0], start[0]], [last[1], start[1]])


def edit_robustness(docs: DataFrame) -> DataFrame:
    """How the fingerprint of each text stands an edit, and how near the next document is.

    The edited text has its last half replaced by the start of the document
    with the next doc_id (after the last: of the first). Takes doc_id (long)
    and text (null: empty); other columns are ignored. Returns one row per
    input row: doc_id, n_chars, edited_sha256, fingerprint and
    edited_fingerprint (hexadecimal; empty if there is no word), near_edited
    and near_next (likeness of the text's fingerprint to the other two).

    Null ids come first, and rows with equal ids follow each other in an order
    of their texts. An empty table gives no rows; a single document follows
    itself. All texts are shuffled once, into the order of their ids. Only the
    first and the last text of each task meet in one further task.
    """
    text = F.coalesce("text", F.lit(""))
    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text")).orderBy(
        "doc_id", F.xxhash64("text")
    )
    compared = stored(ordered.mapInPandas(_compare_sorted, _COMPARED), "compared_documents")
    edges = compared.where("edge > 0").coalesce(1).sortWithinPartitions("part", "edge")
    return (
        compared.where("edge = 0")
        .unionByName(edges.mapInPandas(_compare_edges, _COMPARED))
        .select(
            "doc_id",
            "n_chars",
            "edited_sha256",
            F.lower(F.hex("fingerprint")).alias("fingerprint"),
            F.lower(F.hex("edited_fingerprint")).alias("edited_fingerprint"),
            "near_edited",
            "near_next",
        )
    )

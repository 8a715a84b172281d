"""Find the documents that share the rarest and most frequent words with given texts.

Documents are indexed in blocks, each by one task and without shuffling texts.
Every block answers all items from a grid of its own (`term_grid`), and an
item's best documents over all blocks are its result.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelab.llm.store import stored
from farelab.llm.term_grid import TermGrid

#: Items that are searched for together, and entries and documents of a block.
ITEMS_AT_ONCE, BLOCK_ENTRIES, BLOCK_DOCS = 2000, 1 << 20, 1 << 16
_PIECE_BYTES = 1 << 20
#: What each byte of a UTF-8 text becomes: digits, letters in lower case and all outside ASCII stay, the rest are gaps.
_IN_TERMS = b"0123456789abcdefghijklmnopqrstuvwxyz" + bytes(range(128, 256))
_TERMS_AND_GAPS = bytes(b if b in _IN_TERMS else ord(" ") for b in bytes(range(256)).lower())

_BLOCK = "doc_ids binary, lengths binary, terms binary, documents binary, times binary"


def count_terms(text: str | None, numbers: dict[bytes, int] | None = None) -> Counter:
    """How often each term is in a text; given `numbers`, how often each number's term is, and at None all others."""
    data, found, at = (text or "").encode("utf-8", "replace").translate(_TERMS_AND_GAPS), Counter(), 0
    while at < len(data):
        gap = data.find(b" ", at + _PIECE_BYTES)
        end = gap if gap >= 0 else len(data)
        terms = data[at:end].split()
        found.update(terms if numbers is None else map(numbers.get, terms))
        at = end
    return found


@dataclass
class _Block:
    """Documents that wait to be written, and where the terms searched for are in them."""

    ids: list = field(default_factory=list)
    lengths: list = field(default_factory=list)
    terms: list = field(default_factory=list)
    documents: list = field(default_factory=list)
    times: list = field(default_factory=list)

    def row(self) -> pd.DataFrame:
        # Documents are numbered by their ids, those without one last, so that ties need no ids.
        has_id = np.array([i is not None for i in self.ids])
        ids = np.array([i or 0 for i in self.ids], dtype="<i8")
        order = np.lexsort((ids, ~has_id))
        number = np.empty(len(order), dtype="<i4")
        number[order] = np.arange(len(order))
        columns = {
            "doc_ids": ids[order][: has_id.sum()],
            "lengths": np.array(self.lengths, dtype="<i8")[order],
            "terms": np.array(self.terms, dtype="<i4"),
            "documents": number[np.array(self.documents, dtype=np.int64)],
            "times": np.array(self.times, dtype="<i4"),
        }
        return pd.DataFrame({name: [column.tobytes()] for name, column in columns.items()})


def _indexed(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """Blocks of documents: their ids and lengths, and in which of them the numbered terms are how often."""

    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        block = _Block()
        for batch in batches:
            for doc_id, has_id, text in batch.itertuples(index=False):
                found = count_terms(text, numbers)
                block.lengths.append(found.total())
                found.pop(None, None)
                block.terms.extend(found.keys())
                block.documents.extend(repeat(len(block.ids), len(found)))
                block.times.extend(found.values())
                block.ids.append(doc_id if has_id else None)
                if len(block.terms) >= BLOCK_ENTRIES or len(block.ids) >= BLOCK_DOCS:
                    yield block.row()
                    block = _Block()
        if block.ids:
            yield block.row()

    doc_id = F.col("doc_id").cast("long")
    return docs.select(F.coalesce(doc_id, F.lit(0)), doc_id.isNotNull(), "text").mapInPandas(index, _BLOCK)


def _statistics(blocks: DataFrame, terms: int) -> tuple[int, int, np.ndarray]:
    """The documents with a term, all their terms, and the documents with each numbered term."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                lengths = np.frombuffer(row.lengths, dtype="<i8")
                having = np.bincount(np.frombuffer(row.terms, dtype="<i4"), minlength=terms)
                numbers = np.append(np.arange(terms), [-1, -2])
                yield pd.DataFrame({"term": numbers, "n": np.append(having, [(lengths > 0).sum(), lengths.sum()])})

    rows = blocks.select("lengths", "terms").mapInPandas(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    found = {r["term"]: r["n"] for r in rows.collect()}  # one number for each term of the items at hand
    return found.get(-1, 0), found.get(-2, 0), np.array([found.get(t, 0) for t in range(terms)])


def _search_block(block, queries: list[tuple], documents: int, all_terms: int, top: int) -> pd.DataFrame:
    """A block's best documents for all items, whose terms and these terms' weights `queries` holds."""
    lengths = np.frombuffer(block.lengths, dtype="<i8").tolist()
    long = np.array([75 + 25 * n * documents // max(1, all_terms) for n in lengths], dtype=np.int64)
    terms, at, times = (
        np.frombuffer(x, dtype=t).astype(np.int64)
        for x, t in ((block.terms, "<i4"), (block.documents, "<i4"), (block.times, "<i4"))
    )
    grid = TermGrid(terms, at, 1_000_000_000 * times // (1000 * times + 12 * long[at]))
    ids = np.frombuffer(block.doc_ids, dtype="<i8")
    ids, no_id = np.append(ids, np.zeros(len(lengths) - len(ids), dtype="<i8")), np.arange(len(lengths)) >= len(ids)
    best, scores = zip(*(grid.best(own, factors, top) for own, factors in queries))
    item, best = np.repeat(np.arange(len(queries)), [len(b) for b in best]), np.concatenate(best)
    doc_ids = pd.arrays.IntegerArray(ids[best], no_id[best])
    return pd.DataFrame({"item": item, "doc_id": doc_ids, "score": np.concatenate(scores)})


def _search_some(docs: DataFrame, items: list[tuple], top: int) -> DataFrame:
    """The best documents for the items at hand, given as (item_id, text)."""
    wanted = [count_terms(text) for _, text in items]
    numbers = {term: i for i, term in enumerate(sorted(set().union(*wanted)))}
    blocks = stored(_indexed(docs, numbers), "term_blocks")
    documents, all_terms, having = _statistics(blocks, len(numbers))
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in having.tolist()], dtype=np.int64)
    queries = []
    for counted in wanted:
        own = np.array([numbers[t] for t in counted], dtype=np.int64)
        queries.append((own, weights[own] * np.array([*counted.values()], dtype=np.int64)))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for block in batch.itertuples(index=False):
                yield _search_block(block, queries, documents, all_terms, top)

    found = blocks.mapInPandas(search, "item int, doc_id long, score long")
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    best = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    ids = docs.sparkSession.createDataFrame([(i, item_id) for i, (item_id, _) in enumerate(items)], "item int, item_id long")
    return best.join(F.broadcast(ids), "item").select("item_id", "rank", "doc_id", "score")


def search_documents(docs: DataFrame, items: DataFrame, top: int = 20) -> DataFrame:
    """The `top` documents that match each item best: item_id, rank (from 1), doc_id and score.

    `docs` has doc_id and text, `items` item_id and text; other columns are
    ignored. Terms are runs of digits, letters and characters outside ASCII,
    with A-Z lower-cased. A term counts for more the fewer documents have it,
    the more often it is in the document and the shorter the document is; one
    that an item repeats counts as often. All of a score but the logarithm in
    a term's weight is whole-number arithmetic, so results never depend on how
    documents are dealt to tasks. Equal scores are ranked by doc_id.

    Documents that share no term with an item are no result, so an item may
    have fewer than `top`; one that is null or has no term has none. Repeated
    items count once; repeated documents are ranked side by side, and those
    without a doc_id after others of the same score. Empty tables give no rows.
    """
    spark = docs.sparkSession
    wanted = items.select(F.col("item_id").cast("long").alias("item_id"), "text").where("text is not null").distinct()
    slices = max(1, -(-wanted.count() // ITEMS_AT_ONCE))
    results = spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for k in range(slices):
        own = wanted.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(slices)) == k)
        own = sorted(map(tuple, own.collect()), key=repr)  # about ITEMS_AT_ONCE short rows
        if own:
            results = results.unionByName(_search_some(docs, own, top))
    return results

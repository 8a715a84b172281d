"""Pack tokenized documents into training sequences by the sum-of-squares rule.

Open sequences are told apart only by their gap, the room that they have left.
Each piece goes where the sum of the squared numbers of open sequences per gap
becomes smallest. This keeps many different gaps on offer and few sequences of
any one gap, so that later pieces tend to find a gap that they fill exactly.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from farelab.llm.memory import give_back, lean

#: Tokens of a sequence, and the id that ends each document.
SEQUENCE_TOKENS, END_ID = 2048, 0
#: Pieces that are packed together without their ids, and bytes of text that are packed together with them.
GROUP_PIECES, GROUP_BYTES = 100_000, 1 << 22
_CACHED_WORDS = 200_000


@cache
def tokenizer(path: str) -> Tokenizer:
    """The tokenizer of a file, loaded once in a worker."""
    return Tokenizer.from_file(path)


class TextEncoder:
    """Token ids of texts as little-endian 32-bit bytes, for a word-level BPE vocabulary.

    The tokenizer never joins characters across a blank or line end, so each
    stretch between them is encoded once and then looked up. Most stretches
    are plain words with marks behind them; these two parts go straight to the
    vocabulary's merges. All others take the tokenizer's whole path. The known
    stretches go with the encoder, so one encoder serves one task.
    """

    _plain = re.compile(r"([A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff]*)([!-&(-/:-;=?@*]*)")

    def __init__(self, tokenizer: Tokenizer) -> None:
        self.tokenizer = tokenizer
        self.known: dict[str, bytes] = {"": b""}
        letters = [*range(0xDF, 0xF7), *range(0xF8, 0x100)]
        byte_level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.byte_letters = {c: byte_level.pre_tokenize_str(chr(c))[0][0] for c in letters}

    def _part(self, part: str) -> bytes:
        found = self.known.get(part)
        if found is None:
            tokens = self.tokenizer.model.tokenize(part.translate(self.byte_letters))
            found = np.array([t.id for t in tokens], dtype="<u4").tobytes()
            self._keep(part, found, _CACHED_WORDS)
        return found

    def _keep(self, word: str, ids: bytes, most: int) -> None:
        if len(self.known) < most and len(word) < 50:
            self.known[word] = ids

    def _word(self, word: str) -> bytes:
        if plain := self._plain.fullmatch(word):
            found = self._part(plain[1].lower()) + self._part(plain[2])
        else:
            ids = self.tokenizer.encode(word, add_special_tokens=False).ids
            found = np.array(ids, dtype="<u4").tobytes()
        self._keep(word, found, _CACHED_WORDS // 2)
        return found

    def encode(self, text: str) -> bytes:
        words = text.replace("\n", " ").split(" ")
        found = list(map(self.known.get, words))
        if None in found:
            found = [self._word(w) if ids is None else ids for w, ids in zip(words, found)]
        return b"".join(found)


class PieceCutter:
    """Cuts documents' token ids into pieces of at most `tokens`. One cutter serves one task."""

    def __init__(self, tokenizer_path: str, tokens: int, with_ids: bool, with_place: bool) -> None:
        self.tokenizer_path, self.tokens, self.with_ids = tokenizer_path, tokens, with_ids
        kinds = {"doc_id": "long", "piece": "int", "start": "long", "length": "long", "ids_crc32": "long"}
        self.kinds = kinds | ({"ids": "array<int>"} if with_ids else {}) | ({"place": "long"} if with_place else {})
        self.encoder: TextEncoder | None = None

    @property
    def schema(self) -> str:
        return ", ".join(f"{n} {t}" for n, t in self.kinds.items())

    def cut(self, docs: pd.DataFrame) -> Iterator[pd.DataFrame]:
        """The pieces of rows of doc_id, text and, if it is kept, place."""
        self.encoder = self.encoder or TextEncoder(tokenizer(self.tokenizer_path))
        end = np.array([END_ID], dtype="<u4").tobytes()
        for low in range(0, len(docs), 500):
            rows = []
            for doc_id, text, *at_place in docs.iloc[low : low + 500].itertuples(index=False):
                own = self.encoder.encode(text or "") + end
                for piece, at in enumerate(range(0, len(own), 4 * self.tokens)):
                    cut = own[at : at + 4 * self.tokens]
                    ids = [np.frombuffer(cut, dtype="<i4")] if self.with_ids else []
                    rows.append((doc_id, piece, at // 4, len(cut) // 4, zlib.crc32(cut), *ids, *at_place))
            pieces = pd.DataFrame(rows, columns=list(self.kinds))
            yield pieces.assign(doc_id=pd.array([r[0] for r in rows], dtype="Int64"))


def tokenize_pieces(docs: DataFrame, tokenizer_path: str, tokens: int = SEQUENCE_TOKENS, with_ids: bool = True) -> DataFrame:
    """The token ids of each document and its end mark, cut only if longer than `tokens`.

    Takes doc_id (long) and text (null: empty); other columns are ignored.
    Returns one row per piece: doc_id, piece (from 0), start (the document's
    ids before it), length, ids_crc32 (of the ids as little-endian 32-bit
    numbers) and, unless `with_ids` is false, ids.
    """
    cutter = PieceCutter(tokenizer_path, tokens, with_ids, with_place=False)

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield from cutter.cut(batch)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(lean(encode), cutter.schema)


def sum_of_squares_packing(lengths: np.ndarray, tokens: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence of each length, and its place there. Longer pieces are placed first."""
    order = np.argsort(-lengths, kind="stable")
    open_count = np.zeros(tokens + 1, dtype=np.int64)
    open_bins: list[list[int]] = [[] for _ in range(tokens + 1)]
    sequence, offset = np.empty(len(lengths), dtype=np.int64), np.empty(len(lengths), dtype=np.int64)
    used = 0
    for at, length in zip(order.tolist(), lengths[order].tolist()):
        rest = tokens - length
        # Half of what the sum of squares changes by, less 1, for a sequence whose gap is g and
        # becomes g - length; a filled sequence leaves the sum. A new one is opened only if none has room.
        change = open_count[: rest + 1] - open_count[length:]
        change[open_count[length:] == 0] = len(lengths) + 1
        if open_count[length]:
            change[0] = -open_count[length] - 1
        best = int(change.argmin())
        gap = best + length
        if open_count[gap]:
            bin_ = open_bins[gap].pop()
            open_count[gap] -= 1
        else:
            gap, best, bin_, used = tokens, rest, used, used + 1
        sequence[at], offset[at] = bin_, tokens - gap
        if best:
            open_bins[best].append(bin_)
            open_count[best] += 1
    return sequence, offset


def _pack(pieces: pa.Table, group: int, tokens: int) -> pa.Table:
    """Add sequence_id and offset to the pieces of one group."""
    # Only the short columns are sorted; the ids stay where they are.
    order = [*["place"] * ("place" in pieces.column_names), "doc_id", "piece", "ids_crc32"]
    keys = pieces.select([*order, "length"]).to_pandas().sort_values(order, kind="stable")
    sequence, offset = sum_of_squares_packing(keys["length"].to_numpy(), tokens)
    openers = sequence[offset == 0]
    number = np.empty(len(openers), dtype=np.int64)
    number[openers] = np.arange(len(openers))
    placed = pd.DataFrame({"sequence_id": (group << 32) + number[sequence], "offset": offset}, index=keys.index).sort_index()
    for name in placed:
        pieces = pieces.append_column(name, pa.array(placed[name].to_numpy()))
    return pieces


def pack_pieces(pieces: DataFrame, group: Column, tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Place pieces into as few sequences of `tokens` as they can fill.

    Pieces of one value of `group` are packed together, so a group bounds a
    task's memory, and each group may leave one sequence or so half empty.
    Adds sequence_id (unique over all groups) and offset (a piece's place in
    its sequence, from 0 and without gaps). Sequences are numbered by group and
    then by the doc_id of their first piece.
    """

    def pack(rows: pa.Table) -> pa.Table:
        placed = _pack(rows.drop_columns("pack_group"), rows["pack_group"][0].as_py(), tokens)
        give_back()
        return placed

    schema = ", ".join(f"{n} {t}" for n, t in pieces.dtypes)
    return (
        pieces.withColumn("pack_group", group.cast("long"))
        .groupBy("pack_group")
        .applyInArrow(pack, f"{schema}, sequence_id long, offset long")
    )


def pack_in_order(docs: DataFrame, place: str, tokenizer_path: str, tokens: int = SEQUENCE_TOKENS, with_ids: bool = True) -> DataFrame:
    """Tokenize and pack documents stretch by stretch of the order that the column `place` gives.

    The texts of a stretch come together before they become ids, so a task
    holds the texts and ids of one stretch only. Keeps place; sequences are
    numbered by the place of their first piece.
    """
    cutter = PieceCutter(tokenizer_path, tokens, with_ids, with_place=True)
    kinds = {"int": pa.int32(), "long": pa.int64(), "array<int>": pa.list_(pa.int32())}

    def pack(rows: pa.Table) -> pa.Table:
        schema = pa.schema([(n, kinds[t]) for n, t in cutter.kinds.items()])
        cut = cutter.cut(rows.select(["doc_id", "text", "place"]).to_pandas(integer_object_nulls=True))
        pieces = pa.concat_tables(pa.Table.from_pandas(p, schema, preserve_index=False) for p in cut)
        placed = _pack(pieces, rows["pack_group"][0].as_py(), tokens)
        give_back()
        return placed

    at = F.col(place).cast("long")
    return (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", at.alias("place"), F.floor(at / GROUP_BYTES).alias("pack_group"))
        .groupBy("pack_group")
        .applyInArrow(pack, f"{cutter.schema}, sequence_id long, offset long")
    )


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    tokens: int = SEQUENCE_TOKENS,
    with_ids: bool = True,
    place: str | None = None,
) -> DataFrame:
    """Tokenize all documents and pack them; see `tokenize_pieces`, `pack_pieces` and `pack_in_order`.

    Documents are dealt to groups by hash. If `place` names a column with each
    document's place in an order, counted in bytes of text, a group is a
    stretch of `GROUP_BYTES` of that order instead, and sequences are numbered
    along it, so that they keep its mix of sources. An empty or null text is one
    piece that holds only the end mark; repeated rows are packed as often as
    they occur; an empty table gives no rows.
    """
    if place:
        return pack_in_order(docs, place, tokenizer_path, tokens, with_ids)
    pieces = tokenize_pieces(docs, tokenizer_path, tokens, with_ids)
    if with_ids:
        groups = round((docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / GROUP_BYTES)
    else:
        groups = round(docs.count() / GROUP_PIECES)
    return pack_pieces(pieces, F.pmod(F.xxhash64("doc_id", "ids_crc32", "piece"), F.lit(max(1, groups))), tokens)

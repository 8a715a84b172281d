"""Drop lines that many documents share, such as menus, notices and footers.

All distinct lines of the corpus, as 64-bit hashes, are dealt to shards of
bounded size. A shard numbers its lines by a minimal perfect hash and holds
two flat arrays in that order: a short fingerprint of each line, and in how
many documents it is. Documents never meet each other's lines: they send the
hashes of their own to the shards, which look them up in the arrays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelab.llm.minimal_hash import MinimalHash
from farelab.llm.shingles import mix
from farelab.llm.store import stored

#: Distinct lines of a shard, and lines of documents that one task looks up in it.
SHARD_LINES, TASK_LINES = 1 << 14, 1 << 16
#: Texts whose lines are counted together before they are shuffled.
_TEXTS = 1000


def line_keys(text: str | None) -> np.ndarray:
    """A hash of each line without outer white space and with A-Z lower-cased; 0 if nothing is left of it."""
    lines = (text or "").encode("utf-8", "replace").lower().split(b"\n")
    digest = xxhash.xxh3_64_intdigest
    return np.fromiter((digest(s) if (s := line.strip()) else 0 for line in lines), np.uint64, len(lines)).view(np.int64)


def _distinct_lines(texts: pd.Series) -> list[np.ndarray]:
    found = [np.unique(line_keys(t)) for t in texts]
    return [keys[keys != 0] for keys in found]


def _count_lines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for low in range(0, len(batch), _TEXTS):
            keys = np.concatenate(_distinct_lines(batch["text"].iloc[low : low + _TEXTS]))
            line, documents = np.unique(keys, return_counts=True)
            yield pd.DataFrame({"line": line, "documents": documents})


def _lines_of_documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for low in range(0, len(batch), _TEXTS):
            part = batch.iloc[low : low + _TEXTS]
            lines = _distinct_lines(part["text"])
            yield pd.DataFrame({"key": np.repeat(part["key"].to_numpy(), [len(x) for x in lines]), "line": np.concatenate(lines)})


def _fingerprints(lines: np.ndarray) -> np.ndarray:
    return (mix(lines.view(np.uint64)) >> np.uint64(48)).astype("<u2")


def _build_shard(lines: pd.DataFrame) -> pd.DataFrame:
    keys, documents = lines["line"].to_numpy(), lines["documents"].to_numpy()
    numbering = MinimalHash.of(keys)
    at = numbering.numbers(keys)
    prints, counts = np.empty(len(keys), dtype="<u2"), np.empty(len(keys), dtype="<u4")
    prints[at], counts[at] = _fingerprints(keys), np.minimum(documents, 2**32 - 1)
    return pd.DataFrame(
        {
            "shard": [lines["shard"].iat[0]],
            "lookups": [documents.sum()],
            "words": [numbering.words.tobytes()],
            "bounds": [numbering.bounds.tobytes()],
            "fingerprints": [prints.tobytes()],
            "counts": [counts.tobytes()],
        }
    )


def index_lines(docs: DataFrame) -> tuple[DataFrame, int]:
    """In how many documents each line of the corpus is: one row per shard, and the number of shards.

    A line belongs to the shard that its key leaves as the rest after a
    division by the number of shards. lookups is how many lines of documents
    the shard stands for, repeats within a document not counted.
    """
    counted = docs.select("text").mapInPandas(_count_lines, "line long, documents long")
    counted = stored(counted.groupBy("line").agg(F.sum("documents").alias("documents")), "line_counts")
    shards = max(1, -(-counted.count() // SHARD_LINES))
    schema = "shard long, lookups long, words binary, bounds binary, fingerprints binary, counts binary"
    dealt = counted.withColumn("shard", F.pmod("line", F.lit(shards)))
    return stored(dealt.groupBy("shard").applyInPandas(_build_shard, schema), "line_index"), shards


def counts_in_shard(shard: pd.Series, lines: np.ndarray) -> np.ndarray:
    """In how many documents each line is; 0 for lines that the shard does not know."""
    words, bounds = np.frombuffer(shard["words"], dtype="<u8"), np.frombuffer(shard["bounds"], dtype="<i8")
    at = MinimalHash(words, bounds).numbers(lines)
    known = np.frombuffer(shard["fingerprints"], dtype="<u2")[at] == _fingerprints(lines)
    return np.where(known & (at >= 0), np.frombuffer(shard["counts"], dtype="<u4")[at], 0)


def _without(text: Column, frequent: Column) -> Column:
    def drop(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, lists in batches:
            rows = []
            for text, lines in zip(texts, lists):
                text = text or ""
                gone = np.isin(line_keys(text), lines) if lines is not None else np.zeros(text.count("\n") + 1, dtype=bool)
                kept = text
                if gone.any():
                    kept = "\n".join(line for line, out in zip(text.split("\n"), gone.tolist()) if not out)
                rows.append((kept, len(gone), int(gone.sum())))
            yield pd.DataFrame(rows, columns=["text", "n_lines", "n_dropped"])

    return F.pandas_udf(drop, "text string, n_lines long, n_dropped long")(text, frequent)


def drop_frequent_lines(docs: DataFrame, least: int = 10, columns: list[str] | None = None) -> DataFrame:
    """Drop every line that at least `least` documents have, from all of them.

    Needs doc_id and text. Lines end at \\n; lines that differ only in outer
    white space or in the case of A-Z are the same. Returns one row per input
    row: doc (a struct of `columns`, by default all), text (the other lines),
    n_lines (before dropping) and n_dropped.

    A null or empty text is one empty line. Empty lines, and those of white
    space alone, are never dropped. A line counts once for each row that has
    it, so repeated rows count as often as they occur; an empty table gives no
    rows. Different lines are taken for the same if their 64-bit hashes are,
    which any given pair has a chance of 2**-64 for.
    """
    index, shards = index_lines(docs)
    key = F.xxhash64("doc_id", "text")
    # A shard with a very common line is looked up by several tasks, each with a copy of its arrays.
    parts = F.ceil(F.col("lookups") / TASK_LINES).cast("int")
    crowded = stored(index.select("shard", parts.alias("parts")).where("parts > 1"), "crowded_shards")
    asked = docs.select(key.alias("key"), "text").mapInPandas(_lines_of_documents, "key long, line long")
    asked = asked.withColumn("shard", F.pmod("line", F.lit(shards))).join(crowded, "shard", "left")
    asked = asked.select("key", "line", "shard", F.pmod("key", F.coalesce("parts", F.lit(1))).cast("int").alias("part"))
    copies = index.withColumn("part", F.explode(F.sequence(F.lit(0), parts - 1)))

    def look_up(lines: pd.DataFrame, shard: pd.DataFrame) -> pd.DataFrame:
        if lines.empty or shard.empty:
            return lines[["key", "line"]].iloc[:0]
        return lines.loc[counts_in_shard(shard.iloc[0], lines["line"].to_numpy()) >= least, ["key", "line"]]

    found = asked.groupBy("shard", "part").cogroup(copies.groupBy("shard", "part")).applyInPandas(look_up, "key long, line long")
    frequent = stored(found.groupBy("key").agg(F.collect_set("line").alias("frequent")), "frequent_lines")
    rows = docs.select(F.struct(*(columns or docs.columns)).alias("doc"), F.col("text").alias("whole"), key.alias("key"))
    # Texts are shuffled at every size: what the lines take grows with the corpus, so they are never broadcast.
    cleaned = rows.join(frequent.hint("shuffle_hash"), "key", "left").select("doc", _without(F.col("whole"), F.col("frequent")).alias("rest"))
    return cleaned.select("doc", "rest.text", "rest.n_lines", "rest.n_dropped")

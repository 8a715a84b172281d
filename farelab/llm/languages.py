"""The languages of a text, also where they change within it.

The script of a word's letters narrows the languages it can be in. Within
them, letter triples tell how well the word fits each language, and the Viterbi
path over a text's words labels stretches of one language: to change it costs
a fixed penalty, so a single borrowed word starts no new stretch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelab.llm.memory import lean
from farelab.llm.members import without_repeats

#: First code points of ranges and their scripts; a range ends where the next one starts.
SCRIPT_RANGES = [
    (0x0000, "latin"), (0x0370, "greek"), (0x0400, "cyrillic"), (0x0530, "armenian"), (0x0590, "hebrew"),
    (0x0600, "arabic"), (0x0900, "devanagari"), (0x0980, "other indic"), (0x0E00, "thai"), (0x0E80, "other"),
    (0x10A0, "georgian"), (0x1100, "hangul"), (0x1200, "other"), (0x1E00, "latin"), (0x1F00, "greek"),
    (0x2000, "other"), (0x3040, "kana"), (0x3100, "other"), (0x3400, "han"), (0xA000, "other"),
    (0xAC00, "hangul"), (0xD7B0, "other"), (0xF900, "han"), (0xFB00, "other"), (0x20000, "han"), (0x32000, "other"),
]
UNKNOWN = "und"
#: What a triple that a language has not shown counts for: so many times, or this share of all its triples if that is more.
UNSEEN_TIMES, UNSEEN_SHARE = 0.1, 2e-8
#: What a change of language costs, in natural logarithms of probability.
SWITCH_PENALTY = 12.0
#: From so many letters on, the fit of longer texts varies no less.
STEADY_LETTERS = 50
#: How many times the usual deviation a text may fit worse than usual, and the least deviation for one letter.
MOST_DEVIATIONS, LEAST_DEVIATION = 8.0, 2.5
_TRIPLES = 1 << 16
_CHARS_AT_ONCE, _PATH_CHARS = 1 << 20, 1 << 22


@cache
def _letters() -> np.ndarray:
    """The lower-case code point of every letter; 0 for all other characters."""
    table = np.zeros(0x110000, dtype=np.uint32)
    for c in map(chr, [*range(0xD800), *range(0xE000, 0x32400)]):
        if c.isalpha():
            low = c.lower()
            table[ord(c)] = ord(low) if len(low) == 1 else ord(c)
    return table


@dataclass
class Words:
    """Runs of letters in a group of texts."""

    triples: np.ndarray  #: a number for the three characters around each letter
    bounds: np.ndarray  #: where each word starts among the triples
    initials: np.ndarray  #: each word's first letter
    places: np.ndarray  #: where each word starts in its text
    texts: np.ndarray  #: the number of each word's text


def words_of(texts: list[str | None]) -> Iterator[Words]:
    """The words of all texts, in groups of texts of about `_CHARS_AT_ONCE` characters."""
    first, group, size = 0, [], 0
    for i, text in enumerate([*texts, None]):
        if group and (i == len(texts) or size > _CHARS_AT_ONCE):
            codes = np.frombuffer("\n".join(["", *group, ""]).encode("utf-32-le", "surrogatepass"), dtype="<u4")
            letters = _letters()[codes]
            inside = letters > 0
            starts = np.flatnonzero(inside[1:] & ~inside[:-1]) + 1
            at = np.flatnonzero(inside)
            triples = letters[at - 1] * np.uint32(0x9E3779B1) + letters[at] * np.uint32(0x85EBCA77)
            triples = (triples + letters[at + 1] * np.uint32(0xC2B2AE3D)) * np.uint32(0x27D4EB2F)
            text_starts = np.cumsum([1, *(len(t) + 1 for t in group[:-1])])
            owner = np.searchsorted(text_starts, starts, side="right") - 1
            places = starts - text_starts[owner]
            yield Words(triples >> np.uint32(16), np.searchsorted(at, starts), letters[starts], places, first + owner)
            first, group, size = i, [], 0
        group.append(text or "")
        size += len(group[-1])


_RANGE_STARTS = np.array([c for c, _ in SCRIPT_RANGES])
_SCRIPTS = sorted({s for _, s in SCRIPT_RANGES})
_RANGE_SCRIPTS = np.array([_SCRIPTS.index(s) for _, s in SCRIPT_RANGES])


def scripts_of(initials: np.ndarray) -> np.ndarray:
    return _RANGE_SCRIPTS[np.searchsorted(_RANGE_STARTS, initials, side="right") - 1]


@dataclass
class LanguageModel:
    """What each language's words look like."""

    languages: list[str]
    triples: np.ndarray  #: log probability of each triple in each language
    scripts: np.ndarray  #: whether a language uses a script

    def fit_of(self, words: Words) -> np.ndarray:
        """How well each word fits each language; languages of other scripts are ruled out."""
        if not len(words.bounds):
            return np.zeros((0, len(self.languages)), dtype=np.float32)
        fit = np.add.reduceat(self.triples[words.triples], words.bounds, axis=0)
        allowed = self.scripts[scripts_of(words.initials)]
        allowed |= ~allowed.any(axis=1, keepdims=True)
        return np.where(allowed, fit, np.float32(-1e4))


def best_path(fit: np.ndarray, bounds: np.ndarray, penalty: float) -> np.ndarray:
    """The language of each word on each text's Viterbi path, for all texts side by side.

    Text i has the words bounds[i] to bounds[i + 1]. All languages cost the
    same to change to, so a word's best history is its own language's or the
    best of all less the penalty.
    """
    counts = np.diff(bounds)
    order = np.argsort(-counts, kind="stable")
    starts, longest = bounds[:-1][order], np.sort(counts)[::-1]
    active = np.searchsorted(-longest, -np.arange(longest[0] if len(longest) else 0), side="left")
    changed = np.zeros(fit.shape, dtype=bool)
    leader = np.zeros(len(fit), dtype=np.int16)
    total = np.zeros((len(starts), fit.shape[1]))
    for word, n in enumerate(active):
        at = starts[:n] + word
        before = total[:n]
        best = before.argmax(axis=1)
        jump = before[np.arange(n), best][:, None] - penalty
        leader[at], changed[at] = best, jump > before
        total[:n] = np.maximum(before, jump) + fit[at]
    path = np.zeros(len(fit), dtype=np.int16)
    state = total.argmax(axis=1)
    for word in range(len(active) - 1, -1, -1):
        at = starts[: active[word]] + word
        own = state[: active[word]]
        path[at] = own
        state[: active[word]] = np.where(changed[at, own], leader[at], own)
    return path


def fit_languages(labelled: DataFrame) -> LanguageModel:
    """Learn from all rows of text and lang; repeated rows count once.

    Rows without a text or lang are left out. Letter triples and words per
    script are counted in the tasks and added up across them; the driver gets
    at most one number for each language and triple.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, rows in batch.groupby("lang"):
                triples, scripts = np.zeros(_TRIPLES, dtype=np.int64), np.zeros(len(_SCRIPTS), dtype=np.int64)
                for words in words_of(rows["text"].tolist()):
                    triples += np.bincount(words.triples, minlength=_TRIPLES)
                    scripts += np.bincount(scripts_of(words.initials), minlength=len(_SCRIPTS))
                for kind, times in (("triple", triples), ("script", scripts)):
                    item = np.flatnonzero(times)
                    yield pd.DataFrame({"lang": lang, "kind": kind, "item": item, "times": times[item]})

    usable = labelled.where("text is not null and lang is not null").select("text", F.col("lang").cast("string"))
    counted = without_repeats(usable).mapInPandas(lean(count), "lang string, kind string, item int, times long")
    rows = counted.groupBy("lang", "kind", "item").agg(F.sum("times").alias("times")).toPandas()
    languages = sorted(set(rows["lang"]))
    triples, scripts = np.zeros((_TRIPLES, len(languages))), np.zeros((len(_SCRIPTS), len(languages)))
    for table, kind in ((triples, "triple"), (scripts, "script")):
        own = rows[rows["kind"] == kind]
        table[own["item"], np.searchsorted(languages, own["lang"])] = own["times"]
    triples += np.maximum(UNSEEN_TIMES, UNSEEN_SHARE * triples.sum(axis=0))
    share = triples / triples.sum(axis=0)
    uses = scripts > 0.02 * scripts.sum(axis=0)
    return LanguageModel(languages, np.log(share).astype(np.float32), uses)


_NO_LETTER = (UNKNOWN, 0.0, [], 0, None)


def _label(texts: list[str | None], model: LanguageModel, penalty: float) -> list[tuple]:
    """lang_pred, score, spans, letters and fit of each text."""
    found: list[tuple] = [_NO_LETTER] * len(texts)
    groups = [(model.fit_of(w), np.diff(np.append(w.bounds, len(w.triples))), w.places, w.texts) for w in words_of(texts)]
    if not sum(len(g[0]) for g in groups):
        return found
    fit, letters, places, owner = map(np.concatenate, zip(*groups))
    bounds = np.searchsorted(owner, np.arange(len(texts) + 1))
    path = best_path(fit, bounds, penalty)
    per_text = np.zeros((len(texts), len(model.languages)))
    np.add.at(per_text, (owner, path), letters)
    fits = np.bincount(owner, fit[np.arange(len(fit)), path], len(texts))
    for i in np.flatnonzero(np.diff(bounds)):
        own, at = path[bounds[i] : bounds[i + 1]], places[bounds[i] : bounds[i + 1]]
        fresh = np.flatnonzero(np.diff(own, prepend=-1))
        spans = [{"start": int(at[k]), "lang": model.languages[own[k]]} for k in fresh]
        most = per_text[i].argmax()
        all_letters = per_text[i].sum()
        found[i] = (model.languages[most], per_text[i, most] / all_letters, spans, int(all_letters), fits[i] / all_letters)
    return found


def label_languages(text: Column, model: LanguageModel, penalty: float = SWITCH_PENALTY) -> Column:
    """The languages of a text: a struct of lang_pred, score, spans, letters and fit.

    spans has the first character and the language of each stretch; a stretch
    ends where the next one starts. lang_pred is the language with most
    letters, score its share of them. letters counts all letters, and fit is
    their mean log probability in the languages of their stretches. A text that
    is null or has no letter gets `und`, 0, no span, 0 and null, and so does
    every text if no language was learned.
    """

    def label_batch(texts: list[str | None]) -> pd.DataFrame:
        found: list[tuple] = [_NO_LETTER] * len(texts)
        # Texts of like length go side by side, so that few steps have few texts.
        order = sorted(range(len(texts)), key=lambda i: -len(texts[i] or ""))
        part = np.cumsum([len(texts[i] or "") for i in order]) // _PATH_CHARS
        for k in np.unique(part) if model.languages else ():
            own = [order[i] for i in np.flatnonzero(part == k)]
            for i, labelled in zip(own, _label([texts[i] for i in own], model, penalty)):
                found[i] = labelled
        return pd.DataFrame(found, columns=["lang_pred", "score", "spans", "letters", "fit"])

    @lean
    def label(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield label_batch(batch.tolist())

    schema = "lang_pred string, score double, spans array<struct<start: long, lang: string>>, letters long, fit double"
    return F.pandas_udf(label, schema)(text)


def _steadiness(letters: Column) -> Column:
    """How steady the fit of a text is: its variance falls with the letters, down to a limit."""
    return 1 / (1 / letters + 1 / F.lit(STEADY_LETTERS))


def usual_fits(
    labelled: DataFrame, model: LanguageModel, language: Column | None = None
) -> dict[str, tuple[float, float]]:
    """How well labelled texts fit each language: the mean, and the deviation for one letter.

    All rows with a text and lang take part; repeated rows count once. If the
    rows have been through `label_languages` already, `language` is its result.
    """
    found = (
        labelled.where("text is not null and lang is not null")
        .select(
            F.xxhash64("text", F.col("lang").cast("string")).alias("row"),
            (label_languages(F.col("text"), model) if language is None else language).alias("x"),
        )
        .select("row", "x.lang_pred", "x.letters", "x.fit")
        .where("letters > 0")
        .distinct()
    )
    weight, fit = _steadiness(F.col("letters")), F.col("fit")
    sums = found.groupBy("lang_pred").agg(
        F.count("*").alias("n"), F.sum(weight).alias("w"), F.sum(weight * fit).alias("wf"), F.sum(weight * fit * fit).alias("wff")
    )
    return {
        r["lang_pred"]: (r["wf"] / r["w"], max(LEAST_DEVIATION, max(0.0, (r["wff"] - r["wf"] ** 2 / r["w"]) / r["n"]) ** 0.5))
        for r in sums.collect()
    }


def fits_known(language: Column, usual: dict[str, tuple[float, float]]) -> Column:
    """Whether a text labelled by `label_languages` fits its language about as well as labelled texts do.

    Texts in other languages or scripts are labelled with the nearest learned
    language, but their letters are far less probable in it. A text fits any
    language for which nothing is known about labelled texts.
    """
    fits = language["fit"].isNotNull()
    for lang, (mean, deviation) in usual.items():
        far = (mean - language["fit"]) * F.sqrt(_steadiness(language["letters"]))
        fits = F.when(language["lang_pred"] == lang, far <= MOST_DEVIATIONS * deviation).otherwise(fits)
    return F.coalesce(fits, F.lit(False))

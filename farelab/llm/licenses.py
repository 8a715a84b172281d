"""Licence notices and licence expressions in texts.

An Aho-Corasick automaton finds all notice phrases in one pass over a text's
words, and identifier tags in one pass over its characters. The expression
behind a tag (`MIT OR (Apache-2.0 AND BSD-3-Clause)`) is parsed by the
shunting-yard method and evaluated to how freely the text may be used.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Notice phrases, in lower case and without punctuation, and their licences.
NOTICES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
#: Names of licences as notices write them; a version may follow.
_NAMES = {
    "apache license": "apache", "mozilla public license": "mpl", "eclipse public license": "epl",
    "gnu general public license": "gpl", "gnu lesser general public license": "lgpl",
    "gnu library general public license": "lgpl", "gnu affero general public license": "agpl",
    "gnu free documentation license": "gfdl", "common development and distribution license": "cddl",
    "common public license": "cpl", "european union public licence": "eupl",
    "academic free license": "afl", "open software license": "osl", "boost software license": "bsl",
    "sil open font license": "ofl", "microsoft public license": "ms-pl", "python software foundation license": "psf",
    "open database license": "odbl", "open data commons attribution license": "odc-by",
}
_VERSIONS = ["1", "1 1", "1 2", "1 3", "2", "2 1", "3"]
#: Sentences that open the text of a licence, and other notices.
_SENTENCES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted": "isc",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "neither the name of the copyright holder nor the names of its contributors": "bsd-3-clause",
    "this is free and unencumbered software released into the public domain": "unlicense",
    "altered source versions must be plainly marked as such": "zlib",
    "the mit license": "mit", "artistic license 2 0": "artistic-2",
    "bsd 2 clause license": "bsd-2-clause", "bsd 3 clause license": "bsd-3-clause",
    "simplified bsd license": "bsd-2-clause", "new bsd license": "bsd-3-clause", "isc license": "isc",
    "cc0 1 0 universal": "cc0-1", "dedicated to the public domain": "public-domain",
    "all rights reserved": "all-rights-reserved",
}
#: Conditions of Creative Commons licences: short and long form.
_CONDITIONS = {
    "by": "attribution", "by sa": "attribution sharealike", "by nd": "attribution noderivatives",
    "by nc": "attribution noncommercial", "by nc sa": "attribution noncommercial sharealike",
    "by nc nd": "attribution noncommercial noderivatives",
}


def _more_notices() -> dict[str, str]:
    """All phrases with their labels: each name alone and with each version, and both forms of Creative Commons."""
    found = dict(_SENTENCES)
    for name, label in _NAMES.items():
        found[name] = label
        for version in _VERSIONS:
            labelled = f"{label}-{version.replace(' ', '.')}"
            for words in (f"{name} version {version}", f"{name} v {version}", f"{name} v{version}", f"{name} {version}"):
                found[words] = labelled
    for short, long in _CONDITIONS.items():
        label = f"cc-{short.replace(' ', '-')}"
        found |= {f"cc {short}": label, f"creative commons {long}": label}
    return found


MORE_NOTICES = _more_notices()
TAG = "spdx-license-identifier:"
#: How freely licences, of any version, let a text be used, from 0 (not at all) to 1; others count as 0.5.
FREEDOM = {
    "mit": 1.0, "apache": 1.0, "bsd": 1.0, "bsd-2-clause": 1.0, "bsd-3-clause": 1.0, "cc-by": 1.0, "cc0": 1.0,
    "isc": 1.0, "unlicense": 1.0, "zlib": 1.0, "bsl": 1.0, "psf": 1.0, "odc-by": 1.0, "public-domain": 1.0,
    "mpl": 0.75, "lgpl": 0.75, "epl": 0.75, "cddl": 0.75, "gpl": 0.5, "agpl": 0.5, "cc-by-sa": 0.5,
    "cc-by-nc": 0.25, "cc-by-nd": 0.25, "cc-by-nc-sa": 0.25, "cc-by-nc-nd": 0.25, "all-rights-reserved": 0.0,
}
#: What an exception (`GPL-2.0 WITH Classpath-exception-2.0`) leaves of a licence's limits.
EXCEPTION_FREEDOM = 0.75

_PRIORITY = {"with": 3, "and": 2, "or": 1}
_TOKEN = re.compile(r"[()\n]|[A-Za-z0-9][A-Za-z0-9.+-]*")
_NO_WORD = bytes(
    ord(" ") if c < 48 or 58 <= c <= 64 or 91 <= c <= 96 or 123 <= c <= 127 else c + 32 if 65 <= c <= 90 else c
    for c in range(256)
)


def license_name(identifier: str) -> str:
    """The label of a licence identifier: lower case, without a zero minor version or suffix."""
    name = re.sub(r"(-only|-or-later|\+)$", "", identifier.lower())
    return re.sub(r"\.0$", "", name)


def freedom(label: str) -> float:
    """How freely a licence lets a text be used."""
    return FREEDOM.get(re.sub(r"-[0-9.]+$", "", label), 0.5)


def parse_expression(text: str, start: int = 0) -> list[str]:
    """The expression that a text has from `start` to the end of the line, in postfix order.

    Reading ends where the text stops being an expression, so words after it
    do no harm; a trailing operator and an open bracket are dropped.
    """
    output: list[str] = []
    operators: list[str] = []
    operand_next = True
    for match in _TOKEN.finditer(text, start):
        token = match[0].lower()
        if token == "\n":
            break
        if operand_next and token == "(":
            operators.append(token)
        elif operand_next and token not in _PRIORITY and token != ")":
            output.append(token)
            operand_next = False
        elif not operand_next and token in _PRIORITY:
            while operators and _PRIORITY.get(operators[-1], 0) >= _PRIORITY[token]:
                output.append(operators.pop())
            operators.append(token)
            operand_next = True
        elif not operand_next and token == ")" and "(" in operators:
            while (top := operators.pop()) != "(":
                output.append(top)
        else:
            break
    if operand_next:
        while operators and operators[-1] == "(":
            operators.pop()
        if operators:
            operators.pop()
    return output + [x for x in reversed(operators) if x != "("]


def evaluate(postfix: list[str]) -> tuple[set[str], float]:
    """The licences that an expression names, and how freely it lets the text be used.

    With `or` the user picks the freer side, with `and` the stricter one holds.
    """
    stack: list[tuple[set[str], float]] = []
    for token in postfix:
        if token not in _PRIORITY:
            name = license_name(token)
            stack.append(({name}, freedom(name)))
            continue
        right, left = stack.pop(), stack.pop()
        if token == "with":
            stack.append((left[0], max(left[1], EXCEPTION_FREEDOM)))
        else:
            stack.append((left[0] | right[0], (max if token == "or" else min)(left[1], right[1])))
    return stack.pop() if stack else (set(), 1.0)


def _automaton(base: dict[str, str], more: dict[str, str]) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for phrase, label in {**more, **base}.items():
        found.add_word(f" {phrase} ", (phrase, label, phrase in base))
    found.make_automaton()
    return found


def scan_text(text: str | None, notices: ahocorasick.Automaton, tags: ahocorasick.Automaton) -> tuple:
    """n_words, n_base, first_word, last_word, base_labels, labels, expressions, score of one text."""
    raw = (text or "").encode("utf-8", "replace")
    words = raw.translate(_NO_WORD).split()
    line = f" {b' '.join(words).decode('latin-1')} "
    starts, base, longest = [], set(), {}
    for end, (phrase, label, is_base) in notices.iter(line):
        start = end - len(phrase) - 1
        longest[start] = label  # a longer phrase from the same start ends later, and says more
        if is_base:
            base.add(label)
            starts.append(start)
    labels = base | set(longest.values())
    free_by = [freedom(label) for label in labels]
    expressions = []
    plain = raw.lower().decode("latin-1")
    for end, _ in tags.iter(plain):
        postfix = parse_expression(plain, end + 1)
        names, free = evaluate(postfix)
        if names:
            labels |= names
            free_by.append(free)
            expressions.append(" ".join(postfix))
    places = [line.count(" ", 0, at) for at in (min(starts), max(starts))] if starts else [None, None]
    score = min(free_by, default=0.0)
    return len(words), len(starts), *places, ",".join(sorted(base)), ",".join(sorted(labels)), expressions, score


_COLUMNS = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "expressions", "score"]


def scan_licenses(
    docs: DataFrame, notices: dict[str, str] | None = None, more_notices: dict[str, str] | None = None
) -> DataFrame:
    """The licences that each text names.

    Takes doc_id (long) and text; other columns are ignored. Phrases are
    matched on words: runs of letters, digits and non-ASCII characters, with
    A-Z in lower case. Returns one row per input row: doc_id, n_words, n_base
    (places of `notices`), first_word and last_word (the first and last of
    these places, counted in words from 0; null if there is none),
    base_labels, labels (also from `more_notices` and identifier tags; both
    distinct, sorted and joined by commas), expressions (of the tags, in
    postfix order) and score (how freely all notices together let the text be
    used; 0 if it names no licence). A null text counts as empty.
    """
    base = NOTICES if notices is None else notices
    more = MORE_NOTICES if more_notices is None else more_notices

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        phrases, tags = _automaton(base, more), ahocorasick.Automaton()
        tags.add_word(TAG, TAG)
        tags.make_automaton()
        for batch in batches:
            found = pd.DataFrame([scan_text(t, phrases, tags) for t in batch["text"]], columns=_COLUMNS)
            for name in ("first_word", "last_word"):
                found[name] = found[name].astype("Int64")
            yield found.assign(doc_id=batch["doc_id"].array)[["doc_id", *_COLUMNS]]

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(
        scan,
        "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, "
        "labels string, expressions array<string>, score double",
    )

"""Licence texts and notices in many wordings, and a search for phrases by brute force."""

from __future__ import annotations

import re

import pytest

from farelab.llm.licenses import MORE_NOTICES, NOTICES, scan_licenses


@pytest.fixture(scope="module")
def labels_of(spark):
    def scan(texts: list[str]) -> list[str]:
        rows = scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
        return [r.labels for r in sorted(rows)]

    return scan


def test_texts_of_licences_are_recognised(labels_of):
    cases = {
        "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and": "mit",
        "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided": "bsd",
        "the GNU General Public License, version 3, or": "gpl-3",
        "GNU Lesser General Public License v2.1": "lgpl-2.1",
        "a GNU General Public License text": "gpl",
        "Apache License, Version 2.0": "apache-2",
        "Licensed under CC BY-NC-SA 4.0": "cc-by-nc,cc-by-nc-sa",
        "Creative Commons Attribution-ShareAlike 4.0": "cc-by-sa",
        "They took artistic license with the name of the town": "",
    }
    assert labels_of(list(cases)) == list(cases.values())


def test_base_places_agree_with_a_plain_search(spark):
    words = ["cc", "by", "nc", "under", "the", "MIT", "license", "Apache", "version", "2", "é", "sa"]
    texts = [" ".join(words[(i * k * k + k) % len(words)] for k in range(60)) for i in range(200)]
    texts += ["cc by nc cc by nc", "under the mit license", "cc by nc" * 2, "", None] * 2
    frame = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, labels string")
    for row in scan_licenses(frame).collect():
        found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), texts[row.doc_id] or ""))
        places = [(i, label) for phrase, label in NOTICES.items() for i in range(len(found)) if found[i : i + phrase.count(" ") + 1] == phrase.split()]
        starts = [i for i, _ in places]
        assert (row.n_words, row.n_base) == (len(found), len(places))
        assert (row.first_word, row.last_word) == (min(starts, default=None), max(starts, default=None))
        assert row.base_labels == ",".join(sorted({label for _, label in places}))
        assert set(row.base_labels.split(",")) <= set(row.labels.split(",")) or not row.base_labels


def test_phrases_are_made_of_plain_words():
    assert all(re.fullmatch("[a-z0-9]+( [a-z0-9]+)*", phrase) for phrase in MORE_NOTICES)

"""The corpus operators on small rows, odd ones included, against plain computations.

All texts, pages and vectors here are made up for the tests.
"""

from __future__ import annotations

import glob
import hashlib
import os
import re
import zlib
from itertools import islice

import numpy as np
import pytest
import zstandard
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from farelab.llm.fingerprints import edit_robustness, fingerprints, likeness
from farelab.llm.languages import best_path, fit_languages, fits_known, label_languages, usual_fits
from farelab.llm.licenses import evaluate, parse_expression, scan_licenses
from farelab.llm.members import with_possible_member
from farelab.llm.mixing import mix_sources, plan_turns
from farelab.llm.near_texts import near_duplicates, without_near_duplicates
from farelab.llm.near_vectors import near_duplicate_vectors
from farelab.llm.packing import GROUP_BYTES, pack_documents, sum_of_squares_packing
from farelab.llm.quality import fit_quality, score_quality
from farelab.llm.shingles import shingle_sets
from farelab.llm.slots import balanced_map, rebalanced_map, shard_records
from farelab.llm.store import new_folder
from farelab.llm.warc import list_frames, read_archives, read_record, write_archives

DOCS = "doc_id long, text string, source string, size string"


def words(seed: int, n: int) -> str:
    return " ".join(f"w{x}" for x in np.random.default_rng(seed).integers(0, 5000, n))


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, near copies, null and empty texts, a long one, a repeated row, clashing column names."""
    base = words(1, 300)
    rows = [
        (1, base, "a", "x"), (2, base, "a", "x"), (3, base.replace("w1", "v1", 1) + " end", "b", None),
        (4, words(2, 300), None, "x"), (5, None, "a", "x"), (6, "", "b", "x"), (7, "Two words", "b", "x"),
        (8, "two WORDS", "b", "x"), (9, words(3, 30_000), "c", "x"), (10, " \n\t ", "c", "x"), (10, " \n\t ", "c", "x"),
    ]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)


def shingles(text: str | None, k: int) -> set:
    found = re.findall("[^\x20\x09-\x0d]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
    return {tuple(found[i : i + k]) for i in range(max(1, len(found) - k + 1))} if found else set()


def test_near_duplicates_match_all_pairs(spark, docs, no_docs):
    got = {r.doc_id: r for r in near_duplicates(docs, 3, 85).collect()}
    rows = {r.doc_id: shingles(r.text, 3) for r in docs.collect()}
    assert {i: r.n_shingles for i, r in got.items()} == {i: len(s) for i, s in rows.items()}
    for i, s in rows.items():
        linked = [j for j, t in rows.items() if s and 100 * len(s & t) >= 85 * len(s | t)]
        assert got[i].component_id == min([i, *linked])
        assert got[i].kept == (got[i].component_id == i)
    assert near_duplicates(no_docs).count() == 0


def test_texts_without_words_have_no_shingle(spark):
    rows = [r for r in near_duplicates(spark.createDataFrame([(1, None)], "doc_id long, text string"), 3, 85).collect()]
    assert [tuple(r) for r in rows] == [(1, 0, 1, True)]
    groups = list(shingle_sets(["a b " * 300_000, "", None], 3))  # the long text is hashed apart from the empty ones
    assert [(first, bounds.tolist()) for first, _, bounds in groups] == [(0, [0, 2]), (1, [0, 0, 0])]


def test_one_document_of_each_group_stays(docs):
    left = without_near_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == [1, 4, 5, 6, 7, 9, 10]


def test_possible_members_miss_none(spark):
    rows, members = spark.range(5000).toDF("k"), spark.range(0, 5000, 3).toDF("k")
    found = {r.k for r in with_possible_member(rows, "k", members).where("possible").collect()}
    assert set(range(0, 5000, 3)) <= found and len(found) < 1800


def test_near_vectors_match_all_pairs(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(60, 16))
    made = np.concatenate([base, base[:30] + rng.normal(size=(30, 16)) * 0.07, base[:5]])
    rows = [(i, [float(x) for x in v], i % 2) for i, v in enumerate(made)]
    odd = [(900, None, 0), (901, [0.0] * 16, 0), (902, [float("nan")] * 16, 0), (903, rows[0][1], None), (904, [None] * 16, 1), (905, [1.0], 0)]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: r for r in near_duplicate_vectors(frame, 0.98, codewords=4).collect()}
    unit = made / np.linalg.norm(made, axis=1)[:, None]
    same = (unit @ unit.T >= 0.98) & (np.arange(95)[:, None] % 2 == np.arange(95) % 2)
    assert [got[i].n_links for i in range(95)] == (same.sum(axis=1) - 1).tolist()
    reach = np.linalg.matrix_power(same.astype(float), 20) > 0
    assert [got[i].component_id for i in range(95)] == reach.argmax(axis=1).tolist()
    assert all(got[i].n_links == 0 and got[i].component_id == i and got[i].kept for i in range(900, 906))
    assert near_duplicate_vectors(frame.limit(0)).count() == 0


def test_fingerprints_follow_likeness(docs, no_docs):
    whole = words(7, 2000).split()
    for kept in (0.0, 0.5, 0.9, 1.0):
        changed = " ".join(whole[: int(2000 * kept)] + words(8, 2000 - int(2000 * kept)).split())
        a, b = shingles(" ".join(whole), 5), shingles(changed, 5)
        assert abs(likeness(*fingerprints([" ".join(whole), changed])) - len(a & b) / len(a | b)) < 0.12
    rows = sorted(docs.where("doc_id < 10").collect())
    texts = [r.text or "" for r in rows]
    got = {r.doc_id: r for r in edit_robustness(docs.where("doc_id < 10")).collect()}
    for row, text, after in zip(rows, texts, texts[1:] + texts[:1]):
        edited = text[: len(text) - len(text) // 2] + after[: len(text) // 2]
        assert got[row.doc_id].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert got[row.doc_id].n_chars == len(text)
    assert got[1].fingerprint == got[2].fingerprint and got[1].near_next == 1
    assert edit_robustness(no_docs).count() == 0 and edit_robustness(docs.where("doc_id = 4")).count() == 1


def test_shards_are_even_and_maps_edited(spark, docs, no_docs):
    many = spark.range(4000).selectExpr("id doc_id", "repeat('x', cast(id % 50 as int)) text")
    folder = new_folder(spark, "test_map")
    got = shard_records(many, folder, 8).toPandas()
    total = got.groupby("shard")["size"].sum()
    assert len(got) == 4000 and total.max() - total.min() < 0.01 * total.mean()
    for _, shard in got.groupby("shard"):
        assert sorted(shard["slot"]) == list(range(len(shard)))
    sizes = {s: 10 + s % 7 for s in range(1000)}
    before = balanced_map(sizes, 8, 1000)
    after = rebalanced_map(before, sizes, 9)
    moved = [s for s in before if before[s] != after[s]]
    assert {after[s] for s in moved} == {8} and len(moved) < 1000 / 8
    assert shard_records(docs, folder, 3).count() == 11 and shard_records(no_docs, folder, 3).count() == 0


def test_turns_keep_every_source_within_a_block():
    for weights in ({"a": 50, "b": 33, "c": 10, "d": 2}, {"a": 1999, "b": 1}, {str(i): 1 + i % 7 for i in range(1200)}):
        plan = list(islice(plan_turns(weights, dict.fromkeys(weights, 10**6)), 20_000))
        assert [turn for _, _, turn, _ in plan] == list(range(20_000))
        for source, weight in list(weights.items())[:50]:
            own = [turn for s, _, turn, _ in plan if s == source]
            had = np.searchsorted(own, np.arange(1, 20_001) - 0.5)
            assert np.abs(had - np.arange(1, 20_001) * weight / sum(weights.values())).max() < 1


def test_small_source_keeps_its_share_while_others_run_out():
    weights = {"small": 1, "large": 60} | {f"s{i:02}": 1 for i in range(39)}
    blocks = {"small": 50, "large": 9000} | {f"s{i:02}": i + 1 for i in range(39)}
    plan = list(plan_turns(weights, blocks))
    assert sorted((s, k) for s, k, _, _ in plan) == sorted((s, k) for s, n in blocks.items() for k in range(n))
    share, had = 0.0, 0
    for source, _, turn, phase in plan[:3000]:
        left = [s for s in blocks if s not in {"large", "small"} and blocks[s] > phase]
        share, had = share + 1 / (61 + len(left)), had + (source == "small")
        assert abs(had - share) < 2
    assert [s for s, _, _, _ in plan_turns({"a": 0, "b": 1}, {"a": 1, "b": 2})] == ["b", "b", "a"]


def test_mix_holds_weights_and_all_rows(spark, docs, no_docs):
    many = spark.range(6000).selectExpr("id doc_id", "repeat('x', 99) text", "if(id % 3 = 0, 'small', 'large') source")
    rows = mix_sources(many, {"small": 1, "large": 1}, block_bytes=1000).orderBy("turn", "within").collect()
    assert len(rows) == 6000
    first = [r.doc.source for r in rows if r.phase == 0]
    for n in range(100, len(first), 100):
        assert abs(first[:n].count("small") - n / 2) <= 20
    assert mix_sources(docs).count() == 11 and mix_sources(no_docs).count() == 0


def test_quality_separates_made_up_junk(spark, docs):
    good = [(i, words(i, 40), 1) for i in range(60)]
    junk = [(i, "### $$$ " + words(i, 10).replace(" ", " ### "), 0) for i in range(60, 120)]
    rows = spark.createDataFrame(good + junk, "doc_id long, text string, label int")
    net = fit_quality(rows.where("doc_id % 4 <> 2"), rows.select("doc_id", "label"))
    held = rows.where("doc_id % 4 = 2").withColumn("score", score_quality(rows.text, net)).collect()
    assert all((r.score >= 0.5) == r.label for r in held)
    scores = docs.select(score_quality(docs.text, net).alias("s")).collect()
    assert all(0 <= r.s <= 1 for r in scores) and scores[0] == scores[1]
    assert 0 <= score_quality_without_labels(rows) <= 1


def score_quality_without_labels(rows) -> float:
    net = fit_quality(rows, rows.select("doc_id", "label").limit(0))
    return rows.select(score_quality(rows.text, net).alias("s")).first().s


def test_languages_and_their_spans(spark, docs):
    english, german, greek = "the house of the old man and his dog ", "das alte haus und der hund des mannes ", "το παλιό σπίτι "
    rows = [(english * 5, "en"), (german * 5, "de"), (greek * 5, "el"), (None, "en"), ("x", None)]
    model = fit_languages(spark.createDataFrame(rows, "text string, lang string"))
    texts = [english * 3 + german * 2, greek, "12 34", "", None]
    frame = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    got = [r.x for r in frame.select("i", label_languages(frame.text, model).alias("x")).orderBy("i").collect()]
    assert [r.lang_pred for r in got] == ["en", "el", "und", "und", "und"]
    assert [s.lang for s in got[0].spans] == ["en", "de"]
    assert abs(got[0].spans[1].start - len(english) * 3) < 12
    empty = fit_languages(spark.createDataFrame([], "text string, lang string"))
    assert {r[0] for r in docs.select(label_languages(docs.text, empty)["lang_pred"]).collect()} == {"und"}


def test_viterbi_path_is_the_best_of_all_paths():
    fit = np.random.default_rng(1).normal(size=(6, 2)).astype(np.float32)
    paths = [[(p >> i) & 1 for i in range(6)] for p in range(64)]
    value = [sum(fit[i, s] for i, s in enumerate(p)) - 0.8 * np.count_nonzero(np.diff(p)) for p in paths]
    assert best_path(fit, np.array([0, 6]), 0.8).tolist() == paths[int(np.argmax(value))]


def test_licenses(spark, no_docs):
    assert parse_expression("MIT OR (Apache-2.0 AND GPL-2.0 WITH Some-exception) rest") == [
        "mit", "apache-2.0", "gpl-2.0", "some-exception", "with", "and", "or",
    ]
    assert evaluate(parse_expression("(MIT OR GPL-3.0-only) AND CC-BY-NC-4.0"))[0] == {"mit", "gpl-3", "cc-by-nc-4"}
    many = " OR ".join(["MIT"] * 500 + ["ISC"])  # however long it is
    assert evaluate(parse_expression(f"tag: {many}\nAND BSD", 4))[0] == {"mit", "isc"}
    texts = ["x Under the MIT-License; under the mit license", "SPDX-License-Identifier: MIT OR ISC\nx", "under the mit licenses", None]
    frame = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    a, b, c, d = sorted(scan_licenses(frame).collect())
    assert (a.n_words, a.n_base, a.first_word, a.last_word, a.base_labels) == (9, 2, 1, 5, "mit")
    assert (b.n_base, b.first_word, b.base_labels, b.labels) == (0, None, "", "isc,mit")
    assert (c.n_base, c.labels, d.n_words, d.score) == (0, "", 0, 0)
    assert scan_licenses(no_docs).count() == 0


def test_archives_read_back(spark):
    page = "<p>Grüße</p>" * 30
    rows = [(3, "http://a", page), (1, "http://b", page), (2, None, "short"), (4, "x\ny", "short"), (5, "u", None), (6, "u", page + "!")]
    folder = new_folder(spark, "test_archives")
    index = write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), folder, frame_bytes=500)
    got = {r.record_id: r for r in read_archives(index).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in got.items()} == {
        3: ("revisit", 1), 1: ("response", None), 2: ("response", None),
        4: ("response", None), 5: ("response", None), 6: ("response", None),
    }
    for page_id, _, html in rows:
        raw = (html or "").encode()
        assert (got[page_id].payload_bytes, got[page_id].payload_digest) == (len(raw), hashlib.sha256(raw).hexdigest())
        assert got[page_id].payload is None if page_id == 3 else got[page_id].payload == raw
    assert read_record(index, 6).first().payload == (page + "!").encode()
    for bundle in glob.glob(f"{folder}/*.zst"):
        with open(bundle, "rb") as source:
            whole = zstandard.ZstdDecompressor().stream_reader(source, read_across_frames=True).read()
        assert whole.startswith(b"WARC/1.1\r\n") and list_frames(spark, bundle).count() >= 1
    assert read_archives(index.limit(0)).count() == 0


def test_packing_covers_all_ids(spark, docs, no_docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    odd = [(20, "It's 5 o'clock, ÉTÉ naïve ¼ x²<|endoftext|> ǅ İ", "a", ""), (21, "á b", "a", "")]
    docs = docs.where("doc_id < 10").union(spark.createDataFrame(odd, DOCS))
    got = pack_documents(docs, path, with_ids=True).toPandas().sort_values(["doc_id", "piece"])
    for row in docs.collect():
        own = got[got["doc_id"] == row.doc_id]
        ids = [*tokenizer.encode(row.text or "", add_special_tokens=False).ids, 0]
        assert np.concatenate(own["ids"].tolist()).tolist() == ids
        assert own["start"].tolist() == list(range(0, len(ids), 2048))
        assert own["ids_crc32"].iat[0] == zlib.crc32(np.array(ids[:2048], "<u4").tobytes())
    for _, sequence in got.groupby("sequence_id"):
        ends = sequence.sort_values("offset")
        assert ends["offset"].tolist() == [0, *ends["length"].cumsum().tolist()[:-1]] and ends["length"].sum() <= 2048
    assert pack_documents(no_docs, path).count() == 0
    assert "ids" in pack_documents(docs, path).columns and "ids" not in pack_documents(docs, path, with_ids=False).columns
    lengths = np.random.default_rng(2).integers(1, 1500, 3000)
    sequence, _ = sum_of_squares_packing(lengths, 2048)
    assert sequence.max() + 1 <= 1.01 * lengths.sum() / 2048


def test_packing_keeps_a_given_order(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = [(i * 7919 % 3000, words(i, 20 + i % 200), i * 20_000) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, place long")
    got = pack_documents(docs.repartition(1), path, place="place").toPandas()
    assert sorted(got["doc_id"]) == list(range(3000)) and got["ids"].map(len).equals(got["length"].astype("int64"))
    first = got[got["offset"] == 0].sort_values("sequence_id")
    assert first["place"].is_monotonic_increasing
    spread = got.groupby("sequence_id")["place"].agg(lambda x: x.max() - x.min())
    assert len(spread) > 100 and spread.max() < GROUP_BYTES


def test_texts_of_unlearned_languages_do_not_fit(spark):
    def made(alphabet: str, seed: int, n: int) -> str:
        rng = np.random.default_rng(seed)
        return " ".join("".join(rng.choice(list(alphabet), 5)) for _ in range(n))

    rows = [(made("etaoin" if i % 2 else "srhldu", i, 5 + i), "ab"[i % 2]) for i in range(200)]
    labelled = spark.createDataFrame(rows, "text string, lang string")
    model = fit_languages(labelled)
    texts = [made("etaoin", 900, 8), made("srhldu", 901, 300), made("zxqvkj", 902, 20), "это текст на другом языке", "12"]
    language = label_languages(F.col("text"), model)
    frame = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    got = frame.select("i", fits_known(language, usual_fits(labelled, model)).alias("x")).orderBy("i").collect()
    assert [r.x for r in got] == [True, True, False, False, False]


def test_packing_in_order_takes_texts_by_stretch(spark):
    """Texts are dealt out before they become ids, so that no task holds the ids of thousands of texts."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = [(2**60 + 1, "one two", 0), (None, None, 8), (7, "word " * 5000, 9), (2**60 + 1, "one two", GROUP_BYTES)]
    packed = pack_documents(spark.createDataFrame(rows, "doc_id long, text string, place long"), path, place="place")
    assert "MapInPandas" not in packed._jdf.queryExecution().executedPlan().toString()
    got = [(r.doc_id, r.piece, r.start, r.place) for r in packed.orderBy("place", "piece").collect()]
    long_text = [(7, i, 2048 * i, 9) for i in range(len(got) - 3)]
    assert got == [(2**60 + 1, 0, 0, 0), (None, 0, 0, 8), *long_text, (2**60 + 1, 0, 0, GROUP_BYTES)]
    assert len(long_text) > 1 and packed.select("sequence_id").distinct().count() == len(long_text) + 1

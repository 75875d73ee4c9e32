"""Each corpus operator against a plain version of its rule, on small texts made up for the test."""

from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from harrow.llm import idfile, linedup, mixing, packing, privacy, quality, tokens, vectors, warc
from harrow.llm.tokens import Encoder, vocabulary
from harrow.session import scratch

SCHEMA = "doc_id long, text string, quality string, Removed_Lines string"


def prose(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("abcdefghij") for _ in range(draw.randint(2, 6))) for _ in range(n))


ORIGINAL = prose(1, 120)
CHANGED = ORIGINAL.replace(ORIGINAL.split()[60], "changed")
#: Copies, a near copy, a shared passage, NULL, empty and blank texts, a NULL key, a repeated row, odd spaces.
ODD = [
    (5, ORIGINAL), (2, ORIGINAL), (9, CHANGED), (3, prose(3, 30) + " " + " ".join(ORIGINAL.split()[20:75]) + " " + prose(4, 30)),
    (4, None), (6, ""), (7, " \n\t "), (None, prose(5, 60)), (8, prose(6, 60)), (8, prose(6, 60)), (10, "a\x1cb  c\n\n d\té <|endoftext|>"), (11, prose(7, 3000)),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "other", "column") for i, t in ODD], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def ids_of(text: str | None, name: str) -> list[int]:
    return Tokenizer.from_str(vocabulary(name)).encode(text or "", add_special_tokens=False).ids


def test_quality_counts_and_verdict(spark, docs, none):
    rows = [(r.doc_id, r.text, r["_quality"]) for r in quality.judge(docs).collect()]
    for _, text, q in rows:
        words = re.findall(r"[^ \t-\r]+", text or "")
        grams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        repeated = {i + j for i, g in enumerate(grams) if grams.count(g) > 1 for j in range(3)} if len(grams) < 500 else set()
        assert (q.n_words, q.word_chars, q.n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
        assert q.base_failed == (len(words) < 50)
    repeats = spark.createDataFrame([(1, "a b c a b c d | e\nx\nx\n \n ")], "doc_id long, text string")
    q = quality.judge(repeats).first().quality
    assert (q.n_repeat_words, q.n_dup_lines, q.n_symbols, q.kept) == (6, 1, 1, False)
    assert quality.judge(none).count() == 0


def test_packing_restores_every_document(docs, none):
    rows = packing.pack(docs, vocabulary("byte_bpe_50k.json"), capacity=256).collect()
    places: dict = {}
    for r in rows:
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for pieces in places.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 256
    for key in (2, 4, 10, 11):
        pieces = sorted((r.piece, r.start, np.frombuffer(r.ids, "<u4").tolist()) for r in rows if r.doc_id == key)
        joined = [t for _, _, ids in pieces for t in ids]
        assert joined == ids_of(dict(ODD)[key], "byte_bpe_50k.json") + [0]
        assert all(len(ids) == 256 for _, _, ids in pieces[1:])
    assert packing.pack(none, vocabulary("byte_bpe_50k.json")).count() == 0


def test_fullest_combination_is_the_best_one():
    draw = random.Random(2)
    for _ in range(200):
        pieces = [draw.randint(1, 30) for _ in range(8)]
        room = draw.randint(1, 90)
        lengths = {n: [0] * pieces.count(n) for n in pieces}
        used = packing.fullest(room, sorted(lengths, reverse=True), lengths)
        best = max(sum(c) for k in range(9) for c in combinations(pieces, k) if sum(c) <= room)
        assert sum(used) == best and all(used.count(n) <= pieces.count(n) for n in used)


def test_id_files_round_trip(spark, docs, none):
    path = scratch(spark, "test-ids")
    idfile.write_ids(docs, vocabulary("word_bpe_49k.json"), path)
    rows = sorted(idfile.read_ids(spark, path).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == sorted((i for i, _ in ODD), key=lambda i: (i is not None, i))
    at = 0
    for r in rows:
        assert (r.start, r.n_tokens) == (at, len(r.ids) // 4)
        at += r.n_tokens
        if r.doc_id in (2, 4, 11):
            assert np.frombuffer(r.ids, "<u4").tolist() == ids_of(dict(ODD)[r.doc_id], "word_bpe_49k.json") + [1]
    assert idfile.read_part(spark, path, 11, 100, 130) == ids_of(dict(ODD)[11], "word_bpe_49k.json")[100:130]
    path = scratch(spark, "test-ids")
    idfile.write_ids(none, vocabulary("word_bpe_49k.json"), path)
    assert idfile.read_ids(spark, path).count() == 0


def test_grammar_restores_repetitive_ids():
    ids = np.array(random.Random(4).choices([3, 7, 9], k=5000) + [5] * 801, np.uint32)
    ends = np.zeros(ids.size, bool)
    ends[[10, 11, 4000, -1]] = True
    symbols, rules, rounds, base = idfile.compress(ids, ends)
    grammar = idfile.Grammar(base, rounds, rules)
    assert symbols.size < ids.size / 3 and (grammar.expand(symbols) == ids).all()
    assert (grammar.part(symbols, 1234, 1300) == ids[1234:1300]).all()


def test_repeated_lines(spark, none):
    base = prose(8, 20)
    near = base.replace(base.split()[3], "other")
    rows = [(3, f"{near}\nown words here"), (1, f"{base}\n\nthe"), (2, f"the\n{base}"), (4, None), (None, "THE\nfirst of all")]
    frame = spark.createDataFrame([(i, t, "q", "r") for i, t in rows], SCHEMA)
    got = {r.doc_id: (r.text, r["_removed_lines"]) for r in linedup.drop_repeated_lines(frame).collect()}
    assert got == {1: (f"{base}\n", 1), 2: ("", 2), 3: ("own words here", 1), 4: (None, 0), None: ("THE\nfirst of all", 0)}
    assert linedup.drop_repeated_lines(none).count() == 0


def test_mixing_finds_domains_and_meets_targets(spark, docs, none):
    texts = [(i, prose(i, 80) + (" vile nasty" if i % 4 == 0 else "")) for i in range(400)]
    frame = spark.createDataFrame(texts, "doc_id long, text string")
    labelled = spark.createDataFrame([(i, "bad" if i % 4 == 0 else "good") for i in range(200)], "key long, domain string")
    rows = mixing.mix(frame, labelled, {"good": 1.0, "bad": 0.0}).where("doc_id >= 200").collect()
    right = sum((r.rate < 0.5) == (r.doc_id % 4 == 0) for r in rows)
    assert right >= 0.95 * len(rows)
    half = mixing.mix(frame, labelled, {"good": 0.5, "bad": 0.5}, tokens=32_000).collect()
    totals = {d: sum(r.n_tokens * r.shares[d] * r.rate for r in half) for d in ("good", "bad")}
    assert all(abs(t - 16_000) < 500 for t in totals.values())
    assert mixing.mix(docs, labelled.limit(0), {"good": 1.0, "bad": 0.0}).count() == len(ODD)
    assert mixing.mix(none, labelled, {"good": 1.0, "bad": 0.0}).count() == 0


def test_mixing_gives_every_source_its_part(spark):
    # One source holds most of the good text, another hardly any, and some documents name none.
    home = lambda i: "web" if i % 10 < 7 else "books" if i % 10 < 9 else None if i % 20 == 9 else "wiki"
    texts = [(i, prose(i, 80) + (" vile nasty" if i % 4 == 0 else ""), home(i)) for i in range(1000)]
    frame = spark.createDataFrame(texts, "doc_id long, text string, source string")
    labelled = spark.createDataFrame([(i, "bad" if i % 4 == 0 else "good") for i in range(500)], "key long, domain string")

    def totals(**given) -> dict:
        rows = mixing.mix(frame, labelled, {"good": 1.0, "bad": 0.0}, tokens=60_000, source="source", **given).collect()
        return {s: sum(r.n_tokens * r.shares["good"] * r.rate for r in rows if r.source == s) for s in ("web", "books", "wiki", None)}

    assert all(abs(t - 15_000) < 300 for t in totals().values())
    aims = {"web": 30_000, "books": 20_000, "wiki": 10_000, None: 0}
    assert all(abs(t - aims[s]) < 300 for s, t in totals(sources={"web": 3, "books": 2, "wiki": 1}).items())


def test_mixing_keeps_good_documents_without_a_key(spark, tmp_out):
    spark.createDataFrame([(i, 1, 0) for i in range(20)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_out}/labels.parquet")
    texts = [(i if i < 20 else None, prose(i, 80), "web") for i in range(40)]
    frame = spark.createDataFrame(texts, "doc_id long, text string, source string")
    rows = corpus_pipeline.mixed(spark, frame, tmp_out)
    assert rows.columns == frame.columns
    assert {r.text for r in rows.where("doc_id is null").collect()} >= {t for i, t, _ in texts if i is None}


def test_private_data(spark, none):
    # Addresses and numbers are made up for the test.
    text = "é mail a.b@c.example.com_x@d.org, 10.0.0.300 10.0.0.255 card 4111 1111 1111 1111 or 4111111111111112, +1 (555) 123-4567"
    near = [(i, f"{prose(i, 9)} Quendolyn reach boss@corp.example now {prose(i + 50, 9)}", "", "") for i in range(10, 16)]
    other = [(i, f"{prose(i, 20)} u{i}@mail.example", "", "") for i in range(100, 2000)]
    frame = spark.createDataFrame([(1, text, "", ""), (2, None, "", ""), (3, "only quendolyn", "", ""), *near, *other], SCHEMA)
    got = {r.doc_id: r.private for r in privacy.sanitise(frame).collect()}
    assert [(s.kind, s.value) for s in got[1].spans] == [
        ("email", "a.b@c.example.com"), ("email", "_x@d.org"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 123-4567"),
    ]
    assert all(text[s.start : s.end] == s.value for s in got[1].spans)
    assert got[2].spans == [] and got[2].text == ""
    assert got[3].text == "only [term]" and "[email]" in got[10].text and "uendolyn" not in got[10].text
    assert privacy.sanitise(none).count() == 0


def test_similar_vectors(spark):
    draw = np.random.default_rng(3)
    base = draw.standard_normal((40, 16))
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate(base)]
    rows += [(100 + i, (base[i] * 3 + draw.standard_normal(16) * 0.1).tolist(), i % 2) for i in range(20)]
    rows += [(200, base[0].tolist(), 0), (201, base[0].tolist(), None), (202, None, 0), (203, [0.0] * 16, 0), (204, [float("nan")] * 16, 0), (205, [None, 1.0], 0), (None, base[0].tolist(), 0)]
    got = {r.vec_id: r for r in vectors.similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    good = [(i, np.array(v), b) for i, v, b in rows if i is not None and b is not None and i < 201]
    for i, v, b in good:
        linked = [j for j, w, c in good if j != i and b == c and v @ w >= 0.98 * np.linalg.norm(v) * np.linalg.norm(w)]
        assert got[i].n_links == len(linked)
        assert got[i].component_id == min([i, *linked])
    assert all(got[i].n_links == 0 and got[i].kept for i in (201, 202, 203, 204, 205, None))
    assert vectors.similar_vectors(spark.createDataFrame([], "vec_id long, embedding array<double>, label int")).count() == 0


def test_archives(spark):
    rows = [(3, "http://a/1", "<p>é</p>"), (1, "http://a/\n2", "<p>é</p>"), (2, None, None), (4, "x", ""), (1, "again", "<p>é</p>"), (None, "y", "z")]
    path = "file://" + scratch(spark, "test-archives").removeprefix("file://")
    spark.dataSource.register(warc.WarcSource)
    warc.write_warc(spark.createDataFrame(rows, "page_id long, url string, html string"), path)
    found = warc.read_warc(spark, path)
    got = sorted((r.record_id, r.record_type, r.payload_bytes, r.payload, r.refers_to) for r in found.where("record_id like '%:1>' or record_id like '%:3>'").collect())
    page = "<p>é</p>".encode()
    assert [g[1] for g in got].count("response") == 1 and all(g[2] == len(page) for g in got)
    assert all((g[3] == page) == (g[1] == "response") and g[4] in (None, "<urn:page:1>") for g in got)
    assert found.where(F.col("record_type") == "revisit").count() == 3
    assert warc.read_warc(spark, path, payload=False).where("payload is not null").count() == 0
    empty = "file://" + scratch(spark, "test-archives").removeprefix("file://")
    warc.write_warc(spark.createDataFrame([], "page_id long, url string, html string"), empty)
    assert warc.read_warc(spark, empty).count() == 0


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_remembered_pieces_give_the_ids_of_whole_texts(name):
    parts = ["<|endoftext|>", "<|startoftext|>", " ", "  ", "\n", "\t", "Hello", "wor'ld", "é", "12", "<|", "|>", "\r\n", " \n", "\x1c", "."]
    draw, whole, pieces = random.Random(4), Tokenizer.from_str(vocabulary(name)), Encoder(vocabulary(name))
    for _ in range(2000):
        text = "".join(draw.choices(parts, k=draw.randint(1, 9)))
        assert np.frombuffer(pieces.encode([text])[0], "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids, text


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_words_are_encoded_once_whatever_marks_follow(name):
    texts = ["word word. word, word!?", "it's. 'd. ΟΔΟΣ. e\u0301. (word). 5,000. x_. ... .a &c.;", "<|endoftext|>. word...<|endoftext|>"]
    encoder = Encoder(vocabulary(name))
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(texts)] == [ids_of(t, name) for t in texts]
    assert " word" in encoder.known and {".", ",", "!?"} <= encoder.known.keys()


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_texts_keep_their_ids_when_the_memory_of_pieces_starts_anew(monkeypatch, name):
    monkeypatch.setattr(tokens, "REMEMBERED", 50)
    texts = [prose(seed, 30) for seed in range(20)] + [prose(20, 200)]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in Encoder(vocabulary(name)).encode(texts)] == [ids_of(t, name) for t in texts]


def test_pipeline_on_empty_tables(spark, tmp_path):
    spark.createDataFrame([], "doc_id bigint, text string, lang string, source string, n_chars bigint").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id bigint, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert mixing.mixed_documents(spark, str(tmp_path)).count() == 0
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0

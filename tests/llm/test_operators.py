"""Operators on small made-up texts against brute-force versions, with nulls, empty tables and repeated rows."""

import hashlib
import os
import re
import struct

import numpy as np
import pytest
import xxhash

from hierstat.llm import decontaminate, exact_dedup, language, licenses, pieces, quality, secrets, simhash, token_codes, toxicity
from hierstat.llm.components import connected_components
from hierstat.llm.linear import sigmoid

SCHEMA = "doc_id long, text string, lang string, source string, score double"


def table(spark, texts, lang="en", source="s"):
    """Documents with a column, ``score``, that some results also have."""
    return spark.createDataFrame([(k, t, lang, source, 0.5) for k, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def odd(spark):
    """Nulls in every column, empty and repeated rows, one long text."""
    rows = [(None, None, None, None, None), (1, "", "en", "a", 1.0), (2, "Two  words", None, "a", None), (2, "Two  words", None, "a", None)]
    return spark.createDataFrame([*rows, (3, "word " * 50_000, "en", None, 0.0), (4, "two words", "en", "b", 0.0)], SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


# -- benchmark passages -------------------------------------------------------------


def test_passages_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(decontaminate, "SET_BYTES", 40)  # several passes
    rng = np.random.default_rng(1)
    items = [" ".join(rng.choice(list("abc"), n)) for n in (1, 2, 4, 5, 6, 9)] + [None, "!!"]
    texts = [" ".join(rng.choice([*"ABC", "d,"], 60)) for _ in range(30)] + ["", None]
    docs, bench = table(spark, texts), spark.createDataFrame(list(enumerate(items)), "item_id int, text string")
    for row in decontaminate.find_passages(docs, bench, window=4).collect():
        words = re.findall(r"[a-z]+", (texts[row.doc_id] or "").lower())
        hit, found = set(), set()
        for item, text in enumerate(items):
            parts = re.findall(r"[a-z]+", text or "")
            size = min(4, len(parts))
            for window in {tuple(parts[k : k + size]) for k in range(len(parts) - size + 1)} - {()}:
                for at in range(len(words) - size + 1):
                    if tuple(words[at : at + size]) == window:
                        hit |= {*range(at, at + size)}
                        found.add(str(item))
        assert (row.n_words, row.n_hit, row.items) == (len(words), len(hit), sorted(found))


# -- tokens -----------------------------------------------------------------------------


def test_pieces_and_spans_match_the_library():
    model = pieces.read_model(None, pieces.MODEL)
    encoder = pieces.PieceEncoder(model)
    for text in ["", " ", "a", " a  b ", "a\nb\tc", "Über straße ▁x", "日本 語🙂", "x" * 100 + " y  "]:
        ids, starts = encoder.encode(text)
        assert ids == encoder.library.encode(text)
        assert encoder.decode(ids) == encoder.library.decode(encoder.library.encode(text))
        raw = text.encode()
        assert starts[-1] == len(raw)
        spans = [raw[a:b] for a, b in zip(starts, starts[1:])]
        assert b"".join(spans) == raw
        for k, (piece, span) in enumerate(zip(encoder.library.encode(text, out_type=str), spans)):
            if not encoder.library.is_byte(ids[k]):
                assert span.decode().replace(" ", pieces.SPACE) == (piece if k else piece[1:])


def test_character_map_takes_the_longest_prefix():
    """A map of "a" to "x" and "ab" to "y", laid out by hand: node k of the trie is entered from node j by k = offset(j) xor byte."""
    units = [0] * 1024
    leaf = 1 << 8

    def unit(label, offset, end=0):
        return label | offset << 10 | end

    root, after_a, after_ab = 256, 512, 768
    units[0] = unit(0, root)
    at = root ^ 97
    units[at] = unit(97, at ^ after_a, leaf)
    units[after_a] = 1 << 31 | 0
    at = after_a ^ 98
    units[at] = unit(98, at ^ after_ab, leaf)
    units[after_ab] = 1 << 31 | 2
    found = pieces.CharMap(struct.pack(f"<I{len(units)}I", 4 * len(units), *units) + b"x\0y\0")
    assert [found.longest(b"cabac", k) for k in range(5)] == [None, (2, b"y"), None, (1, b"x"), None]


def test_codes_give_any_token():
    rng = np.random.default_rng(2)
    for ids in (np.zeros(0, int), rng.integers(0, 2**32, 3000), rng.integers(0, 300, 1025)):
        levels = token_codes.pack(ids)
        assert token_codes.unpack(levels).tolist() == ids.tolist()
        assert [token_codes.token_at(levels, k) for k in range(0, len(ids), 7)] == ids[::7].tolist()


def test_word_ids_match_the_tokenizer(odd, none):
    coder = token_codes.WordIds(token_codes.read_model(None, token_codes.TOKENIZER))
    texts = ["It's ΑΣ. <|ENDOFTEXT|> <|endoftext|>x É! é, a.'s don't, 12.5% $$ K.", "  ", "a b\x1cc İ.", "straße, Straße!"]
    expected = [coder.tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
    assert [x.tolist() for x in coder.encode([t.encode() for t in texts])] == expected
    model = token_codes.read_model(None, token_codes.TOKENIZER)
    rows = sorted(token_codes.read_tokens(token_codes.write_tokens(odd, model)).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == [None, 1, 2, 2, 3, 4]
    assert [r.start for r in rows] == [0, *np.cumsum([r.n_tokens for r in rows])[:-1]]
    assert token_codes.read_tokens(token_codes.write_tokens(none, model)).count() == 0


# -- duplicates ------------------------------------------------------------------------------


@pytest.mark.parametrize("bits", [64, 2])
def test_exact_copies(spark, odd, bits):
    """Two bits put different texts under one hash, so that only their bytes tell them apart."""
    texts = ["a b", "a \n b", "c", None, "", "a b", " a b", *(f"t{k}" for k in range(40))]
    rows, groups = exact_dedup.find_copies(table(spark, texts), hash_bits=bits)
    found = {r.doc_id: (r.keep_id, r.group_size) for r in rows.join(groups, "text_sha256").collect()}
    normal = [re.sub(r"\s+", " ", t or "") for t in texts]
    assert found == {k: (normal.index(t), normal.count(t)) for k, t in enumerate(normal)}
    assert exact_dedup.drop_copies(odd).columns == odd.columns
    assert exact_dedup.drop_copies(odd).count() == 4


def test_buckets_split_until_they_fit():
    held = np.array([9, 1, 1, 1, 0, 0, 1, 1])
    assert exact_dedup.split_buckets(held, 3).tolist() == [0, 1, 2, 4]
    assert exact_dedup.split_buckets(held, 99).tolist() == [0]


def test_fingerprint_follows_its_definition():
    for text, shingles in (("A b  c D", ["a b c", "b c d"]), ("One", ["one"]), (" ", []), ("É x", ["É x"])):
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert simhash.fingerprint(text.encode()) == expected
    long = " ".join(map(str, range(500)))
    hashes = [xxhash.xxh64_intdigest(f"{k} {k + 1} {k + 2}".encode(), 42) for k in range(498)]
    assert simhash.fingerprint(long.encode()) == sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > 498)


def test_near_groups_match_brute_force(spark):
    rng = np.random.default_rng(3)
    codes = [int(x) for x in rng.integers(0, 2**63, 40)]
    for _ in range(260):  # chains of small changes
        codes.append(codes[rng.integers(len(codes))] ^ sum(1 << int(b) for b in rng.integers(0, 64, rng.integers(1, 6))))
    codes = sorted(set(codes))
    group = {c: c for c in codes}
    for _ in codes:
        new = {c: min(group[d] for d in codes if (c ^ d).bit_count() <= 3) for c in codes}
        if new == group:
            break
        group = new
    signed = lambda c: c - 2**64 if c >> 63 else c
    rows = spark.createDataFrame([(k, k, signed(c)) for k, c in enumerate(codes)], "doc_id long, row_id long, fingerprint long")
    found = {r.fingerprint: r.component_id for r in simhash.near_groups(rows).collect()}
    assert found == {signed(c): codes.index(group[c]) for c in codes}
    a, b = simhash.spanning_links(np.array(codes, np.uint64))
    assert len(a) == len(codes) - len(set(group.values()))


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(100)] + [(200, 201), (200, 201)], "a long, b long")
    assert {r.node: r.root for r in connected_components(links).collect()} == dict.fromkeys(range(101), 0) | {200: 200, 201: 200}


def test_near_copies_of_odd_rows(odd, none):
    kept = simhash.drop_near_copies(odd)
    assert kept.columns == odd.columns and kept.count() < odd.count()
    assert simhash.drop_near_copies(none).count() == 0


# -- classifiers ---------------------------------------------------------------------------------


def test_language_of_held_out_texts(spark, odd, none):
    rng = np.random.default_rng(4)
    stock = {"en": "the of and that with house river window", "de": "der und nicht mit haus fluss fenster über"}
    docs = [(k, " ".join(rng.choice(stock[lang].split(), 40)), lang) for k, lang in enumerate(["en", "de"] * 40)]
    df = spark.createDataFrame(docs, "doc_id long, text string, lang string")
    samples = language.learn_languages(df.where("doc_id < 60"))
    found = {r.doc_id: r.lang_pred for r in language.identify(df.where("doc_id >= 60"), samples).collect()}
    assert found == {k: lang for k, _, lang in docs[60:]}
    assert {r.lang_pred for r in language.identify(odd.where("text IS NULL OR text = ''"), samples).collect()} == {"und"}
    assert language.learn_languages(none) == {}
    assert {r.lang_pred for r in language.identify(odd, {}).collect()} == {"und"}


def test_unlearned_languages_are_rejected(spark, sf01):
    """The news in other languages and the random letters are made up for this test."""
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    samples = language.learn_languages(docs.where("doc_id % 4 > 0"))
    rng = np.random.default_rng(7)
    letters = [" ".join("".join(rng.choice(list("abcdefghijklmnopqrstuvwxyz"), rng.integers(2, 10))) for _ in range(400)) for _ in range(5)]
    foreign = [
        "Il governo ha annunciato ieri una nuova legge che riguarda la scuola pubblica e le famiglie. Molti insegnanti hanno "
        "espresso dubbi sul testo, perché temono che le risorse non siano sufficienti.",
        "Hallitus ilmoitti eilen uudesta laista, joka koskee julkisia kouluja ja perheitä. Monet opettajat ovat epäilleet "
        "tekstiä, koska he pelkäävät, etteivät varat riitä.",
        "Rząd ogłosił wczoraj nową ustawę dotyczącą szkół publicznych i rodzin. Wielu nauczycieli wyraziło wątpliwości co do "
        "tekstu, ponieważ obawiają się, że środki nie będą wystarczające.",
    ]
    assert language.drop_unidentified(table(spark, letters + foreign), samples).count() == 0
    clean = docs.where("doc_id % 4 = 0 AND n_chars > 200")
    assert language.drop_unidentified(clean, samples).count() >= 0.98 * clean.count()


def test_swapped_groups_score_alike(spark):
    """The toxic word and the sentences are made up; toxic texts mention one group more often than others do."""
    rng = np.random.default_rng(5)
    rows = []
    for k in range(400):
        toxic = k % 4 == 0
        group = "muslims" if rng.random() < (0.9 if toxic else 0.1) else "atheists"
        rows.append((" ".join([*rng.choice(["walk", "talk", "house", "tree", "sky"], 4), group, *["grobbel"] * toxic]), int(toxic)))
    weights = toxicity.learn_toxicity(spark.createDataFrame(rows, "text string, toxic int"))

    def score(text):
        return sigmoid(weights[0] + weights[toxicity.text_buckets(set(text.encode().split()))].sum())

    assert score("talk tree muslims") < toxicity.THRESHOLD < score("talk tree atheists grobbel")
    assert abs(score("talk tree muslims") - score("talk tree atheists")) < 0.05


def test_toxicity_of_odd_rows(odd, none):
    weights = toxicity.learn_toxicity(none.selectExpr("text", "1 AS toxic"))
    assert {r.score for r in toxicity.score_texts(odd, weights).collect()} == {0.5}


def test_quality_without_labels(spark, odd, none):
    """Made-up sentences beside shouting, menus and repetition."""
    rng = np.random.default_rng(6)
    text = lambda n: " ".join(rng.choice(["river", "stone", "green", "house", "under", "morning"] + [f"w{k}" for k in range(40)], n))
    good = [". ".join(text(9) for _ in range(5)) + "." for _ in range(160)]
    bad = [text(40).upper().replace(" ", "!! ") for _ in range(15)] + [text(40).replace(" ", " | ") for _ in range(15)] + ["again " * 60] * 10
    docs = table(spark, good + bad)
    found = {r.doc_id: r.score for r in quality.score_quality(docs, quality.learn_quality(docs)).collect()}
    assert min(found[k] for k in range(160)) > quality.THRESHOLD > max(found[k] for k in range(160, 190))
    assert quality.score_quality(odd, quality.learn_quality(none)).count() == odd.count()


# -- scans ----------------------------------------------------------------------------------------------


def test_licences(odd):
    scan = lambda text: [(n, f, l) for n, _, f, l in licenses.Templates(licenses.TEMPLATES).scan(licenses.words(text.encode()))]
    assert scan("foo Licensed under the Apache License, Version 2.0. bar") == [("Apache-2.0", 1, 8)]
    assert [x[0] for x in scan("Released under the MIT License. x y Released under the MIT License.")] == ["MIT", "MIT"]
    assert scan("a driving license under the bed") == []
    assert licenses.longest_increasing([(0, 3), (1, 1), (2, 2), (3, 0), (4, 5)]) == [(1, 1), (2, 2), (4, 5)]
    assert all(r.notices == [] for r in licenses.find_licenses(odd).collect())


def test_licence_notices_with_inserted_words():
    scan = lambda text: [x[0] for x in licenses.Templates(licenses.TEMPLATES).scan(licenses.words(text.encode()))]
    notice = "This work, including all figures and tables, is licensed under the GNU General Public License, version 3."
    assert scan(notice) == ["GPL-3.0"]
    assert scan(f"{notice} {notice} Section 2 follows.") == ["GPL-3.0", "GPL-3.0"]
    assert scan(notice.replace("3", "4")) == []


@pytest.mark.parametrize("name, text", [
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
     "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public "
     "License as published by the Free Software Foundation; version 2."),
    ("MIT", "Licensed under the MIT License"),
    ("MIT", "// SPDX-License-Identifier: MIT"),
    ("LGPL-2.1", "# SPDX-License-Identifier: LGPL-2.1-or-later"),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-NC-ND-4.0", "licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License"),
    ("BSD-2-Clause", licenses._BSD_CONDITIONS),
    ("BSD-3-Clause", licenses._BSD_CONDITIONS + " 3. " + licenses._BSD_NAMES.replace("copyright holder", "University")),
    *((name, licenses.TEMPLATES[name][-1]) for name in ("Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0", "CC0-1.0")),
])
def test_common_licence_wordings(name, text):
    found = licenses.Templates(licenses.TEMPLATES).scan(licenses.words(f"Some words before. {text} Some words after.".encode()))
    assert [x[0] for x in found] == [name]


def test_only_values_of_one_owner_are_live(spark, odd):
    """The credentials are made up for this test."""
    shared, own = "AKIA" + "B7" * 8, "x9Kq2mVb81Zt"
    rows = [(1, f"é {shared}", "a"), (2, shared, "b"), (3, f"Token = '{own}'", "a"), (4, "token=abc " + "0f" * 12, "b"), (5, None, None)]
    found = {r.doc_id: [tuple(s) for s in r.spans] for r in secrets.find_secrets(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert found == {1: [(2, 1, 22)], 2: [(0, 1, 20)], 3: [(0, 0, 21), (9, 3, 21)], 4: [(10, 2, 34)], 5: []}
    assert secrets.find_secrets(odd).count() == odd.count()


def test_mirrored_texts_keep_their_live_values(spark):
    """The credentials are made up for this test."""
    live, example = "x9Kq2mVb81Zt", "Qw7Lp3Xz5Rt9"
    rows = [(1, f"token={live}", "b"), (2, f"token={live}", "a"), (3, f"my token={live}", "b"), (4, f"token={example}", "a"), (5, f"see token={example}", "b")]
    found = secrets.find_secrets(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert {r.doc_id: sum(s.kind == 3 for s in r.spans) for r in found} == {1: 1, 2: 1, 3: 1, 4: 0, 5: 0}


def test_pipeline_stages_take_odd_tables(spark, odd, none, data_root):
    corpus = pytest.importorskip("corpus_pipeline")
    folder = os.path.join(data_root, "sf0.001")
    for docs in (odd, none):
        for _, stage in corpus.STAGES:
            docs = stage(spark, docs, folder)
        docs.collect()
    row = corpus.run(spark, folder).first()
    assert len(row.ids_sha256) == len(hashlib.sha256().hexdigest())

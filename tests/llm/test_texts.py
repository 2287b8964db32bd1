"""Tokenizers, packing, line rules, licences, secrets and classifiers."""

import os
import random
import re
from collections import Counter
from pathlib import Path

import numpy as np
import sentencepiece
from tokenizers import Tokenizer

from panewise.llm import credentials, language, quality
from panewise.llm.license_texts import NOTICES
from panewise.llm.licenses import scan_licenses
from panewise.llm.line_rules import apply_line_rules
from panewise.llm.packing import pack_documents, pack_examples
from panewise.llm.pieces import encode_and_decode

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TOKENIZERS = Path(os.environ["TOKENIZER_DIR"])
ODD_TEXTS = [None, "", " ", "  a", " " * 33 + "b  ", "\n\n \t x", "▁▁ a▁b", "<s> </s> <unk> <0x0A>", "日本語 ² 12²", "\x00 a",
             "👩‍👩‍👧 éé ăb", "<|endoftext|> x'll", "x" * 3000, "word " * 3000]


def random_texts(n):
    rng = random.Random(9)
    parts = [*"abcdefgth  .,;(){}=\n\t012éßÀжк한中", "the", " of", "ing", "    ", "▁", "<|endoftext|>"]
    return ["".join(rng.choices(parts, k=rng.randint(1, 60))) for _ in range(n)]


def test_pieces_equal_the_library(spark):
    file = TOKENIZERS / "piece_bpe_32k.model"
    library = sentencepiece.SentencePieceProcessor(model_file=str(file))
    texts = ODD_TEXTS + random_texts(1500)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    for row in encode_and_decode(docs, file.read_bytes()).collect():
        want = library.encode(texts[row["doc_id"]] or "", add_bos=True, add_eos=True)
        assert np.frombuffer(row["ids"], "<u4").tolist() == want
        assert row["decoded"] == library.decode(want)


def test_packed_pieces_hold_every_token_once(spark):
    file = TOKENIZERS / "byte_bpe_50k.json"
    tokenizer = Tokenizer.from_file(str(file))
    texts = ODD_TEXTS + random_texts(1500)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    rows = pack_documents(docs, file.read_text(encoding="utf-8"), max_tokens=256, max_segments=9).collect()
    ids, room = {}, {}
    for r in sorted(rows, key=lambda r: (r["doc_id"], r["start"])):
        own = ids.setdefault(r["doc_id"], [])
        assert r["start"] == len(own)
        own += np.frombuffer(r["token_ids"], "<u4").tolist()
        room.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for i, text in enumerate(texts):
        assert ids[i] == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
    for pieces in room.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 256 and len(pieces) <= 9


def test_examples_keep_all_limits(spark):
    rng = random.Random(2)
    rows = [(i, rng.randint(1, 900), rng.randint(0, 300)) for i in range(3000)] + [(None, None, None), (-1, 5000, 1)]
    examples = spark.createDataFrame(rows, "id int, tokens int, loss int")
    needs = {r[0]: r[1:] for r in rows}
    used = {}
    for r in pack_examples(examples, "id", "tokens", "loss", 2048, 4, 500).collect():
        if r["id"] == -1:
            assert r["sequence_id"] is None
        else:
            used.setdefault(r["sequence_id"], []).append([x or 0 for x in needs[r["id"]]])
    assert sum(map(len, used.values())) == 3001
    for own in used.values():
        assert len(own) <= 4 and (np.sum(own, axis=0) <= (2048, 500)).all()


def test_line_rules(spark):
    rng = random.Random(5)
    menu = "Home | About us | Contact " + " ".join(f"m{k}" for k in range(40))
    texts = [" ".join(f"w{rng.randrange(9000)}" for _ in range(90)) for _ in range(60)]
    texts[:20] = [f"{menu}\n{t}" for t in texts[:20]]                      # half menu, half text
    texts[20:40] = [f"{menu}\n{menu.upper()}!\n{t[:60]}" for t in texts[20:40]]  # hardly anything but menu
    texts += [None, "", "a b a b a b", "a b c\n\na b c\n x", "😀 $% " * 60]
    docs = spark.createDataFrame([(i, t, None if i % 2 else "h", 0) for i, t in enumerate(texts)],
                                 "doc_id int, text string, source string, lines int")
    for r in apply_line_rules(docs).collect():
        text = texts[r["doc_id"]] or ""
        words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        windows = Counter(zip(words, words[1:], words[2:]))
        again = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
        assert tuple(r)[1:6] == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
                                 len(lines) - len(set(lines)), len(again))
        assert r["base_failed"] == (len(words) < 50 or 2 * len(again) > len(words))
        if r["doc_id"] < 60:
            assert r["kept"] == (not 20 <= r["doc_id"] < 40)
    assert apply_line_rules(docs.limit(0)).count() == 0


def test_common_lines_are_removed(spark):
    rng = random.Random(8)
    footers = [" ".join(f"{k}m{i}" for i in range(9)) + end for k, end in enumerate(["", " !", "\r", " |"])] + ["-- --"]
    texts = ["\n".join([" ".join(f"w{rng.randrange(9000)}" for _ in range(60)), "", *rng.sample(footers, rng.randrange(4)), " "])
             for _ in range(90)]
    texts += [texts[3]] * 30 + [None, ""]
    hosts = [rng.choice(["a", "b", None]) for _ in texts]
    docs = spark.createDataFrame([(i, t, h, "") for i, (t, h) in enumerate(zip(texts, hosts))],
                                 "doc_id int, text string, source string, clean_text string")

    def key(line):
        return " ".join(re.findall(r"\w+", line.lower()))

    seen, of_host = {}, {}
    for text, host in zip(texts, hosts):
        of_host.setdefault(host, set()).add(text)
        for line in (text or "").split("\n"):
            if WORD.search(line):
                seen.setdefault((host, key(line)), set()).add(text)
    common = {k for k, found in seen.items() if len(found) > 10 and len(found) > 0.3 * len(of_host[k[0]])}
    assert 0 < len(common) < 15
    for r in apply_line_rules(docs, max_share=0.3, clean_text=True).collect():
        text, host = texts[r["doc_id"]], hosts[r["doc_id"]]
        lines = (text or "").split("\n")
        gone = [x for x in lines if WORD.search(x) and (host, key(x)) in common]
        assert r["n_common_words"] == sum(len(WORD.findall(x)) for x in gone)
        assert r["clean_text"] == (None if text is None else "\n".join(x for x in lines if x not in gone))


def test_license_notices(spark):
    mit = NOTICES["MIT"][2]
    changed = mit.replace("free of charge, ", "").replace("Software", "Program", 2)
    texts = [f"é {mit} more", "x " * 50 + changed, "Released under the MIT License.", "permission of the license", None, ""]
    got = {r[0]: r[1] for r in scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect()}
    assert [[x["license"] for x in got[i]] for i in range(6)] == [["MIT"], ["MIT"], ["MIT"], [], [], []]
    assert texts[0][got[0][0]["start"]:got[0][0]["end"]] == mit[:-1] and got[0][0]["coverage"] == 1
    assert 0.9 < got[1][0]["coverage"] < 1


def test_licenses_that_differ_in_few_words(spark):
    gpl = """This program is free software; you can redistribute it and/or modify it under the terms of the GNU {}General
        Public License as published by the Free Software Foundation; either version {} of the License, or (at your option)
        any later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without
        even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {}General Public
        License for more details."""
    bsd = NOTICES["BSD-3-Clause"][-1]
    want = {gpl.format("", 2, ""): ["GPL-2.0"], gpl.format("", 3, ""): ["GPL-3.0"],
            gpl.format("Library ", 2, "Library "): ["LGPL-2.0"], gpl.format("Lesser ", "2.1", "Lesser "): ["LGPL-2.1"],
            gpl.format("Lesser ", 3, "Lesser "): ["LGPL-3.0"], gpl.format("Affero ", 3, "Affero "): ["AGPL-3.0"],
            bsd: ["BSD-3-Clause"], bsd[:bsd.index("3. Neither")]: ["BSD-2-Clause"],
            "Licensed under CC BY-ND 4.0.": ["CC-BY-ND-4.0"], "Licensed under CC BY 4.0.": ["CC-BY-4.0"],
            "Licensed under CC BY 3.0.": [], "Licensed under the Apache License 2.0": ["Apache-2.0"],
            "Released under the Artistic License.": [], "Released under the BSD License.": []}
    docs = spark.createDataFrame(list(enumerate(want)), "doc_id int, text string")
    got = {r[0]: [x["license"] for x in r[1]] for r in scan_licenses(docs).collect()}
    assert [got[i] for i in range(len(want))] == list(want.values())


def test_secrets(spark):
    # Keys and passwords here are made up for the test.
    rng = random.Random(4)
    made_up = lambda chars, n: "".join(rng.choices(chars, k=n))
    texts = [f"é some text {k} " + rng.choice(["password = " + made_up("0123456789abcdef", 20), "AKIA" + made_up("ABC012345", 16),
                                             "card " + made_up("0123456789", 16), "nothing"]) + " and more" for k in range(800)]
    texts += [None, "", "TOKEN:'abc' apiKey=\"a.b_c-d\"", "ſecret=abcdefg", "AKIA" + "A" * 15, "f" * 24 + "g", "f" * 23]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    model = credentials.train(docs)
    for r in credentials.find_secrets(docs, model).collect():
        text = texts[r["doc_id"]] or ""
        want = [(m.start(), "assign", m.end()) for m in credentials.ASSIGNMENT.finditer(text) if len(m[2]) >= 6]
        want += [(m.start(), "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]{16,}", text)]
        want += [(m.start(), "hex", m.end()) for m in re.finditer("[0-9a-f]{24,}", text)]
        assert [(x["start"], x["kind"], x["end"]) for x in r["findings"] if x["kind"] != "model"] == sorted(want)
        assert "card" not in text or not r["findings"]
    clean = {r[0]: r[1] for r in credentials.redact_secrets(docs, model).collect()}
    assert not any("AKIAA" in t or "password = " in t for i, t in clean.items() if i < 800)
    assert clean[800] is None and len(clean) == len(texts)


def test_secrets_that_no_pattern_matches(spark):
    # Keys, passwords and card numbers here are made up for the test.
    rng = random.Random(12)
    made_up = lambda chars, n: "".join(rng.choices(chars, k=n))
    digits, letters = "0123456789", "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"
    text = lambda value: " ".join([*rng.choices("some words of a plain text".split(), k=9), value, *rng.choices(["and", "more"], k=5)])
    known = [text(rng.choice([f"password = {made_up(digits + 'abcdef', 30)}", made_up(digits, 16)])) for _ in range(600)]
    model = credentials.train(spark.createDataFrame(list(enumerate(known)), "doc_id int, text string"))
    keys = [f(k) for k in range(100) for f in (lambda _: "ghp_" + made_up(letters + digits, 36), lambda _: made_up(letters + digits + "+/", 40),
                                               lambda _: made_up(digits + "ABCDEF", 32))]
    others = [f(k) for k in range(100) for f in (lambda _: made_up(digits, 16), lambda k: f"/srv/reports/year{k}/summary_table",
                                                 lambda k: f"invoice-2024-{k:06d}")]
    found = lambda value: bool(credentials.text_findings(text(value), model))
    assert not any(credentials.pattern_spans(k) for k in keys)
    assert np.mean([found(k) for k in keys]) > 0.9
    assert np.mean([found(k) for k in others]) < 0.02


def test_secrets_are_learned_from_all_documents(spark, monkeypatch):
    # Card numbers and passwords here are made up for the test.
    texts = [f"some words {'card' if k % 2 else 'password ='} {k:016d}{'' if k % 2 else 'aBcDeF'} and more" for k in range(7000)]
    seen = {}
    monkeypatch.setattr(credentials, "fit", lambda examples, recall: seen.update(examples.groupBy("secret").count().collect()))
    credentials.train(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"))
    # Each text has a known candidate and a place for a made-up one.
    assert sum(seen.values()) == 14_000 and min(seen.values()) > 6_500


def held_out(k):
    return k % 3 == 1


def test_language_of_held_out_texts(spark):
    rng = random.Random(6)
    # Made-up languages: syllables of their own.
    sounds = {"aa": ["the", "ing", "er", "on"], "bb": ["sch", "ein", "ung", "ü"], "cc": ["eau", "oi", "que", "é"]}
    texts = [(lang := rng.choice(list(sounds)), " ".join("".join(rng.choices(sounds[lang], k=3)) for _ in range(rng.randint(5, 60))))
             for _ in range(400)]
    docs = spark.createDataFrame([(i, t, lang) for i, (lang, t) in enumerate(texts)] +
                                 [(900, None, "aa"), (901, "12 -- 34", "aa"), (902, "the ing", None)],
                                 "doc_id int, text string, lang string")
    model = language.train(docs.where("doc_id % 3 != 1"))
    got = {r[0]: r for r in language.identify_language(docs, model).collect()}
    tests = [i for i in range(400) if held_out(i)]
    assert np.mean([got[i]["lang_pred"] == texts[i][0] for i in tests]) > 0.97
    assert all(tuple(got[i])[1:] == ("und", 0.0, False) for i in (900, 901))
    kept = language.keep_known_languages(docs, model)
    assert {r[0] for r in kept.collect()} == {i for i, r in got.items() if r["accepted"]} and kept.columns == docs.columns
    nothing = language.train(docs.where("lang is null"))
    assert {r["lang_pred"] for r in language.identify_language(docs, nothing).collect()} == {"und"}


def test_rare_languages_are_known(spark):
    rng = random.Random(8)
    # Made-up languages: syllables of their own; "dd" has 8 texts among 4,000, "ee" a single one.
    sounds = {"aa": ["the", "ing", "er", "on"], "bb": ["sch", "ein", "ung", "ü"], "dd": ["kk", "yö", "ää", "lli"], "ee": ["zs", "gy", "ő"]}
    text = lambda lang: " ".join("".join(rng.choices(sounds[lang], k=3)) for _ in range(40))
    langs = ["dd"] * 8 + ["ee"] + ["aa", "bb", "bb"] * 1330
    docs = spark.createDataFrame([(i, text(lang), lang) for i, lang in enumerate(langs)], "doc_id int, text string, lang string")
    model = language.train(docs, max_texts=200)
    assert model.languages == ["aa", "bb", "dd", "ee"]
    new = spark.createDataFrame([(i, text(lang)) for i, lang in enumerate([*sounds] * 20)], "doc_id int, text string")
    got = [(r["lang_pred"], r["accepted"]) for r in language.identify_language(new, model).orderBy("doc_id").collect()]
    assert np.mean([x == (lang, True) for x, lang in zip(got, [*sounds] * 20)]) > 0.95


def test_quality_of_held_out_texts(spark):
    rng = random.Random(7)
    rows = []
    for i in range(500):
        words, good = [f"w{rng.randrange(3000)}" for _ in range(rng.randint(5, 80))], rng.random() < 0.6
        rows.append((i, " ".join(words if good else [w.upper() + "!!" for w in words]), len(words), int(good)))
    docs = spark.createDataFrame([r[:3] for r in rows] + [(900, None, None), (901, "", 0)], "doc_id int, text string, n_chars long")
    labels = spark.createDataFrame([(r[0], r[3]) for r in rows if not held_out(r[0])] + [(901, None)], "doc_id int, quality int")
    scores = dict(quality.score_quality(docs, quality.train(labels, docs)).collect())
    assert len(scores) == 502 and all(0 <= s <= 1 for s in scores.values())
    assert np.mean([(scores[r[0]] >= 0.5) == bool(r[3]) for r in rows if held_out(r[0])]) > 0.97
    assert set(dict(quality.score_quality(docs, quality.train(labels.limit(0), docs)).collect()).values()) <= {0.5}


def test_machine_equals_the_sum_over_all_pairs():
    rng = np.random.default_rng(3)
    size = quality.WORD_BUCKETS + 2
    model = quality.QualityModel(0.1, rng.normal(size=size), rng.normal(size=(3, size)) * 0.3, np.zeros(2), np.ones(2))
    bucket, value, dense = np.array([5, 9, 70]), np.array([0.5, 0.2, 0.7]), np.array([[0.3, -1.2]])
    at, x = np.append(bucket, [size - 2, size - 1]), np.append(value, dense[0])
    want = 0.1 + model.weights[at] @ x + sum(model.factors[:, at[i]] @ model.factors[:, at[j]] * x[i] * x[j]
                                             for i in range(5) for j in range(i))
    got = quality.machine_scores(model, np.zeros(3, dtype=int), bucket, value, dense)
    assert np.isclose(got[0], 1 / (1 + np.exp(-want)))

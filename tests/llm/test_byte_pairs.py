"""Byte-level BPE against the tiktoken library."""

import os
import random
from pathlib import Path

import numpy as np
import pytest
import tiktoken

from panewise.llm.byte_pairs import CHARACTER_KINDS, TreeEncoder, encode_and_decode, newer_characters, read_ranks
from panewise.llm.packing import SPLIT


@pytest.fixture(scope="module")
def ranks():
    return Path(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken").read_text()


@pytest.fixture(scope="module")
def library(ranks):
    encoding = tiktoken.Encoding("test", pat_str=SPLIT, mergeable_ranks=read_ranks(ranks), special_tokens={})
    return lambda text: np.array(encoding.encode_ordinary(text), dtype="<u4").tobytes()


@pytest.fixture(scope="module")
def encoder(ranks):
    return TreeEncoder(read_ranks(ranks), SPLIT, {kind: newer_characters(kind) for kind in CHARACTER_KINDS})


def test_ids_equal_the_library(encoder, library):
    rng = random.Random(4)
    for alphabet in ("ab", "aeinst", "中日本語", "\n ", ".-=", "aé 1\t'sd😀\u0378\u088f\U00010940", "0123456789"):
        for n in (1, 5, 30, 300):
            for _ in range(60):
                text = "".join(rng.choices(alphabet, k=n))
                ids = encoder.encode(text)
                assert ids == library(text), text
                assert encoder.decode(ids) == text.encode()


def test_characters_of_newer_unicode_versions_split_as_in_the_library(encoder, library):
    text = "".join(f"a{c}a 1{c}1 " for kind in CHARACTER_KINDS for c in newer_characters(kind)[::7])
    assert encoder.encode(text) == library(text)


def test_very_long_matches(encoder, library):
    for text in ("ab" * 20_000, "é中" * 9000, "0123456789" * 3000):
        assert encoder.encode(text) == library(text)
    white = " " * 1_500_000 + "\n" * 10 + "x"
    assert encoder.decode(encoder.encode(white)) == white.encode()


def test_odd_rows(spark, ranks, library):
    rows = [(1, "One two.", "a"), (2, None, "b"), (2, "", "c"), (None, " x\x00 <|endoftext|>", "d")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, ids string, decoded int")
    got = encode_and_decode(docs, ranks, SPLIT).collect()
    assert [(r["doc_id"], bytes(r["ids"]), bytes(r["decoded"])) for r in got] == [
        (key, library(text or ""), (text or "").encode()) for key, text, _ in rows]
    assert encode_and_decode(docs.limit(0), ranks, SPLIT).count() == 0

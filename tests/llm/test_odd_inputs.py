"""Very long words and white space, and input columns named like those of the results."""

import os
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from panewise.llm import quality
from panewise.llm.packing import ByteLevelTokenizer
from panewise.llm.textblocks import BYTE_BASE, PIECE, mix, span_hashes


def test_hashes_do_not_depend_on_the_pieces():
    data = np.random.default_rng(2).integers(0, 256, 3 * PIECE, dtype=np.uint8)
    edges = np.array([0, 5, 9, PIECE - 3, PIECE + 4, PIECE + 5, 3 * PIECE - 7, 3 * PIECE])
    got = span_hashes(data, edges[:-1], edges[1:], BYTE_BASE)
    for a, b, h in zip(edges, edges[1:], got):
        total, power = 0, 1
        for x in data[a:b].tolist():
            total, power = (total + (x + 1) * power) % 2 ** 64, power * BYTE_BASE % 2 ** 64
        assert mix(np.array([total], dtype=np.uint64))[0] == h


def test_white_space_that_the_library_gives_up_on():
    definition = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text(encoding="utf-8")
    ours, theirs = ByteLevelTokenizer(definition), Tokenizer.from_str(definition)
    for text in ("a" + " " * 60_000 + "b<|endoftext|>c", "\n" * 20_000, " \t\r\n" * 9000 + "x"):
        assert ours.encode_any_length(text) == theirs.encode(text, add_special_tokens=False).ids
    text = "a" + " " * 1_200_000 + "b"
    with pytest.raises(ValueError):
        ours.library.encode(text)
    assert ours.library.decode(ours.encode(text)) == text


def test_columns_named_like_results(spark):
    words = " ".join(f"w{k}" for k in range(30))
    names = ["n_words", "n_removed", "kept_text", "removed_from", "removed_to", "document", "id", "label", "_id", "_label"]
    rows = [(i, text, len(text), *["own"] * len(names)) for i, text in enumerate([words, words + " new end", words])]
    docs = spark.createDataFrame(rows, f"doc_id long, text string, n_chars long, {', '.join(f'{n} string' for n in names)}")
    kept = corpus_pipeline.without_repeated_passages(spark, docs, "")
    assert kept.columns == docs.columns
    assert {(r["doc_id"], r["text"].strip(), r["kept_text"]) for r in kept.collect()} == {(0, words, "own"), (1, "new end", "own")}
    labels = docs.selectExpr("doc_id", "cast(doc_id % 2 as int) quality", "_id", "_label")
    assert quality.score_quality(docs, quality.train(labels, docs)).count() == 3

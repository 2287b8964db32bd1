"""Packing of examples into training sequences as vector bin packing.

A sequence has several limits at once: tokens, segments (examples) and tokens
that bear loss.  It is filled with one example after the other: of those that
still fit, the one whose needs have the largest dot product with what is left of
the limits, so that examples go where the room has their shape.

Each task packs its own examples from a pool of bounded size, so nothing is
shuffled, and at most a few sequences per task stay partly empty.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panewise.llm.byte_pairs import CHARACTER_KINDS, TreeEncoder, newer_characters

# Examples from which a task chooses; it chooses on while over half of them are left.
POOL = 2000
# How a byte-level tokenizer splits a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

PLACED = "sequence_id bigint, offset bigint"


class Packer:
    """Fills sequences from a stream of examples.

    ``add`` takes needs (one row per example, one column per limit) and anything
    to remember about each; ``placed`` yields ``(remembered, sequence, offset)``.
    """

    def __init__(self, limits: list[int]):
        self.limits = np.array(limits, dtype=np.float64)
        self.needs = np.zeros((0, len(limits)))
        self.items: list = []
        # Sequences of a task are numbered from its partition's own range.
        context = TaskContext.get()
        self.sequence = (context.partitionId() if context else 0) << 40

    def next_sequence(self) -> int:
        self.sequence += 1
        return self.sequence - 1

    def add(self, needs: np.ndarray, items: list) -> None:
        self.needs = np.concatenate([self.needs, needs])
        self.items.extend(items)

    def placed(self, last: bool = False) -> Iterator[tuple[object, int, int]]:
        while self.items and (last or len(self.items) > POOL):
            # The pool is the oldest examples; the rest waits.
            shares = self.needs[:POOL] / self.limits
            free = np.ones(len(shares), dtype=bool)
            while free.any() and (free.sum() > POOL // 2 or last and len(self.items) <= POOL):
                room, offset, number = np.ones(len(self.limits)), 0, self.next_sequence()
                while True:
                    fits = np.flatnonzero(free & (shares <= room + 1e-9).all(axis=1))
                    if not len(fits):
                        break
                    best = fits[np.argmax(shares[fits] @ room)]
                    yield self.items[best], number, offset
                    offset += int(self.needs[best, 0])
                    room -= shares[best]
                    free[best] = False
            left = np.append(np.flatnonzero(free), np.arange(len(free), len(self.items)))
            self.needs, self.items = self.needs[left], [self.items[i] for i in left]


def pack_examples(examples: DataFrame, id_col: str, tokens_col: str, loss_col: str, max_tokens: int = 2048,
                  max_segments: int = 64, max_loss_tokens: int = 2048) -> DataFrame:
    """Place whole examples, such as instruction dialogues, under all three limits.

    Returns ``(id_col, sequence_id, offset)``, offsets in tokens.  An example
    that is over a limit on its own gets a null sequence.  A null count is zero;
    null ids and repeated rows are placed like any other; other columns are ignored.
    """
    limits = [max_tokens, max_segments, max_loss_tokens]

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer, kind = Packer(limits), None

        def batch_of(rows: list) -> pa.RecordBatch:
            columns = list(zip(*rows)) or [(), (), ()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (kind, pa.int64(), pa.int64()))],
                                              names=[id_col, "sequence_id", "offset"])

        for batch in batches:
            kind = batch.schema.types[0]
            tokens, loss = (c.to_numpy(zero_copy_only=False) for c in batch.columns[1:])
            needs = np.stack([tokens, np.ones(len(tokens)), loss], axis=1)
            over, ids = (needs > limits).any(axis=1), batch.column(0).to_pylist()
            packer.add(needs[~over], [ids[i] for i in np.flatnonzero(~over)])
            yield batch_of([(ids[i], None, None) for i in np.flatnonzero(over)] + list(packer.placed()))
        if kind is not None:
            yield batch_of(list(packer.placed(last=True)))

    count = lambda name: F.coalesce(F.col(name).cast("bigint"), F.lit(0))
    return examples.select(id_col, count(tokens_col).alias("t"), count(loss_col).alias("l")).mapInArrow(
        packed, f"`{id_col}` {examples.schema[id_col].dataType.simpleString()}, {PLACED}")


class ByteLevelTokenizer:
    """The byte-level BPE tokenizer of a ``tokenizers`` JSON file, with its special tokens."""

    def __init__(self, definition: str):
        parsed = json.loads(definition)
        # The file writes bytes that aren't printable as characters from 256 upwards.
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in plain]
        to_byte = {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}
        self.special = {x["content"]: x["id"] for x in parsed["added_tokens"]}
        self.ranks = {bytes(map(to_byte.__getitem__, piece)): i for piece, i in parsed["model"]["vocab"].items()
                      if piece not in self.special}
        self.library = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=self.ranks,
                                         special_tokens=self.special)

    def encode(self, text: str) -> list[int]:
        try:
            return self.library.encode(text, allowed_special="all")
        except ValueError:  # the library gives up on white space of about a million characters
            return self.encode_any_length(text)

    def encode_any_length(self, text: str) -> list[int]:
        tree = TreeEncoder(self.ranks, SPLIT, {kind: newer_characters(kind) for kind in CHARACTER_KINDS})
        ids: list[int] = []
        marks = "|".join(map(re.escape, self.special))
        for part in re.split(f"({marks})", text) if marks else [text]:
            ids.extend([self.special[part]] if part in self.special else np.frombuffer(tree.encode(part), "<u4").tolist())
        return ids


def pack_documents(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
                   end_id: int = 1, max_tokens: int = 2048, max_segments: int = 512) -> DataFrame:
    """Tokenize documents and pack them, cut where they are longer than a sequence.

    Each document is its ids and then ``end_id``; all its tokens bear loss.  Full
    sequences are cut off its front, and the rest is packed whole.  Returns one
    row per piece: ``(id_col, start, length, token_ids binary, doc_tokens,
    sequence_id, offset)``; ``token_ids`` are little-endian unsigned 32-bit
    integers.  ``tokenizer`` is the text of a ``tokenizers`` JSON file.

    A null text is empty and still has its end id.  Null ids and repeated rows are
    packed like any other; other columns are ignored, and an empty table gives an
    empty result.
    """
    names = [id_col, "start", "length", "token_ids", "doc_tokens", "sequence_id", "offset"]
    whole = pa.int64()

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, packer, kind = ByteLevelTokenizer(tokenizer), Packer([max_tokens, max_segments, max_tokens]), None

        def batch_of(rows: list) -> pa.RecordBatch:
            columns = list(zip(*((*piece, number, offset) for piece, number, offset in rows))) or [()] * 7
            types = (kind, whole, whole, pa.binary(), whole, whole, whole)
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)

        for batch in batches:
            kind = batch.schema.types[0]
            for at in range(0, batch.num_rows, POOL):
                rows, rests = [], []
                part = batch.slice(at, POOL)
                for key, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                    ids = encoding.encode(text or "")
                    ids.append(end_id)
                    n, data = len(ids), np.array(ids, dtype="<u4").tobytes()
                    full = n - n % max_tokens
                    for start in range(0, full, max_tokens):
                        piece = (key, start, max_tokens, data[4 * start:4 * (start + max_tokens)], n)
                        rows.append((piece, packer.next_sequence(), 0))
                    if n > full:
                        rests.append((key, full, n - full, data[4 * full:], n))
                sizes = np.array([x[2] for x in rests], dtype=np.float64).reshape(-1)
                packer.add(np.stack([sizes, np.ones(len(sizes)), sizes], axis=1), rests)
                rows.extend(packer.placed())
                yield batch_of(rows)
        if kind is not None:
            yield batch_of(list(packer.placed(last=True)))

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, F.col(text_col).cast("string")).mapInArrow(
        packed, f"`{id_col}` {kind}, start bigint, length bigint, token_ids binary, doc_tokens bigint, {PLACED}")

"""Byte-level BPE encoding and decoding as a tree of joins.

Encodings form a monoid: those of two halves can be joined without encoding the whole again.  A merge
across the seam only reaches so far.  The tokens next to it are therefore encoded
anew in a window that grows on either side until the tokens at its edge and those outside hold against
each other: encoding the two together gives just these two.  A list of
tokens in which all neighbours hold is the encoding of its bytes, so all tokens outside the
window stand as they are.  A match of any length is thus encoded in time that grows with its length.

Texts are first split into matches of a pattern, which never merge with each other.  Each distinct
match is encoded once per task.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Distinct matches, stretches and pairs of tokens remembered in a task.
REMEMBERED = 500_000
# Matches of more characters, and stretches of more bytes inside a match, are not remembered.
LONG, LONG_STRETCH = 200, 12
# What patterns use and Unicode versions differ in: letters and numbers.
CHARACTER_KINDS = (r"\p{L}", r"\p{N}")
# Tokens joined at once when decoding; longer lists are decoded by halves.
LEAF = 4096


def read_ranks(text: str) -> dict[bytes, int]:
    """The ranks of a file with a base64 token and its rank on each line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(str.split, text.splitlines()) if token}


def newer_characters(kind: str) -> str:
    """Characters of a kind, such as ``\\p{L}``, that tiktoken does not count to it yet.

    The ``regex`` library follows a newer Unicode version, with some more letters and numbers.
    """
    single_bytes = {bytes([b]): b for b in range(256)}
    known = tiktoken.Encoding("characters", pat_str=kind, mergeable_ranks=single_bytes, special_tokens={})
    ours = regex.findall(kind, "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)])))
    # What matches nothing is skipped, so only known characters leave their bytes.
    theirs = set(bytes(known.encode_ordinary("".join(ours))).decode())
    return "".join(c for c in ours if c not in theirs)


class TreeEncoder(dict):
    """Maps a match to its ids as little-endian unsigned 32-bit integers."""

    def __init__(self, ranks: dict[bytes, int], pattern: str, newer: dict[str, str]):
        super().__init__()
        self.ranks = ranks
        self.newer = set().union(*newer.values())
        self.pattern, self.exact = regex.compile(pattern), f"(?V1){pattern}"
        for kind, characters in newer.items():
            self.exact = self.exact.replace(kind, f"[{kind}--[{characters}]]" if characters else kind)
        self.tokens = [b""] * (1 + max(ranks.values()))
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.held: dict[tuple[bytes, bytes], bool] = {}
        self.stretches: dict[bytes, list[bytes]] = {}

    def matches(self, text: str) -> list[str]:
        """What is encoded apart; the slower pattern is for texts with newer characters only."""
        return self.pattern.findall(text) if self.newer.isdisjoint(text) else regex.findall(self.exact, text)

    def merge(self, parts: list[bytes]) -> list[bytes]:
        """Merge neighbours, lowest rank first and then leftmost, until none can be merged."""
        parts, unknown = list(parts), len(self.tokens)
        ranks = [self.ranks.get(a + b, unknown) for a, b in zip(parts, parts[1:])]
        while ranks and (least := min(ranks)) < unknown:
            i = ranks.index(least)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
            del ranks[i]
            if i:
                ranks[i - 1] = self.ranks.get(parts[i - 1] + parts[i], unknown)
            if i < len(ranks):
                ranks[i] = self.ranks.get(parts[i] + parts[i + 1], unknown)
        return parts

    def remember(self, data: bytes, tokens: list[bytes]) -> list[bytes]:
        if len(data) <= LONG_STRETCH:
            if len(self.stretches) > REMEMBERED:
                self.stretches.clear()
            self.stretches[data] = tokens
        return tokens

    def window(self, data: bytes) -> list[bytes]:
        """The encoding of a few bytes by merging alone."""
        return self.stretches.get(data) or self.remember(data, self.merge([bytes([x]) for x in data]))

    def holds(self, a: bytes, b: bytes) -> bool:
        """Whether two neighbouring tokens stay as they are."""
        known = self.held.get((a, b))
        if known is None:
            if len(self.held) > REMEMBERED:
                self.held.clear()
            known = self.held[a, b] = self.window(a + b) == [a, b]
        return known

    def join(self, left: list[bytes], right: list[bytes]) -> list[bytes]:
        """The encoding of two neighbouring stretches of bytes from their encodings."""
        if self.holds(left[-1], right[0]):
            return left + right
        before, after = 1, 1
        while True:
            start = max(0, len(left) - before)
            window = self.window(b"".join(left[start:] + right[:after]))
            left_holds = not start or self.holds(left[start - 1], window[0])
            right_holds = after >= len(right) or self.holds(window[-1], right[after])
            if left_holds and right_holds:
                return left[:start] + window + right[after:]
            before, after = before * (1 if left_holds else 2), after * (1 if right_holds else 2)

    def tree(self, data: bytes) -> list[bytes]:
        """Encode both halves, then join them."""
        if len(data) < 2:
            return [data]
        half = len(data) // 2
        left, right = data[:half], data[half:]
        return self.remember(data, self.join(self.stretches.get(left) or self.tree(left),
                                             self.stretches.get(right) or self.tree(right)))

    def __missing__(self, match: str) -> bytes:
        data = match.encode()
        whole = self.ranks.get(data)
        ids = [whole] if whole is not None else [self.ranks[token] for token in self.tree(data)]
        found = np.array(ids, dtype="<u4").tobytes()
        if len(match) <= LONG:
            if len(self) > REMEMBERED:
                self.clear()
            self[match] = found
        return found

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, self.matches(text)))

    def decode(self, ids: bytes) -> bytes:
        """The bytes of a list of ids; long lists are decoded by halves, joined up the tree."""
        n = len(ids) // 4
        if n <= LEAF:
            return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))
        half = n // 2 * 4
        return self.decode(ids[:half]) + self.decode(ids[half:])


@lru_cache(maxsize=1)
def worker_encoder(ranks: str, pattern: str, newer: tuple[tuple[str, str], ...]) -> TreeEncoder:
    """The encoder that the tasks of one Python worker share, with what it remembers."""
    return TreeEncoder(read_ranks(ranks), pattern, dict(newer))


def encode_and_decode(docs: DataFrame, ranks: str, pattern: str, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """``(id_col, ids binary, decoded binary)`` for every document.

    ``ids`` are little-endian unsigned 32-bit integers, equal to those of the tiktoken library without special
    tokens; ``decoded`` are the bytes that they stand for.  ``ranks`` is the text of
    a ``.tiktoken`` file, which must have all single bytes, and ``pattern`` splits a text into what is encoded apart.

    A null text is encoded like an empty one, to no ids.  Null ids and repeated rows give one row each, an
    empty table gives an empty result, and other columns are ignored.
    """
    newer = tuple((kind, newer_characters(kind)) for kind in CHARACTER_KINDS)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(ranks, pattern, newer)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                ids = [encoder.encode(text or "") for text in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(ids, pa.binary()), pa.array(map(encoder.decode, ids), pa.binary())],
                    names=[id_col, "ids", "decoded"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, F.col(text_col).cast("string")).mapInArrow(
        encoded, f"`{id_col}` {kind}, ids binary, decoded binary")

"""SentencePiece (BPE) encoding and decoding from prefix tables.

For every prefix of a word there is exactly one last token that the encoding of
that prefix ends with.  An automaton over all pieces finds the tokens that end
at a position; the one that is compatible with the last token of the prefix
before it goes into the table.  The ids are then read off backwards.

Two neighbouring tokens are compatible when merging their joined text leaves
just these two.  Each piece keeps its merges in order, with its edges after each,
so that the test replays two short lists and asks at each step whether a merge
across the border would come first.

Pieces that mix letters with other characters don't exist in the usual models, so
texts are cut there, and each distinct word is encoded once per task.  Runs of
several spaces, whose pieces all have the same score, are merged directly.  Where
such pieces have the lowest scores, they merge last, so that the word behind the
spaces has its pieces by then and goes through the table like any other.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
NEVER = float("-inf")
# Distinct words remembered in a task.
REMEMBERED = 500_000

LETTERS = regex.compile(r"[\p{L}\p{M}]")
WORDS = regex.compile(rf"{SPACE}*[\p{{L}}\p{{M}}]+|{SPACE}*[^\p{{L}}\p{{M}}{SPACE}]+|{SPACE}+")
SPACED_WORDS = regex.compile(rf"{SPACE}*[^{SPACE}]+|{SPACE}+")


def merge_steps(text: str, scores: dict[str, float]) -> Iterator[tuple[int, str]]:
    """Merge neighbouring pieces, best score first and then leftmost; yields ``(place, new piece)``."""
    parts, after = list(text), list(range(1, len(text) + 1))
    before = list(range(-1, len(text) - 1))
    heap: list[tuple[float, int, str]] = []

    def offer(i: int) -> None:
        if i >= 0 and after[i] < len(parts):
            joined = parts[i] + parts[after[i]]
            if joined in scores:
                heapq.heappush(heap, (-scores[joined], i, joined))

    for i in range(len(parts)):
        offer(i)
    while heap:
        _, i, joined = heapq.heappop(heap)
        j = after[i]
        if not parts[i] or j >= len(parts) or parts[i] + parts[j] != joined:
            continue
        parts[i], parts[j], after[i] = joined, "", after[j]
        if after[i] < len(parts):
            before[after[i]] = i
        yield i, joined
        offer(before[i])
        offer(i)


class PieceEncoder(dict):
    """Maps a word, with its leading space signs, to its ids as little-endian unsigned 32-bit integers."""

    def __init__(self, model: bytes):
        super().__init__()
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        lib = self.library
        normal = [i for i in range(lib.get_piece_size())
                  if not (lib.is_control(i) or lib.is_unknown(i) or lib.is_byte(i) or lib.is_unused(i))]
        self.ids = {lib.id_to_piece(i): i for i in normal}
        self.scores = {lib.id_to_piece(i): lib.get_score(i) for i in normal}
        self.bytes = [lib.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.automaton = ahocorasick.Automaton()
        for piece in self.ids:
            self.automaton.add_word(piece, piece)
        self.automaton.make_automaton()
        mixed = any(len({bool(LETTERS.match(c)) for c in piece.lstrip(SPACE)}) > 1 for piece in self.ids)
        self.words = SPACED_WORDS if mixed else WORDS
        runs = {piece for piece in self.ids if SPACE * 2 in piece}
        self.spaces_merge_last = all(not piece.strip(SPACE) for piece in runs) and (
            max((self.scores[piece] for piece in runs), default=NEVER)
            < min((score for piece, score in self.scores.items() if len(piece) > 1 and piece not in runs), default=0))
        self.edges: dict[str, tuple[list[float], list[str], list[str]]] = {}
        self.pairs: dict[tuple[str, str], bool] = {}

    def history(self, piece: str) -> tuple[list[float], list[str], list[str]]:
        """Scores of the piece's merges in order, and its left and right edges before each and at the end."""
        found = self.edges.get(piece)
        if found is None:
            scores, lefts, rights = [], [piece[0]], [piece[-1]]
            for i, joined in merge_steps(piece, self.scores):
                scores.append(self.scores[joined])
                lefts.append(joined if i == 0 else lefts[-1])
                rights.append(joined if i + len(joined) == len(piece) else rights[-1])
            found = self.edges[piece] = ([*scores, NEVER], lefts, rights)
        return found

    def compatible(self, a: str, b: str) -> bool:
        """Whether no merge across the border of ``a`` and ``b`` comes before those inside them."""
        known = self.pairs.get((a, b))
        if known is None:
            (in_a, _, rights), (in_b, lefts, _) = self.history(a), self.history(b)
            i = j = 0
            while True:
                across = self.scores.get(rights[i] + lefts[j], NEVER)
                if across > in_a[i] and across >= in_b[j] and across > NEVER:
                    known = False
                    break
                if in_a[i] == in_b[j] == NEVER:
                    known = True
                    break
                if in_a[i] >= in_b[j]:
                    i += 1
                else:
                    j += 1
            self.pairs[a, b] = known
        return known

    def merged(self, word: str) -> list[str]:
        parts = list(word)
        for i, joined in merge_steps(word, self.scores):
            parts[i:i + len(joined)] = [joined] + [""] * (len(joined) - 1)
        return [p for p in parts if p]

    def split(self, word: str) -> list[str]:
        if word[:2] == SPACE * 2:
            spaces = len(word) - len(word.lstrip(SPACE))
            if spaces == len(word) or not self.spaces_merge_last:
                return self.merged(word)
            # The last space joins the others unless a piece of the word has taken it.
            pieces = self.split(word[spaces - 1:])
            alone = pieces[0] == SPACE
            return self.merged(SPACE * (spaces - 1 + alone)) + pieces[alone:]
        last: list[str] = [""] * (len(word) + 1)
        filled = 0
        for end, piece in self.automaton.iter(word):
            end += 1
            while filled < end - 1:  # a character that ends no piece stands alone
                filled += 1
                last[filled] = last[filled] or word[filled - 1]
            if not last[end]:
                start = end - len(piece)
                if not start or self.compatible(last[start], piece):
                    last[end] = piece
        at, parts = len(word), []
        while at:
            parts.append(last[at] or word[at - 1])
            at -= len(parts[-1])
        return parts[::-1]

    def __missing__(self, word: str) -> bytes:
        if len(self) > REMEMBERED:
            self.clear()
        ids: list[int] = []
        for piece in self.split(word):
            known = self.ids.get(piece)
            ids.extend([known] if known is not None else [self.bytes[b] for b in piece.encode()])
        self[word] = found = np.array(ids, dtype="<u4").tobytes()
        return found

    def encode(self, text: str) -> bytes:
        """Ids of a whole text with begin and end ids."""
        words = self.words.findall(SPACE + text.replace(" ", SPACE)) if text else ()
        ends = np.array([self.library.bos_id(), self.library.eos_id()], dtype="<u4")
        return b"".join((ends[:1].tobytes(), *map(self.__getitem__, words), ends[1:].tobytes()))

    def decode(self, ids: bytes) -> str:
        return self.library.decode(np.frombuffer(ids, dtype="<u4").tolist())


def encode_and_decode(docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, ids binary, decoded string)`` for every document.

    ``ids`` are little-endian unsigned 32-bit integers with begin and end ids,
    equal to those of the sentencepiece library; ``decoded`` is their text.
    ``model`` holds the bytes of a BPE model file whose normaliser changes
    nothing but spaces.

    A null text is encoded like an empty one.  Null ids and repeated rows give
    one row each, an empty table gives an empty result, and other columns are
    ignored.
    """
    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder(model)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                ids = [encoder.encode(text or "") for text in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(ids, pa.binary()), pa.array(map(encoder.decode, ids), pa.string())],
                    names=[id_col, "ids", "decoded"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, F.col(text_col).cast("string")).mapInArrow(
        encoded, f"`{id_col}` {kind}, ids binary, decoded string")

"""Licence notices in texts: winnowed fingerprints, then banded alignment.

Texts and templates become words of letters and digits.  Every run of ``GRAM``
words has a hash, and of each ``PICK`` runs in a row the smallest is a fingerprint,
so that any ``GRAM + PICK - 1`` words in common share one.  An inverted index from
fingerprint to template and place gives candidates.  Each candidate is aligned with
its template in a narrow band around the shared place, which allows for changed,
missing and added words, and counts the template's words that it covers.

Some licences differ in a word or two only.  A match therefore counts only if text and
template have the same distinguishing words: names, variants such as Lesser or NoDerivatives,
and version numbers.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from panewise.llm.license_texts import NOTICES
from panewise.llm.textblocks import BYTE_BASE, WORD_BASE, find_words, span_hashes, text_blocks

GRAM, PICK = 2, 3
BAND = 8

# Lower case; ASCII characters other than letters and digits become spaces.
PLAIN = np.array([b if b > 127 or chr(b).isalnum() else 32 for b in range(256)], dtype=np.uint8)
PLAIN[ord("A"):ord("Z") + 1] += 32

# Words that tell licences apart, by what they stand for.
NAMES = {"mit": "mit", "apache": "apache", "bsd": "bsd", "isc": "isc", "gnu": "gnu", "gpl": "gnu", "mozilla": "mpl",
         "mpl": "mpl", "cc": "cc", "creative": "cc", "lesser": "lesser", "affero": "affero",
         "nd": "nd", "noderivatives": "nd", "noderivs": "nd", "derivatives": "nd", "derivs": "nd",
         "nc": "nc", "noncommercial": "nc", "commercial": "nc", "sa": "sa", "sharealike": "sa", "alike": "sa"}
# A number is a version only after one of these, a name or another part of the version; ".0" says nothing.
BEFORE_VERSION = ("version", "v", "license", "by", "attribution")

FOUND = "array<struct<license:string,coverage:double,start:int,end:int>>"
FOUND_TYPE = pa.list_(pa.struct([("license", pa.string()), ("coverage", pa.float64()), ("start", pa.int32()),
                                 ("end", pa.int32())]))


def hashed_words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and bounds of the words, and their hashes."""
    plain = PLAIN[data]
    starts, ends, words = find_words(plain, bounds)
    return starts, ends, words, span_hashes(plain, starts, ends, BYTE_BASE)


def winnow(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and values of the fingerprints in a sequence of word hashes."""
    n = len(hashes) - GRAM + 1
    if n < 1:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint64)
    grams = span_hashes(hashes, np.arange(n), np.arange(GRAM, len(hashes) + 1), WORD_BASE)
    rows = np.lib.stride_tricks.sliding_window_view(grams, min(PICK, n))
    smallest = rows.min(axis=1)
    chosen = np.zeros(n, dtype=bool)
    for k in range(rows.shape[1]):
        chosen[k:k + len(smallest)] |= rows[:, k] == smallest
    at = np.flatnonzero(chosen)
    return at, grams[at]


def _word_hashes(words: Iterable[str]) -> list[int]:
    data = np.frombuffer(" ".join(words).encode(), dtype=np.uint8)
    return hashed_words(data, np.array([0, len(data)]))[3].tolist()


NAME_OF = dict(zip(_word_hashes(NAMES), NAMES.values()))
NUMBER_OF = dict(zip(_word_hashes("0123456789"), "0123456789"))
V_NUMBER_OF = dict(zip(_word_hashes(f"v{k}" for k in range(10)), "0123456789"))
VERSION_NEXT = set(_word_hashes(BEFORE_VERSION))
# "This library" says nothing, "Library General" is a licence.
LIBRARY_GENERAL = tuple(_word_hashes(["library", "general"]))


def distinguishing(words: list[int]) -> set[str]:
    """What the words, given by their hashes, say about which licence it is."""
    found, version = {"library"} if LIBRARY_GENERAL in zip(words, words[1:]) else set(), False
    for word in words:
        mark = NAME_OF.get(word) or V_NUMBER_OF.get(word) or (NUMBER_OF.get(word) if version else None)
        version = mark is not None or word in VERSION_NEXT
        if mark is not None:
            found.add(mark)
    return found - {"0"}


class TemplateIndex:
    """Inverted index of the templates' fingerprints."""

    def __init__(self, notices: dict[str, list[str]]):
        self.templates, places = [], defaultdict(list)
        for name, texts in notices.items():
            for text in texts:
                data = np.frombuffer(text.encode(), dtype=np.uint8)
                words = hashed_words(data, np.array([0, len(data)]))[3]
                for at, value in zip(*winnow(words)):
                    places[int(value)].append((len(self.templates), int(at)))
                self.templates.append((name, words.tolist(), distinguishing(words.tolist())))
        self.places = dict(places)
        self.values = np.array(sorted(self.places), dtype=np.uint64)

    def hits(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Fingerprints of a text block that some template has too."""
        at, values = winnow(hashes)
        if not len(self.values):
            return at[:0], values[:0]
        near = np.minimum(np.searchsorted(self.values, values), len(self.values) - 1)
        known = self.values[near] == values
        return at[known], values[known]


def align(template: list[int], text: list[int], shift: int) -> tuple[int, int, int]:
    """``(matched words, first, end)`` of the best alignment within ``BAND`` words of ``shift``.

    Word ``i`` of the template may match words ``i + shift - BAND`` to ``i +
    shift + BAND`` of the text.  Of equally good alignments the shortest counts.
    """
    # For each text word in the band: matches, minus the length, and the first matched word.
    before: dict[int, tuple[int, int, int, int]] = {}
    for i, word in enumerate(template):
        now: dict[int, tuple[int, int, int, int]] = {}
        best = (0, 0, -1, -1)
        for j in range(max(0, i + shift - BAND), min(len(text), i + shift + BAND + 1)):
            kept = before.get(j, (0, 0, -1, -1))
            if text[j] == word:
                last = before.get(j - 1, (0, 0, -1, -1))
                first = last[2] if last[0] else j
                kept = max(kept, (last[0] + 1, first - j, first, j + 1))
            best = now[j] = max(best, kept)
        # Beyond the band's end the best stays reachable for the next word.
        now[i + shift + BAND + 1] = best
        before = now
    matched, _, first, end = max(before.values(), default=(0, 0, -1, -1))
    return matched, first, end


def text_licenses(index: TemplateIndex, words: list[int], hits: list[tuple[int, int]],
                  min_coverage: float) -> list[tuple[int, int, str, float]]:
    """``(first word, end word, licence, coverage)`` without matches inside better ones."""
    tried: dict[tuple[int, int], int] = {}
    found = []
    for at, value in hits:
        for template, place in index.places[value]:
            shift = at - place
            # Places on nearly the same diagonal belong to one alignment.
            if any(abs(shift - s) <= BAND // 2 for s in (tried.get((template, k), shift + BAND) for k in
                                                         range(shift // BAND - 1, shift // BAND + 2))):
                continue
            tried[template, shift // BAND] = shift
            name, own, marks = index.templates[template]
            low = max(0, shift - BAND)
            near = words[low:shift + len(own) + BAND + 1]
            # No alignment matches more words than stand there in any order.
            there = set(near)
            if sum(word in there for word in own) / len(own) < min_coverage:
                continue
            matched, first, end = align(own, near, shift - low)
            if matched and matched / len(own) >= min_coverage and distinguishing(near[first:end]) == marks:
                found.append((matched, matched / len(own), first + low, end + low, name))
    taken: list[tuple[int, int, str, float]] = []
    for _, coverage, first, end, name in sorted(found, key=lambda x: (-x[0], -x[1], x[2:])):
        if not any(first < b and a < end for a, b, _, _ in taken):
            taken.append((first, end, name, coverage))
    return sorted(taken)


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  notices: dict[str, list[str]] | None = None, min_coverage: float = 0.8) -> DataFrame:
    """``(id_col, licenses)``: the licence notices in every document.

    Each has ``license``, ``coverage`` (share of the template's words found, in
    order), ``start`` and ``end`` (code points, end exclusive).  Notices of another
    version or variant than a template's are not reported under its name.  Where matches overlap, the one with more words counts, then the fuller one.

    Null and empty texts have no licence.  Null ids and repeated rows are scanned
    like any other; other columns are ignored.
    """
    notices = NOTICES if notices is None else notices

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = TemplateIndex(notices)
        for batch in batches:
            out: list[list[dict]] = [[] for _ in range(batch.num_rows)]
            for base, _, data, bounds in text_blocks(batch.column(1)):
                starts, ends, words, hashes = hashed_words(data, bounds)
                by_row = defaultdict(list)
                at, values = index.hits(hashes)
                for row, place, value in zip((np.searchsorted(words, at, "right") - 1).tolist(), at.tolist(), values.tolist()):
                    by_row[row].append((place - int(words[row]), value))
                for row, hits in by_row.items():
                    first_word = words[row]
                    own = hashes[first_word:words[row + 1]].tolist()
                    for a, b, name, coverage in text_licenses(index, own, hits, min_coverage):
                        # Every byte but those that continue a character counts as a code point.
                        lead = (data[bounds[row]:ends[first_word + b - 1]] & 0xC0) != 0x80
                        start = int(lead[:starts[first_word + a] - bounds[row]].sum())
                        out[base + row].append({"license": name, "coverage": coverage, "start": start,
                                                "end": int(lead.sum())})
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(out, FOUND_TYPE)], names=[id_col, "licenses"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(scanned, f"`{id_col}` {kind}, licenses {FOUND}")

"""Substring de-duplication by hashing every window of words.

A window is ``window_words`` consecutive words of one document.  A word is
removed when it lies in a window whose words also occur, in this order, in a
document with a smaller id.  Overlapping windows merge into maximal intervals.

Every window gets a Rabin-Karp hash from running sums.  Tasks sort the windows
of some megabytes of text and send them on by hash range, one packed row per
range.  Where several documents of such a block share a window, only the one with
the smallest id is sent, and the others are known to be repeats; a passage in
a third of all documents thus reaches its range a few times per block of text.
Hashes have 64 bits: among ``n`` windows, ``n * n / 2**65`` false matches are expected.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from panewise.llm.textblocks import (BYTE_BASE, WORD_BASE, find_words, span_hashes, text_blocks)

# Text whose windows are sorted together before they are sent.
SORTED_BYTES = 4_000_000
# Text whose windows meet in one range, about nine bytes for each of its words.
RANGE_BYTES = 8_000_000

PACKED = "range int, id bigint, hashes binary, places binary, ids binary, firsts binary"


def pack(values: np.ndarray) -> bytes:
    """Non-negative integers as bytes, all lowest bytes first, without leading zero bytes."""
    values = values.astype(np.uint64)
    width = max(1, (int(values.max()).bit_length() + 7) // 8) if len(values) else 1
    planes = values.view(np.uint8).reshape(-1, 8)[:, :width]
    return bytes([width]) + planes.T.tobytes()


def unpack(data: bytes) -> np.ndarray:
    planes = np.frombuffer(data, dtype=np.uint8, offset=1).reshape(data[0], -1)
    out = np.zeros((planes.shape[1], 8), dtype=np.uint8)
    out[:, :data[0]] = planes.T
    return out.view(np.uint64).reshape(-1)


def repeats(hashes: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order by hash, and for each window in that order whether a smaller id has the same hash."""
    order = np.argsort(hashes)
    by_hash = hashes[order]
    new = np.ones(len(order), dtype=bool)
    new[1:] = by_hash[1:] != by_hash[:-1]
    heads = np.flatnonzero(new)
    owners = ids[order]
    smallest = np.minimum.reduceat(owners, heads) if len(heads) else owners
    return order, owners > np.repeat(smallest, np.diff(np.append(heads, len(order))))


def _by_document(ids: np.ndarray, places: np.ndarray) -> Iterator[tuple[int, bytes]]:
    order = np.lexsort((places, ids))
    ids, places = ids[order], places[order]
    heads = np.flatnonzero(np.append(True, ids[1:] != ids[:-1])) if len(ids) else []
    for a, b in zip(heads, [*heads[1:], len(ids)]):
        yield int(ids[a]), pack(places[a:b])


def _sort_windows(window_words: int, ranges: int):
    schema = pa.schema([("range", pa.int32()), ("id", pa.int64()), ("hashes", pa.binary()), ("places", pa.binary()),
                        ("ids", pa.binary()), ("firsts", pa.binary())])

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            all_ids = batch.column(0).to_numpy(zero_copy_only=False)
            for first, end, data, bounds in text_blocks(batch.column(1), SORTED_BYTES):
                starts, ends, words = find_words(data, bounds)
                n = np.maximum(np.diff(words) - window_words + 1, 0)
                if not n.any():
                    continue
                has = np.flatnonzero(n)
                doc_ids, firsts = all_ids[first:end][has], np.cumsum(n[has]) - n[has]
                row = np.repeat(np.arange(len(has)), n[has])
                place = np.arange(len(row)) - firsts[row]
                head = words[:-1][has][row] + place
                hashes = span_hashes(span_hashes(data, starts, ends, BYTE_BASE), head, head + window_words, WORD_BASE)
                order, later = repeats(hashes, doc_ids[row])
                rows = [(_part(key, ranges), key, None, places, None, None)
                        for key, places in _by_document(doc_ids[row[order[later]]], place[order[later]])]
                order = order[~later]
                hashes = hashes[order]
                cuts = np.searchsorted((hashes >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32),
                                       np.arange(ranges + 1, dtype=np.uint64))
                for k in np.flatnonzero(np.diff(cuts)):
                    a, b = cuts[k], cuts[k + 1]
                    used, index = np.unique(row[order[a:b]], return_inverse=True)
                    shift = (np.cumsum(n[has][used]) - n[has][used])
                    rows.append((int(k), None, pack(np.diff(hashes[a:b], prepend=np.uint64(0))),
                                 pack(shift[index] + place[order[a:b]]), doc_ids[used].tobytes(), pack(shift)))
                yield pa.RecordBatch.from_arrays([pa.array(x, type=f.type) for x, f in zip(zip(*rows), schema)],
                                                 schema=schema)
    return packed


def _part(key: int, parts: int) -> int:
    return crc32(str(key).encode()) % parts


def _find_repeats(parts: int):
    def found(group: pa.Table) -> pa.Table:
        """Windows of one hash range that a document with a smaller id has as well, by part of the documents."""
        repeated, hashes, ids, places = [], [], [], []
        for batch in group.select(["id", "hashes", "places", "ids", "firsts"]).to_batches():
            for key, packed, at, owners, firsts in zip(*(c.to_pylist() for c in batch.columns)):
                if key is not None:
                    repeated.append((key, at))
                    continue
                owners, firsts, at = np.frombuffer(owners, dtype=np.int64), unpack(firsts), unpack(at)
                index = np.searchsorted(firsts, at, side="right") - 1
                hashes.append(np.cumsum(unpack(packed), dtype=np.uint64))
                ids.append(owners[index])
                places.append((at - firsts[index]).astype(np.int32))
        if hashes:
            ids, places = np.concatenate(ids), np.concatenate(places)
            order, later = repeats(np.concatenate(hashes), ids)
            repeated.extend(_by_document(ids[order[later]], places[order[later]]))
        by_part = defaultdict(list)
        for key, packed in repeated:
            by_part[_part(key, parts)].append((key, packed))
        rows = [(part, [x[0] for x in own], [x[1] for x in own]) for part, own in by_part.items()]
        columns = zip(*rows) if rows else ([], [], [])
        return pa.table([pa.array(list(c), t) for c, t in zip(
            columns, (pa.int32(), pa.list_(pa.int64()), pa.list_(pa.binary())))], names=["part", "ids", "places"])
    return found


def _intervals(gone: np.ndarray, words: np.ndarray) -> list[pa.Array]:
    """Starts and ends of the maximal runs of removed words, counted from each text's first word."""
    begins, stops = gone.copy(), gone.copy()
    begins[1:] &= ~gone[:-1]
    stops[:-1] &= ~gone[1:]
    heads, tails = words[:-1][words[:-1] < len(gone)], words[1:][words[1:] > 0] - 1
    begins[heads], stops[tails] = gone[heads], gone[tails]
    begins, stops = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    runs = np.searchsorted(begins, words)
    base = np.repeat(words[:-1], np.diff(runs))
    return [pa.ListArray.from_arrays(pa.array(runs, pa.int32()), pa.array(x - base, pa.int32()))
            for x in (begins, stops)]


def _remove(window_words: int):
    names = ["id", "n_words", "n_removed", "kept_text", "removed_from", "removed_to", "carried"]

    def cleaned(docs: pa.Table, found: pa.Table) -> pa.Table:
        """The documents of one part without the repeated windows found in all ranges."""
        pairs = [(key, unpack(packed)) for keys, packs in zip(found["ids"].to_pylist(), found["places"].to_pylist())
                 for key, packed in zip(keys, packs)]
        pairs.sort(key=lambda x: x[0])
        hit_ids = np.repeat(np.array([x[0] for x in pairs], dtype=np.int64), [len(x[1]) for x in pairs])
        hits = np.concatenate([np.zeros(0, np.int64), *(x[1].astype(np.int64) for x in pairs)])
        out = []
        for batch in docs.select(["id", "text", "carried"]).to_batches():
            known = batch.column(0).is_valid().to_numpy(zero_copy_only=False)
            ids = batch.column(0).fill_null(0).to_numpy(zero_copy_only=False)
            lows, highs = np.searchsorted(hit_ids, ids, "left"), np.searchsorted(hit_ids, ids, "right")
            for first, end, data, bounds in text_blocks(batch.column(1)):
                starts, ends, words = find_words(data, bounds)
                low, n = lows[first:end], np.where(known, highs - lows, 0)[first:end]
                row = np.repeat(np.arange(end - first), n)
                at = words[row] + hits[low[row] + np.arange(len(row)) - (np.cumsum(n) - n)[row]]
                at = at[at + window_words <= words[row + 1]]
                change = np.bincount(at, minlength=len(starts) + window_words + 1)
                change[window_words:] -= np.bincount(at, minlength=len(starts) + 1)[:len(starts) + 1]
                gone = np.cumsum(change)[:len(starts)] > 0
                # A removed word goes with the space after it; all else stays as it is.
                stops = np.append(starts[1:], len(data))
                has = words[1:] > words[:-1]
                stops[words[1:][has] - 1] = bounds[1:][has]
                edges = np.zeros(len(data) + 1, dtype=np.int8)
                edges[starts[gone]] += 1
                edges[stops[gone]] -= 1
                stays = np.cumsum(edges[:-1], dtype=np.int8) == 0
                kept = pa.LargeStringArray.from_buffers(
                    end - first, pa.py_buffer(np.concatenate(([0], np.cumsum(stays)))[bounds].astype(np.int64)),
                    pa.py_buffer(data[stays]))
                n_words, n_removed = np.diff(words), np.diff(np.concatenate(([0], np.cumsum(gone)))[words])
                out.append(pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, end - first), pa.array(n_words, pa.int64()),
                     pa.array(n_removed, pa.int64()), kept.cast(pa.string()), *_intervals(gone, words),
                     batch.column(2).slice(first, end - first)], names=names))
        return pa.Table.from_batches(out, schema=pa.schema(list(zip(names, (
            pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.list_(pa.int32()), pa.list_(pa.int32()),
            docs.schema.field("carried").type)))))
    return cleaned


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             window_words: int = 13, carry: Sequence[str] = ()) -> DataFrame:
    """Every document without the passages that a document with a smaller id has.

    Returns ``(id_col, n_words, n_removed, kept_text, removed_from,
    removed_to)`` and the columns named in ``carry``: the text without the removed
    words and the spaces after them, and the removed intervals as word positions,
    ends exclusive.

    Ids must be integers.  Null and empty texts have no words.  Rows with a null
    id keep all their words and cause no removal.  Repeated rows are one
    document and remove nothing from each other.  Texts shorter than a window
    stay whole.  An empty table gives an empty result; other columns are ignored.
    """
    carried = F.struct(*[F.col(c).alias(f"c{k}") for k, c in enumerate(carry)]) if carry else F.lit(True)
    docs = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"), carried.alias("carried"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ranges = 1 + size // RANGE_BYTES
    parts = 4 * ranges
    windows = docs.where(F.col("id").isNotNull()).select("id", "text").mapInArrow(_sort_windows(window_words, ranges), PACKED)
    found = windows.groupBy("range").applyInArrow(_find_repeats(parts), "part int, ids array<bigint>, "
                                                  "places array<binary>")
    # A row without an id goes to a part by its text.
    key = F.coalesce(F.col("id").cast("string"), F.col("text"), F.lit(""))
    dealt = docs.withColumn("part", F.pmod(F.crc32(key), F.lit(parts)).cast("int"))
    kept = StructType.fromDDL("id bigint, n_words bigint, n_removed bigint, kept_text string, removed_from array<int>, "
                              "removed_to array<int>")
    out = dealt.groupBy("part").cogroup(found.groupBy("part")).applyInArrow(
        _remove(window_words), kept.add("carried", docs.schema["carried"].dataType))
    found_cols = ["n_words", "n_removed", "kept_text", "removed_from", "removed_to"]
    return out.select(F.col("id").alias(id_col), *found_cols,
                      *[F.col(f"carried.c{k}").alias(c) for k, c in enumerate(carry)])

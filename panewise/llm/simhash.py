"""SimHash near-duplicates, found by multi-index hashing.

Every text gets a 64-bit fingerprint in which similar texts differ in few bits.
Two fingerprints link when they differ in at most ``max_distance`` bits; texts
joined by links form a group.

The search cuts fingerprints into segments.  When two of them differ in at most
``max_distance`` bits, then at least one segment differs in so few bits that
looking up the small Hamming ball around that segment finds the other one.  The
hits are verified on all 64 bits inside the join.

Equal fingerprints are merged before the search.  The search runs twice: the
first pass only compares each fingerprint with its neighbours in segment order,
which already joins most members of large groups; the second pass is the full
search, in which pairs that are joined already are left out.  Groups are exact,
and a group of many copies never turns into all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panewise.llm.components import connected_components, saved
from panewise.llm.textblocks import find_words, joined_by_one_space, text_blocks

BITS = 64
SEED = 42
# Rows summed at once in 16-bit counters.
COUNTER_ROWS = 60_000
# Fingerprints with one key from which on comparing them costs more than further look-ups.
CROWDED = 500
# For each half byte: its four bits as four 16-bit counters of one number.
HALF_BYTE = np.array([sum(1 << 16 * k for k in range(4) if v >> k & 1) for v in range(16)], dtype=np.uint64)

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32


def majority_bits(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """For each run of hashes, the number whose bits are set in over half of the run."""
    counts = np.diff(bounds)
    out = np.zeros(len(counts), dtype=np.uint64)
    full = np.flatnonzero(counts)
    if not len(full):
        return out
    cuts = np.union1d(bounds[full], np.arange(0, len(hashes), COUNTER_ROWS))
    first = np.searchsorted(cuts, bounds[full])
    for k in range(0, BITS, 4):
        sums = np.add.reduceat(HALF_BYTE[(hashes >> np.uint64(k)) & np.uint64(15)], cuts)
        for j in range(4):
            ones = np.add.reduceat((sums >> np.uint64(16 * j)) & np.uint64(0xFFFF), first)
            out[full] |= (2 * ones > counts[full].astype(np.uint64)).astype(np.uint64) << np.uint64(k + j)
    return out


def text_fingerprints(column: pa.Array, shingle_words: int) -> np.ndarray:
    """Fingerprints of lower-cased texts from their word shingles, repeats included."""
    out = np.zeros(len(column), dtype=np.uint64)
    digest = xxhash.xxh64_intdigest
    for first, end, data, bounds in text_blocks(column):
        data = LOWER[data]
        starts, ends, words = find_words(data, bounds)
        data, bounds = joined_by_one_space(data, starts, ends, words)
        starts, ends, words = find_words(data, bounds)
        # A text with fewer words than a shingle is one shingle.
        n_words = np.diff(words)
        n = np.where(n_words >= shingle_words, n_words - shingle_words + 1, np.minimum(n_words, 1))
        runs = np.concatenate(([0], np.cumsum(n)))
        row = np.repeat(np.arange(len(n)), n)
        head = words[:-1][row] + np.arange(runs[-1]) - runs[:-1][row]
        tail = np.minimum(head + shingle_words, words[1:][row]) - 1
        text = data.tobytes()
        spans = zip(starts[head].tolist(), ends[tail].tolist())
        hashes = np.fromiter((digest(text[a:b], SEED) for a, b in spans), dtype=np.uint64, count=len(head))
        out[first:end] = majority_bits(hashes, runs)
    return out


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle_words: int = 4) -> DataFrame:
    """``(id_col, fingerprint bigint)`` of every text; a text without words has fingerprint 0."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = text_fingerprints(batch.column(1), shingle_words)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))],
                                             names=[id_col, "fingerprint"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(hashed, f"`{id_col}` {kind}, fingerprint bigint")


def segment_plan(segments: int, max_distance: int) -> list[tuple[int, int, int]]:
    """``(first bit, width, radius)`` of the segments to search.

    With ``max_distance = a * segments + b``, either one of the first ``b + 1``
    segments differs in at most ``a`` bits, or one of the others in fewer.
    """
    a, b = divmod(max_distance, segments)
    edges = [BITS * k // segments for k in range(segments + 1)]
    plan = [(edges[k], edges[k + 1] - edges[k], a if k <= b else a - 1) for k in range(segments)]
    return [x for x in plan if x[2] >= 0]


def segments_for(n_prints: int) -> int:
    """How many segments suit a table of this size.

    Three need few look-ups.  Two wider ones need ten times as many, which pays once
    more than ``CROWDED`` fingerprints share each key of a third of the bits.
    """
    return 3 if n_prints <= CROWDED << (BITS // 3) else 2


def _segment(bits, first: int, width: int):
    return F.shiftrightunsigned(bits, first).bitwiseAND(F.lit((1 << width) - 1))


def _key(segment: int, value):
    return value.bitwiseOR(F.lit(segment << 58))


def _ball(segment: int, first: int, width: int, radius: int):
    """The look-ups around one segment.  Of two parts that differ, only the smaller looks up the other."""
    part = _segment(F.col("fingerprint"), first, width)
    flips = [sum(1 << i for i in bits) for r in range(radius + 1) for bits in combinations(range(width), r)]
    ahead = F.filter(F.array(*[F.lit(x).cast("bigint") for x in flips]), lambda x: part.bitwiseXOR(x) >= part)
    return F.transform(ahead, lambda x: F.struct(_key(segment, part.bitwiseXOR(x)).alias("key"),
                                                 (x == 0).alias("same")))


def link_fingerprints(prints: DataFrame, segments: int = 3, max_distance: int = 4) -> DataFrame:
    """``(fingerprint, component)``: for each distinct fingerprint that has a
    link, the smallest fingerprint (as a signed number) of its group."""
    near = lambda a, b: F.bit_count(F.col(a).bitwiseXOR(F.col(b))) <= max_distance
    plan = segment_plan(segments, max_distance)

    # First pass: neighbours in the order of each rotated fingerprint.
    spread = prints.select(F.col("fingerprint").alias("a"), F.explode(F.array(
        *[F.struct(F.lit(k).alias("segment"), _segment(F.col("fingerprint"), first, width).alias("part"))
          for k, (first, width, _) in enumerate(plan)])).alias("s")).select("a", "s.*")
    order = Window.partitionBy("segment", "part").orderBy("a")
    close = (spread.withColumn("earlier", F.array(*[F.lag("a", k).over(order) for k in (1, 2, 3)]))
             .select("a", F.explode("earlier").alias("b")).where(F.col("b").isNotNull() & near("a", "b")))
    joined = saved(connected_components(close, "a", "b"), "simhash-near")
    marked = saved(prints.join(joined, prints["fingerprint"] == joined["node"], "left")
                   .select("fingerprint", F.coalesce("component", "fingerprint").alias("component")), "simhash-marked")

    # Second pass: the whole search, without pairs that are joined already.
    tables = [F.struct(_key(k, _segment(F.col("fingerprint"), first, width)).alias("key"))
              for k, (first, width, _) in enumerate(plan)]
    probes = [_ball(k, *where) for k, where in enumerate(plan)]
    table = marked.select(F.col("fingerprint").alias("b"), F.col("component").alias("cb"),
                          F.explode(F.array(*tables)).alias("t")).select("b", "cb", "t.key")
    probe = marked.select(F.col("fingerprint").alias("a"), F.col("component").alias("ca"),
                          F.explode(F.flatten(F.array(*probes))).alias("p")).select("a", "ca", "p.*")
    found = probe.join(table, (probe["key"] == table["key"]) & (F.col("ca") != F.col("cb")) & near("a", "b")
                       & (~F.col("same") | (F.col("a") < F.col("b")))).select("ca", "cb").distinct()
    merged = connected_components(found, "ca", "cb")
    return (marked.join(merged, marked["component"] == merged["node"], "left")
            .select("fingerprint", F.coalesce(merged["component"], marked["component"]).alias("component")))


def simhash_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4,
                   max_distance: int = 4, segments: int | None = None) -> DataFrame:
    """Fingerprint and group of every document.

    Returns ``(id_col, fingerprint bigint, component_id)``; ``component_id`` is
    the smallest id reachable over links of at most ``max_distance`` differing
    bits, the document itself included.

    Null and empty texts have fingerprint 0, which links like any other.  Rows
    with a null id are left out.  Repeated rows give repeated results.  Other
    columns are ignored, and an empty table gives an empty result.  More
    ``segments`` mean fewer look-ups and more rows met by each; the result is the
    same.  By default their number follows that of the distinct fingerprints.
    """
    prints = saved(fingerprints(docs.where(F.col(id_col).isNotNull()), id_col, text_col, shingle_words), "simhash")
    distinct = saved(prints.groupBy("fingerprint").agg(F.min(id_col).alias("first_id")), "simhash-distinct")
    groups = link_fingerprints(distinct.select("fingerprint"), segments or segments_for(distinct.count()), max_distance)
    named = saved(distinct.join(groups, "fingerprint"), "simhash-groups")
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    by_print = named.join(smallest, "component").select("fingerprint", "component_id")
    return prints.join(by_print, "fingerprint").select(id_col, "fingerprint", "component_id")


def keep_first_of_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4,
                         max_distance: int = 4) -> DataFrame:
    """The documents whose id is the smallest of their group, with all their columns.

    Rows with a null id are kept, as they can't be compared.
    """
    groups = simhash_groups(docs, id_col, text_col, shingle_words, max_distance)
    dropped = groups.where(F.col(id_col) != F.col("component_id")).select(F.col(id_col).alias("_dropped")).distinct()
    return docs.join(dropped, docs[id_col] == dropped["_dropped"], "left_anti")

"""Near-duplicate embeddings from a pivot-permutation index.

Reference vectors (pivots) describe every vector by its ``nearest`` most similar
pivots.  Vectors that share at least ``shared`` of them are compared, all others
are not.  The inverted lists belong to pairs of pivots: two vectors with enough
pivots in common meet in the list of their two lowest common ones, because these
lie among the first ``nearest - shared + 2`` of either.  Each pair is thus
compared in one list only, where its shared pivots are counted and its cosine is
verified in double precision.

The number of pivots follows the square root of the number of vectors, so that lists keep
their length and the comparisons grow with the table, not with its square.  Vectors of each
length have an index of their own.  Those of a rare length (at most ``CHUNK`` vectors and under
one in a hundred) share a single list.

Equal vectors are merged first.  Long lists are cut into chunks, and each pair of
chunks is a task of its own, so that a list holding a third of all vectors spreads
over the cluster.  What leaves a task are link counts and spanning links, never
all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panewise.llm.components import connected_components, saved

# Vectors compared at once in one task.
CHUNK = 2000
ROWS = 256


class Index(NamedTuple):
    """How vectors of one length are described and found."""

    pivots: np.ndarray
    nearest: int
    shared: int


def index_of(indexes: dict[int, Index], size: int) -> Index:
    """The index of a vector length; without one, two pivots that every vector shares give a single list."""
    return indexes.get(size) or Index(np.array([[1.0], [-1.0]]) * np.eye(1, size), 2, 2)


def pivots_for(vectors: int, most: int = 8192) -> int:
    """Pivots for a number of vectors: 250 for 50,000 and twice as many for four times the vectors."""
    return min(most, max(64, round(1.12 * vectors ** 0.5)))


def choose_pivots(vectors: DataFrame, pivots: int, apart: float = 0.7) -> np.ndarray:
    """Up to ``pivots`` unit vectors from a sample of at most eight times as many rows, 4,000 at least.

    A pivot is taken only if its cosine to those before it is below ``apart``;
    else one dense group would take many places.
    """
    rows = vectors.orderBy(F.xxhash64("id"), "id").limit(max(4000, 8 * pivots)).select("vector").toArrow()
    sample = unit(_matrix(rows["vector"].combine_chunks()))
    chosen, n = np.zeros((pivots, sample.shape[1])), 0
    for v in sample:
        if n < pivots and (chosen[:n] @ v < apart).all():
            chosen[n] = v
            n += 1
    return chosen[:n]


def unit(x: np.ndarray) -> np.ndarray:
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def nearest_pivots(x: np.ndarray, pivots: np.ndarray, nearest: int) -> np.ndarray:
    """For each vector the ids of its most similar pivots, ascending."""
    return np.sort(np.argsort(-(x @ pivots.T), axis=1, kind="stable")[:, :nearest], axis=1)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _list_keys(near: np.ndarray, n_pivots: int, shared: int) -> np.ndarray:
    """Numbers of the pivot pairs in whose lists each vector stands."""
    prefix = near.shape[1] - shared + 2
    return np.stack([near[:, i] * n_pivots + near[:, j] for i, j in combinations(range(prefix), 2)], axis=1)


def _of_one_length(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Batches of at most ``CHUNK`` vectors of one length, with that length."""
    for batch in batches:
        sizes = pc.list_value_length(batch.column(2)).to_numpy()
        for size in np.unique(sizes).tolist():
            rows = batch.take(pa.array(np.flatnonzero(sizes == size)))
            for at in range(0, rows.num_rows, CHUNK):
                yield size, rows.slice(at, CHUNK)


def _post(indexes: dict[int, Index], chunks: dict[tuple[int, int], int] | None):
    """Postings ``(size, list)`` alone, or with the vectors and the pair of chunks they belong to."""
    def posted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for size, part in _of_one_length(batches):
            pivots, nearest, shared = index_of(indexes, size)
            near = nearest_pivots(unit(_matrix(part.column(2))), pivots, nearest)
            keys = _list_keys(near, len(pivots), shared)
            if chunks is None:
                yield pa.RecordBatch.from_arrays([pa.array(np.full(keys.size, size, np.int32)), pa.array(keys.reshape(-1))],
                                                 names=["size", "list"])
                continue
            ids = part.column(0).to_numpy()
            rows, lists, low, high, own = [], [], [], [], []
            for i, key in zip(np.repeat(np.arange(len(keys)), keys.shape[1]).tolist(), keys.reshape(-1).tolist()):
                m = chunks.get((size, key), 1)
                c = int(ids[i]) * 0x9E3779B1 % 0xFFFFFFFB % m
                for other in range(m):
                    rows.append(i)
                    lists.append(key)
                    low.append(min(c, other))
                    high.append(max(c, other))
                    own.append(c)
            taken = part.take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [pa.array([size] * len(rows), pa.int32()), pa.array(lists, pa.int64()), pa.array(low, pa.int32()),
                 pa.array(high, pa.int32()), pa.array(own, pa.int32()),
                 pa.array(list(near[rows].astype(np.int32)), pa.list_(pa.int32())), *taken.columns],
                names=["size", "list", "low", "high", "own", "near", "id", "copies", "vector"])
    return posted


def _spanning(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` nodes the smallest node that it reaches over the links ``a - b``."""
    label = np.arange(n)
    while True:
        before = label.copy()
        least = np.minimum(label[a], label[b])
        np.minimum.at(label, a, least)
        np.minimum.at(label, b, least)
        label = label[label]
        if (label == before).all():
            return label


def _compare(indexes: dict[int, tuple[int, int]], threshold: float):
    def compared(group: pa.Table) -> pa.Table:
        """Links between the vectors of two chunks of one list (or within one chunk)."""
        group = group.combine_chunks()
        key = group["list"][0].as_py()
        n_pivots, shared = indexes.get(group["size"][0].as_py(), (2, 2))
        own, within = group["own"].to_numpy(), group["low"][0] == group["high"][0]
        ids, copies = group["id"].to_numpy(), group["copies"].to_numpy()
        x = unit(_matrix(group["vector"].combine_chunks()))
        near = _matrix(group["near"].combine_chunks()).astype(np.int32)
        # Two vectors that share a lower pivot than the list's pair are compared elsewhere.
        lower = (near < key % n_pivots) & (near != key // n_pivots)
        first = np.where(lower.any(axis=1), near[np.arange(len(x)), lower.argmax(axis=1)], n_pivots + np.arange(len(x)))
        order = np.argsort(first, kind="stable")
        first, x, near, lower, own, ids, copies = (v[order] for v in (first, x, near, lower, own, ids, copies))
        ends_a, ends_b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for a in range(0, len(x), ROWS):
            b = min(a + ROWS, len(x))
            start = int(np.searchsorted(first, first[a], "right")) if first[a] == first[b - 1] and b - a > 1 else a
            i, j = np.nonzero(x[a:b] @ x[start:].T >= threshold)
            i, j = i + a, j + start
            keep = (i < j) & (within | (own[i] != own[j]))
            i, j = i[keep], j[keep]
            for at in range(0, len(i), 100_000):
                p, q = i[at:at + 100_000], j[at:at + 100_000]
                common = (near[p][:, :, None] == near[q][:, None, :]).any(axis=2)
                here = ~(common & lower[p]).any(axis=1) & (common.sum(axis=1) >= shared)
                ends_a.append(p[here])
                ends_b.append(q[here])
        i, j = np.concatenate(ends_a), np.concatenate(ends_b)
        links = np.bincount(i, copies[j], len(x)) + np.bincount(j, copies[i], len(x))
        root = _spanning(len(x), i, j)
        hit = np.flatnonzero(links)
        return pa.table({"id": pa.array(ids[hit], pa.int64()), "links": pa.array(links[hit].astype(np.int64)),
                         "root": pa.array(ids[root[hit]], pa.int64())})
    return compared


def near_duplicate_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                           threshold: float = 0.95, pivots: int | None = None, nearest: int = 8,
                           shared: int = 3) -> DataFrame:
    """Links and group of every vector: ``(id_col, n_links, component_id, kept)``.

    Vectors link at a cosine of at least ``threshold``.  ``n_links`` counts the
    other vectors linked directly, ``component_id`` is the smallest id reachable
    over links, and ``kept`` marks the vector that has it.  The index can miss
    links: fewer for smaller ``shared``, at the cost of longer lists.  ``pivots`` are
    chosen by the number of vectors (``pivots_for``) unless given.

    Vectors that are null, empty, zero, or hold null or non-finite numbers link
    with nothing; others link with vectors of their own length.  Rows
    with a null id are left out; rows that repeat an id count as vectors of their
    own.  An empty table gives an empty result; other columns are ignored.
    """
    sound = (F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
             & F.exists("vector", lambda x: x != 0))
    rows = vectors.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    distinct = saved(rows.where(sound).groupBy("vector").agg(F.min("id").alias("id"), F.count("*").alias("copies"))
                     .select("id", "copies", "vector"), "vectors")
    # A table has few lengths that are not rare.
    common = min(CHUNK + 1, distinct.count() / 100)
    lengths = distinct.groupBy(F.size("vector").alias("size")).count().where(F.col("count") >= common).collect()
    indexes = {}
    for size, count in lengths:
        chosen = choose_pivots(distinct.where(F.size("vector") == size), pivots or pivots_for(count))
        if min(nearest, shared, len(chosen)) >= 2:  # fewer pivots say nothing
            indexes[size] = Index(chosen, min(nearest, len(chosen)), min(nearest, shared, len(chosen)))
    # Only lists of more than a chunk reach the driver.
    long_lists = (distinct.mapInArrow(_post(indexes, None), "size int, list bigint").groupBy("size", "list").count()
                  .where(F.col("count") > CHUNK).collect())
    chunks = {(r["size"], r["list"]): -(-r["count"] // CHUNK) for r in long_lists}
    found = saved(
        distinct.mapInArrow(_post(indexes, chunks), "size int, list bigint, low int, high int, own int, near array<int>, id bigint, "
                            "copies bigint, vector array<double>")
        .groupBy("size", "list", "low", "high").applyInArrow(
            _compare({size: (len(i.pivots), i.shared) for size, i in indexes.items()}, threshold),
            "id bigint, links bigint, root bigint"), "vector-links")
    groups = connected_components(found, "id", "root").withColumnRenamed("node", "id")
    linked = (distinct.join(found.groupBy("id").agg(F.sum("links").alias("links")), "id", "left")
              .join(groups, "id", "left")
              .select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
                      F.coalesce("component", "id").alias("component")))
    keyed = rows.withColumn("vector", F.when(sound, F.col("vector")))
    return (keyed.join(linked, "vector", "left")
            .select(F.col("id").alias(id_col), F.coalesce("links", F.lit(0)).cast("bigint").alias("n_links"),
                    F.coalesce("component", "id").alias("component_id"),
                    (F.coalesce("component", "id") == F.col("id")).alias("kept")))

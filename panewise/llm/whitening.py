"""Whitening of embeddings from an accurate singular value decomposition.

Whitened vectors have uncorrelated components of variance one.  The steps are:

1. QR factorisations of blocks of centred rows, stacked and factored again, leave one
   small triangle R with the same singular values and right singular vectors as all rows,
2. Householder reflections make R bidiagonal,
3. the differential qd algorithm with shifts (dqds) finds the singular values, small
   ones as accurately as large ones,
4. twisted factorisations give the singular vectors, and the reflections lead them back.

Rows stay on the cluster: tasks return sums and triangles of fixed size, which are merged there too.
Nothing is ever squared before it is centred.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panewise.llm.components import saved

EPS = np.finfo(np.float64).eps
# Rows factored at once, and tasks that merge the triangles of all others.
ROWS, MERGERS = 4000, 32


class Whitening(NamedTuple):
    """What vectors of one length are whitened with; ``directions`` has a row for each component."""

    n: int
    sums: list[int]
    variances: np.ndarray
    directions: np.ndarray
    total_variance: float


def bidiagonal(r: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, upper diagonal and right factor ``p`` with ``r = u @ b @ p.T`` for a square matrix."""
    a, d = r.copy(), len(r)
    p = np.eye(d)

    def reflector(x: np.ndarray) -> np.ndarray:
        """A unit vector whose reflection leaves only the first entry of ``x``."""
        v = x / (np.abs(x).max() or 1.0)
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        return v / (np.linalg.norm(v) or 1.0)

    for k in range(d):
        v = reflector(a[k:, k])
        a[k:, k:] -= 2 * np.outer(v, v @ a[k:, k:])
        if k < d - 2:
            v = reflector(a[k, k + 1:])
            a[k:, k + 1:] -= 2 * np.outer(a[k:, k + 1:] @ v, v)
            p[:, k + 1:] -= 2 * np.outer(p[:, k + 1:] @ v, v)
    return a.diagonal().copy(), a.diagonal(1).copy(), p


def qd_step(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], list[float]]:
    """One differential qd transform; also returns its auxiliary values, all positive if the shift is low enough."""
    new_q, new_e, d = [], [], q[0] - shift
    seen = [d]
    for k, off in enumerate(e):
        new_q.append(d + off)
        ratio = q[k + 1] / new_q[-1] if new_q[-1] else 0.0
        new_e.append(off * ratio)
        d = d * ratio - shift
        seen.append(d)
    return new_q + [d], new_e, seen


def squared_singular_values(diagonal: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """Squared singular values of a bidiagonal matrix without zeros above its diagonal, falling (dqds)."""
    found, q, e, shifted = [], (diagonal ** 2).tolist(), (upper ** 2).tolist(), 0.0
    while q:
        loose = [k for k, off in enumerate(e) if off <= EPS ** 2 * (shifted + min(q[k], q[k + 1]))]
        if not e or len(e) - 1 in loose:
            found.append(shifted + q.pop())
            e = e[:-1]
            continue
        if loose:  # nothing links the two parts any more, so each goes on by itself
            k = loose[0]
            for part, off in ((q[:k + 1], e[:k]), (q[k + 1:], e[k + 1:])):
                found.extend(shifted + squared_singular_values(np.sqrt(part), np.sqrt(off)))
            break
        q, e, seen = qd_step(q, e, 0.0)
        # The sum of 1 / seen is the trace of the inverse, so this stays below the least value.
        shift = 0.0 if min(seen) <= 0 else (1 - 8 * len(q) * EPS) / sum(1 / x for x in seen)
        if shift > EPS * shifted:
            next_q, next_e, seen = qd_step(q, e, shift)
            if min(seen) >= 0:
                q, e, shifted = next_q, next_e, shifted + shift
    return np.sort(found)[::-1]


def twisted_vectors(diagonal: np.ndarray, upper: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Right singular vectors, as rows, of a bidiagonal matrix without zeros above its diagonal."""
    n = len(diagonal)
    main = diagonal ** 2 + np.append(0.0, upper ** 2)
    side = diagonal[:-1] * upper
    least = EPS * (main.max() or 1.0)
    vectors = np.zeros((len(values), n))
    for k, value in enumerate(values):
        down, up = main - value, main - value
        for i in range(1, n):
            down[i] -= side[i - 1] ** 2 / (down[i - 1] or least)
        for i in range(n - 2, -1, -1):
            up[i] -= side[i] ** 2 / (up[i + 1] or least)
        close = vectors[:k][np.abs(values[:k] - value) <= 1e-3 * value]
        best, kept = None, 0.0
        # The twist is where the two factorisations meet with least left over; close values may need another.
        for twist in np.argsort(np.abs(down + up - main + value), kind="stable")[:1 + len(close)]:
            z = np.zeros(n)
            z[twist] = 1.0
            for i in range(twist - 1, -1, -1):
                z[i] = -side[i] * z[i + 1] / (down[i] or least)
            for i in range(twist + 1, n):
                z[i] = -side[i - 1] * z[i - 1] / (up[i] or least)
            z /= np.linalg.norm(z)
            for _ in range(2):
                z -= close.T @ (close @ z)
            if (length := np.linalg.norm(z)) > kept:
                best, kept = z / length, length
            if kept > 0.5:
                break
        vectors[k] = best
    return vectors


def right_singular(r: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Squared singular values of a square matrix, falling, and its right singular vectors as rows."""
    diagonal, upper, p = bidiagonal(r)
    size = np.abs(diagonal) + np.append(0.0, np.abs(upper))
    links = np.abs(upper) > EPS * np.minimum(size[:-1], size[1:]) * 1e-3
    edges = [0, *(np.flatnonzero(~links) + 1), len(diagonal)]
    values, vectors = [], []
    for a, b in zip(edges, edges[1:]):
        found = squared_singular_values(diagonal[a:b], upper[a:b - 1])
        values.append(found)
        vectors.append(twisted_vectors(diagonal[a:b], upper[a:b - 1], found) @ p[:, a:b].T)
    values, vectors = np.concatenate(values), np.concatenate(vectors)
    order = np.argsort(-values, kind="stable")
    return values[order], vectors[order]


def _matrices(batches: Iterator[pa.RecordBatch], column: int) -> Iterator[tuple[pa.RecordBatch, int, np.ndarray]]:
    """Blocks of vectors of one length, with the rows they come from."""
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS):
            part = batch.slice(at, ROWS)
            sizes = np.diff(part.column(column).offsets.to_numpy())
            for size in np.unique(sizes[sizes > 0]):
                rows = part.take(pa.array(np.flatnonzero(sizes == size)))
                yield rows, int(size), rows.column(column).flatten().to_numpy().reshape(-1, size)


def _per_length(rows: DataFrame, column: int, start: Callable[[int], np.ndarray],
                add: Callable[[np.ndarray, int, np.ndarray], np.ndarray], kind: str) -> DataFrame:
    """What each task gathers from its vectors, as one row for each length of them."""
    def gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state: dict[int, np.ndarray] = {}
        for _, size, x in _matrices(batches, column):
            state[size] = add(state.get(size, start(size)), size, x)
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(state), pa.int32()), pa.array([v.reshape(-1) for v in state.values()],
                                                         pa.list_(pa.int64() if kind == "bigint" else pa.float64()))],
            names=["size", "found"])
    return rows.mapInArrow(gathered, f"size int, found array<{kind}>")


def _totals(found: DataFrame) -> dict[int, list]:
    """Sums of the tasks' rows, entry by entry."""
    each = found.select("size", F.posexplode("found").alias("place", "v")).groupBy("size", "place").agg(
        F.sum(F.col("v").cast("decimal(38,0)") if found.schema["found"].dataType.elementType.typeName() == "long"
              else F.col("v")).alias("v"))
    totals: dict[int, list] = {}
    for row in each.orderBy("size", "place").collect():
        totals.setdefault(row["size"], []).append(row["v"])
    return totals


def fit_whitening(vectors: DataFrame, vector_col: str = "vector") -> tuple[dict[int, Whitening], DataFrame]:
    """Whitening for each length of vector, and the distinct vectors that it was fitted to.

    Vectors hold whole numbers (``array<bigint>``) without nulls, so that sums are exact.  Each distinct one counts once.
    """
    distinct = saved(vectors.select(F.col(vector_col).alias("vector")).where(F.size("vector") > 0).distinct(), "vectors")
    sums = _totals(_per_length(distinct, 0, lambda size: np.zeros(size + 1, np.int64),
                               lambda s, _, x: s + np.append(x.sum(axis=0), len(x)), "bigint"))
    counts = {size: (int(total[-1]), [int(v) for v in total[:-1]]) for size, total in sums.items()}
    means = {size: np.array([s / n for s in total]) for size, (n, total) in counts.items()}
    factor = lambda r, _, x: np.linalg.qr(np.concatenate([r, x]), mode="r")
    none = lambda size: np.zeros((0, size))
    square = lambda r: np.concatenate([r, np.zeros((r.shape[1] - len(r), r.shape[1]))]) if len(r) < r.shape[1] else r
    triangles = _per_length(distinct, 0, none, lambda r, size, x: square(factor(r, size, x - means[size])), "double")

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state: dict[int, np.ndarray] = {}
        for batch in batches:
            for size, found in zip(batch.column(0).to_pylist(), batch.column(1)):
                state[size] = factor(state.get(size, none(size)), size, found.values.to_numpy().reshape(size, size))
        yield pa.RecordBatch.from_arrays([pa.array(list(state), pa.int32()),
                                          pa.array([r.reshape(-1) for r in state.values()], pa.list_(pa.float64()))],
                                         names=["size", "found"])

    left: dict[int, np.ndarray] = {}
    for size, found in triangles.repartition(MERGERS).mapInArrow(merged, triangles.schema).collect():
        left[size] = factor(left.get(size, none(size)), size, np.array(found).reshape(size, size))
    models = {}
    for size, r in left.items():
        n, total = counts[size]
        values, directions = right_singular(r)
        models[size] = Whitening(n, total, values / n, directions, float((r ** 2).sum() / n))
    return models, distinct


def whiten(model: Whitening, x: np.ndarray, components: int) -> np.ndarray:
    """The first components of vectors; those without variance are NaN."""
    variances = model.variances[:components]
    sound = variances > len(model.sums) * EPS * model.variances[0]
    scale = np.where(sound, 1 / np.sqrt(np.where(sound, variances, 1)), np.nan)
    return (x - np.array([s / model.n for s in model.sums])) @ model.directions[:components].T * scale


def identity_errors(models: dict[int, Whitening], distinct: DataFrame, components: int) -> dict[int, float]:
    """How far the covariance of the whitened vectors is from the identity, measured on all of them."""
    def products(s: np.ndarray, size: int, x: np.ndarray) -> np.ndarray:
        w = whiten(models[size], x, components)
        return s + (w.T @ w).reshape(-1)
    totals = _totals(_per_length(distinct, 0, lambda size: np.zeros(min(size, components) ** 2), products, "double"))
    errors = {}
    for size, total in totals.items():
        k = min(size, components)
        off = np.abs(np.array(total).reshape(k, k) / models[size].n - np.eye(k))
        errors[size] = 0.0 if np.isnan(off).all() else float(np.nanmax(off))
    return errors


def whiten_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "vector",
                   components: int = 4) -> DataFrame:
    """The first whitened components of every vector of whole numbers, one row for each component.

    Returns ``(id_col, component, whitened, explained, n, deviation, identity_error)``: the component's
    number from 1, by falling variance; the vector's value in it; its share of the variance; the number of distinct
    vectors; the sum of ``(n * x - sum of x) ** 2`` over the dimensions, exact, by which vectors far from the mean
    stand out; and how far the covariance of all whitened vectors is from the identity.

    The fit takes each distinct vector once.  Vectors of each length are whitened apart from the others.  Vectors that are null or
    hold nulls are left out, and empty ones have no components.  Repeated rows and null ids are kept.
    A component without variance, as every one of a single vector, has a null value and explains nothing.  An
    empty table gives an empty result; other columns are ignored.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<bigint>").alias("vector")).where(
        F.forall("vector", lambda x: x.isNotNull()))
    models, distinct = fit_whitening(rows)
    errors = identity_errors(models, distinct, components)
    kind = vectors.schema[id_col].dataType.simpleString()
    exact = pa.decimal128(38, 0)

    def whitened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, size, x in _matrices(batches, 1):
            model, k = models[size], min(size, components)
            values = whiten(model, x, k).reshape(-1)
            shares = model.variances[:k] / (model.total_variance or 1.0)
            wide = model.n * int(np.abs(x).max()) * 2 * size ** 0.5 >= 2 ** 31
            off = model.n * x.astype(object if wide else np.int64) - np.array(model.sums, object if wide else np.int64)
            deviation = [int(v) for v in (off * off).sum(axis=1)]
            each = np.repeat(np.arange(len(x)), k)
            yield pa.RecordBatch.from_arrays(
                [part.column(0).take(pa.array(each)), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                 pa.array(values, mask=np.isnan(values)), pa.array(np.tile(shares, len(x))),
                 pa.array(np.full(len(each), model.n)), pa.array(deviation, exact).take(pa.array(each)),
                 pa.array(np.full(len(each), errors[size]))],
                names=[id_col, "component", "whitened", "explained", "n", "deviation", "identity_error"])

    return rows.mapInArrow(whitened, f"`{id_col}` {kind}, component int, whitened double, explained double, n bigint, "
                                     "deviation decimal(38,0), identity_error double")

"""Quality scores from a factorisation machine.

The features of a text are its hashed words, statistics of its structure, and
numeric metadata.  Besides a weight, each feature has a short vector, and the
product of two features' vectors is the weight of their pair.  The sum over all
pairs is half of the squared sum minus the sum of squares, so that scoring takes
linear time.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panewise.llm.sampling import bounded_sample
from panewise.llm.textblocks import BYTE_BASE, find_words, span_hashes, text_blocks

WORD_BUCKETS = 1 << 17
FACTORS = 8


def _kind(chars: str) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[list(chars.encode())] = True
    return table


# Shares of a text's bytes that count as structure.
KINDS = (_kind("ABCDEFGHIJKLMNOPQRSTUVWXYZ"), _kind("0123456789"), _kind("#*$%&|<>"), _kind("!?"), _kind(".,;:'\"-()"),
         _kind("\n"))


@dataclass
class QualityModel:
    bias: float
    weights: np.ndarray  # of word buckets, then structure, then metadata
    factors: np.ndarray  # a row per factor
    means: np.ndarray  # of structure and metadata
    scales: np.ndarray


def structure(data: np.ndarray, bounds: np.ndarray, starts: np.ndarray, ends: np.ndarray, words: np.ndarray,
              distinct: np.ndarray) -> np.ndarray:
    """One row of statistics per text."""
    size, n = np.maximum(np.diff(bounds), 1), np.diff(words)
    shares = []
    for table in KINDS:
        at = np.searchsorted(np.flatnonzero(table[data]), bounds)
        shares.append(np.diff(at) / size)
    lengths = np.concatenate(([0], np.cumsum(ends - starts)))[words]
    return np.stack([*shares, np.diff(lengths) / np.maximum(n, 1), distinct / np.maximum(n, 1), np.log1p(n)], axis=1)


def text_features(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``(row, bucket, value)`` of the distinct words, each text with norm 1, and the structure of each text."""
    starts, ends, words = find_words(data, bounds)
    hashes = span_hashes(data, starts, ends, BYTE_BASE) % np.uint64(WORD_BUCKETS)
    row = np.repeat(np.arange(len(bounds) - 1), np.diff(words))
    keys, counts = np.unique(row * WORD_BUCKETS + hashes.astype(np.int64), return_counts=True)
    row, bucket, value = keys // WORD_BUCKETS, keys % WORD_BUCKETS, 1 + np.log(counts)
    norm = np.sqrt(np.bincount(row, value ** 2, len(bounds) - 1))
    distinct = np.bincount(row, minlength=len(bounds) - 1)
    return row, bucket, value / norm[row], structure(data, bounds, starts, ends, words, distinct)


def machine_scores(model: QualityModel, row: np.ndarray, bucket: np.ndarray, value: np.ndarray,
                   dense: np.ndarray) -> np.ndarray:
    """Probability of label 1 for each text."""
    n = len(dense)
    dense = np.clip((dense - model.means) / model.scales, -5, 5)
    total = model.bias + np.bincount(row, model.weights[bucket] * value, n) + dense @ model.weights[WORD_BUCKETS:]
    for factor in model.factors:
        part = factor[bucket] * value
        own = dense * factor[WORD_BUCKETS:]
        sums = np.bincount(row, part, n) + own.sum(axis=1)
        total += (sums ** 2 - np.bincount(row, part ** 2, n) - (own ** 2).sum(axis=1)) / 2
    return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def _metadata(columns: list[pa.Array]) -> np.ndarray:
    """Signed logarithms of numeric columns; what is null or not finite is 0."""
    values = np.stack([c.cast(pa.float64()).fill_null(0).to_numpy() for c in columns], axis=1)
    values = np.where(np.isfinite(values), values, 0)
    return np.sign(values) * np.log1p(np.abs(values))


def train(labelled: DataFrame, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "quality", metadata: Sequence[str] = ("n_chars",), max_texts: int = 5000,
          epochs: int = 4, rate: float = 0.1, decay: float = 1e-4) -> QualityModel:
    """Train on at most ``max_texts`` labels (0 or 1) of ``labelled`` and their texts in ``docs``.

    Null labels are left out.  With no labelled text every score is 0.5.
    """
    # The sample has a fixed bound, so it may go to every task.
    sample = F.broadcast(bounded_sample(labelled.where(F.col(label_col).isNotNull()), id_col, max_texts)
                         .select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                        *[F.col(c).cast("double").alias(f"m{k}") for k, c in enumerate(metadata)])
    table = (texts.join(sample, "id").select(F.col("id").cast("string"), "text", "label",
                                             *[f"m{k}" for k in range(len(metadata))]).toArrow())
    table = table.sort_by("id").combine_chunks()
    columns, labels = table.columns, table["label"].to_numpy()
    extra = (_metadata([c.combine_chunks() for c in columns[3:]]) if metadata else np.zeros((len(labels), 0)))
    sparse, dense = [], []
    for _, _, data, bounds in text_blocks(table["text"].combine_chunks()) if len(labels) else ():
        row, bucket, value, own = text_features(data, bounds)
        cuts = np.searchsorted(row, np.arange(len(own) + 1))
        sparse.extend((bucket[a:b], value[a:b]) for a, b in zip(cuts, cuts[1:]))
        dense.append(own)
    n_dense = len(KINDS) + 3 + extra.shape[1]
    dense = np.concatenate([np.concatenate(dense), extra], axis=1) if dense else np.zeros((0, n_dense))
    means, scales = (dense.mean(axis=0), dense.std(axis=0) + 1e-6) if len(dense) else (np.zeros(n_dense), np.ones(n_dense))
    random = np.random.default_rng(11)
    size = WORD_BUCKETS + n_dense
    weights, factors = np.zeros(size), random.normal(0, 0.02, (size, FACTORS))
    if not len(labels):
        factors[:] = 0
    seen_w, seen_f = np.full(size, 1.0), np.full((size, FACTORS), 1.0)
    bias, own = 0.0, np.arange(WORD_BUCKETS, size)
    scaled = np.clip((dense - means) / scales, -5, 5)
    for _ in range(epochs):
        for i in random.permutation(len(labels)):
            at, x = np.concatenate([sparse[i][0], own]), np.concatenate([sparse[i][1], scaled[i]])
            v = factors[at]
            sums = x @ v
            score = bias + weights[at] @ x + (sums @ sums - ((v * x[:, None]) ** 2).sum()) / 2
            error = 1 / (1 + np.exp(-np.clip(score, -30, 30))) - labels[i]
            bias -= 0.01 * error
            change = error * x + decay * weights[at]
            seen_w[at] += change ** 2
            weights[at] -= rate * change / np.sqrt(seen_w[at])
            change = error * (x[:, None] * sums - v * (x ** 2)[:, None]) + decay * v
            seen_f[at] += change ** 2
            factors[at] -= rate * change / np.sqrt(seen_f[at])
    return QualityModel(bias, weights.astype(np.float32), np.ascontiguousarray(factors.T, dtype=np.float32), means, scales)


def score_quality(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text",
                  metadata: Sequence[str] = ("n_chars",)) -> DataFrame:
    """``(id_col, score)``: how likely each whole text is of good quality, from 0 to 1.

    Null texts are scored like empty ones, from structure and metadata alone; null
    metadata counts as 0.  Null ids and repeated rows are scored like any other.
    ``metadata`` names the same columns as in training; other columns are ignored.
    """
    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            extra = _metadata(batch.columns[2:]) if metadata else np.zeros((batch.num_rows, 0))
            score = np.zeros(batch.num_rows)
            for first, end, data, bounds in text_blocks(batch.column(1)):
                row, bucket, value, own = text_features(data, bounds)
                score[first:end] = machine_scores(model, row, bucket, value,
                                                  np.concatenate([own, extra[first:end]], axis=1))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(score)], names=[id_col, "score"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col, *[F.col(c).cast("double").alias(f"_m{k}") for k, c in enumerate(metadata)]
                       ).mapInArrow(scored, f"`{id_col}` {kind}, score double")

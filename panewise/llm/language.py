"""Language identification from averaged subword embeddings.

Every run of two to four bytes of a lower-cased text has an embedding, found by
hash.  A text is the average of its embeddings, and a linear softmax on the average
gives the language.  The model is trained by stochastic gradient descent on short
pieces of labelled texts.  Held-back pieces set the temperature of the softmax and
the score below which a text counts as of no known language.

Since the classifier is linear, embeddings and softmax weights are multiplied
once after training; scoring only sums one number per subword and language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panewise.llm.sampling import sample_per_group
from panewise.llm.textblocks import IS_WORD, text_blocks

UNKNOWN = "und"
SIZES = (2, 3, 4)
BUCKETS = 1 << 16
DIMENSIONS = 16
PIECE_BYTES = (30, 300)

# Lower case for ASCII letters, one kind of space, and one digit for all.
FOLDED = np.arange(256, dtype=np.uint8)
FOLDED[ord("A"):ord("Z") + 1] += 32
FOLDED[~IS_WORD] = ord(" ")
FOLDED[ord("0"):ord("9") + 1] = ord("0")


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # one row per language, one column per subword bucket
    temperature: float
    min_score: float


def subwords(data: np.ndarray) -> Iterator[np.ndarray]:
    """For each size the bucket of the subword that starts at each byte."""
    folded = FOLDED[data].astype(np.uint32)
    for size in SIZES:
        h = np.full(max(len(data) - size + 1, 0), size, dtype=np.uint32)
        for k in range(size):
            h = h * np.uint32(0x01000193) ^ folded[k:k + len(h)]
        h *= np.uint32(0x9E3779B1)
        yield h >> np.uint32(16)


def mean_logits(model: LanguageModel, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Averages over all subwords of each text; zeros where a text has none."""
    sums = np.zeros((len(bounds) - 1, len(model.languages)))
    counts = np.zeros(len(bounds) - 1)
    for size, buckets in zip(SIZES, subwords(data)):
        ends = np.maximum(bounds[1:] - size + 1, bounds[:-1])
        has = np.flatnonzero(ends > bounds[:-1])
        if not len(has):
            continue
        # Every second sum is of a text, the others are of subwords that cross into the next one.
        cuts = np.stack([bounds[:-1][has], ends[has]], axis=1).reshape(-1)
        if cuts[-1] >= len(buckets):
            cuts = cuts[:-1]
        counts[has] += (ends - bounds[:-1])[has]
        for k, row in enumerate(model.weights):
            sums[has, k] += np.add.reduceat(row[buckets], cuts)[::2]
    return sums / np.maximum(counts, 1)[:, None]


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def _pieces(texts: list[bytes], labels: list[int], random: np.random.Generator) -> list[tuple[np.ndarray, int]]:
    out = []
    for text, label in zip(texts, labels):
        data, at = np.frombuffer(text, dtype=np.uint8), 0
        while at < len(data):
            size = int(random.integers(*PIECE_BYTES))
            out.append((data[at:at + size], label))
            at += size
    return out


def train(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
          max_texts: int = 1500, epochs: int = 2, rate: float = 0.5, lost: float = 0.002) -> LanguageModel:
    """Train on about ``max_texts`` labelled texts; rows without text or language are left out.

    The model knows every language that has a labelled text, however rare; with very many
    languages the sample grows beyond ``max_texts``, so that each has some texts in it.
    ``lost`` is the share of held-back pieces with a right answer that the
    rejection may cost in any language.  Without any labelled text the model knows no language.
    """
    usable = labelled.where(F.col(lang_col).isNotNull() & (F.length(text_col) > 0)).select(
        F.col(id_col).cast("string").alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    rows = sorted(sample_per_group(usable, "lang", "id", max_texts).collect(), key=lambda r: (r[0] or "", *r[1:]))
    languages = sorted({r[2] for r in rows})
    if not languages:
        return LanguageModel([], np.zeros((0, BUCKETS), dtype=np.float32), 1.0, 0.0)
    random = np.random.default_rng(7)
    names = {name: k for k, name in enumerate(languages)}
    own, kept_back = [], []
    for name in languages:
        # A fifth of each language is held back, but never its only text.
        of = [r for r in rows if r[2] == name]
        cut = min(len(of) - 1, -(-len(of) // 5))
        kept_back += of[:cut] or of
        own += of[cut:]
    pieces = _pieces([r[1].encode() for r in own], [names[r[2]] for r in own], random)
    # Rare languages count as much as common ones.
    share = np.bincount([label for _, label in pieces], minlength=len(languages)) / len(pieces)
    weight = np.minimum(1 / np.maximum(share * len(languages), 1e-9), 10)
    embeddings = random.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32)
    top = np.zeros((DIMENSIONS, len(languages)), dtype=np.float32)
    steps, total = 0, epochs * len(pieces)
    for _ in range(epochs):
        for i in random.permutation(len(pieces)):
            data, label = pieces[i]
            found = np.concatenate(list(subwords(data)))
            steps += 1
            if not len(found):
                continue
            mean = embeddings[found].mean(axis=0)
            error = softmax(mean @ top)
            error[label] -= 1
            step = rate * (1 - steps / (total + 1)) * weight[label]
            change = top @ error
            top -= step * np.outer(mean, error).astype(np.float32)
            embeddings[found] -= (step * change).astype(np.float32)
    model = LanguageModel(languages, np.ascontiguousarray((embeddings @ top).T), 1.0, 0.0)
    held = _pieces([r[1].encode() for r in kept_back], [names[r[2]] for r in kept_back], random)
    bounds = np.concatenate(([0], np.cumsum([len(d) for d, _ in held])))
    logits, truth = mean_logits(model, np.concatenate([d for d, _ in held]), bounds), np.array([y for _, y in held])
    loss = {t: -np.log(softmax(logits / t)[np.arange(len(truth)), truth] + 1e-12).mean() for t in np.geomspace(0.05, 5, 30)}
    model.temperature = float(min(loss, key=loss.get))
    scores = softmax(logits / model.temperature)
    right = scores.argmax(axis=1) == truth
    model.min_score = float(min([0.5, *(np.quantile(scores[right & (truth == k), k], lost) for k in set(truth[right]))]))
    return model


def best_languages(model: LanguageModel, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """For each text the position of its language in the model, and the score."""
    best, score = np.full(len(texts), len(model.languages)), np.zeros(len(texts))
    for first, end, data, bounds in text_blocks(texts) if model.languages else ():
        shares = softmax(mean_logits(model, data, bounds) / model.temperature)
        best[first:end], score[first:end] = shares.argmax(axis=1), shares.max(axis=1)
    return best, score


def has_letters(text_col: str):
    return F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False))


def identify_language(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """``(id_col, lang_pred, score, accepted)`` for every document.

    ``accepted`` is false where the score is under the model's limit.  Null texts,
    texts without a letter, and all texts if the model knows no language get
    ``und``, score 0, and are not accepted.  Null ids and repeated rows are scored
    like any other; other columns are ignored.
    """
    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*model.languages, UNKNOWN], dtype=object)
        for batch in batches:
            best, score = best_languages(model, batch.column(1))
            none = ~batch.column(2).to_numpy(zero_copy_only=False)
            best[none], score[none] = len(model.languages), 0
            known = best < len(model.languages)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names[best], pa.string()), pa.array(score),
                 pa.array(known & (score >= model.min_score))], names=[id_col, "lang_pred", "score", "accepted"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col, has_letters(text_col).alias("letters")).mapInArrow(
        scored, f"`{id_col}` {kind}, lang_pred string, score double, accepted boolean")


def keep_known_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose language the model accepts, with all their columns."""
    at = docs.columns.index(text_col)

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best, score = best_languages(model, batch.column(at))
            yield batch.filter(pa.array((best < len(model.languages)) & (score >= model.min_score)))

    return docs.where(has_letters(text_col)).mapInArrow(kept, docs.schema)

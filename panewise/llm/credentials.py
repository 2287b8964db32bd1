"""Secrets in texts: fixed patterns, and a character network for what they miss.

Patterns find assignments of passwords and tokens, access keys, and long
hexadecimal strings.  Further candidates are long runs of characters that keys are
made of, with at least one digit.  A small convolutional network reads each
candidate with the characters around it.  To find what the patterns miss, it learns from
known secrets without the keyword before them and from made-up keys of many shapes, put
between words of the documents.  Against these stand numbers, ids, names and paths, from the
documents and made up.  All documents are learned from: Spark tasks each train the network on a block of
examples, and their networks are averaged after every round.  Held-back examples set the threshold: over all
false findings, unless that would cost more than the allowed share of secrets.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panewise.llm.textblocks import text_blocks

# Letters of an assignment may be in either case, but only ASCII ones.
ASSIGNMENT = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                        re.IGNORECASE | re.ASCII)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]+")
HEXADECIMAL = re.compile(r"[0-9a-f]+")
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])[A-Za-z0-9+/_=-]{16,}")
# Candidates whose form shows that they are no secrets: common ids, and numbers and words joined to names or paths.
PLAIN = re.compile(r"""[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}
    |[/_=+-]*(([0-9]+|([A-Z]?[a-z]{2,}([A-Z][a-z]+)*|[A-Z]{2,}|[A-Za-z])[0-9]{0,4})([/_=+-]+|$))+""", re.VERBOSE)
# What a text must hold in lower case for an assignment.
KEYWORDS = (b"passw", b"secret", b"token", b"apikey", b"api_key")
KINDS = ("assign", "access", "hex", "model")

SPAN = "array<struct<kind:string,start:int,end:int>>"
SPAN_TYPE = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

# Characters that the network sees before a candidate, of it, and in all.
BEFORE, INSIDE, WINDOW = 24, 40, 72
ALPHABET = 128
EMBEDDING, WIDTH, FILTERS = 8, 5, 24


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of all pattern matches, kinds as positions in ``KINDS``."""
    found = [(m.start(), 0, m.end()) for m in ASSIGNMENT.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in ACCESS_KEY.finditer(text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end()) for m in HEXADECIMAL.finditer(text) if len(m[0]) >= 24]
    return sorted(found)


def _bytes_of(chars: str) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[list(chars.encode())] = True
    return table


DIGITS = "0123456789"
HEX_BYTES = _bytes_of(DIGITS + "abcdef")
KEY_BYTES = _bytes_of(DIGITS + "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ+/_=-")
DIGIT_BYTES = _bytes_of(DIGITS)


def _with_long_run(data: np.ndarray, bounds: np.ndarray, table: np.ndarray, least: int, digit: bool) -> np.ndarray:
    """Texts with a run of at least ``least`` bytes of ``table``.  A run across two texts only adds a text."""
    edges = np.flatnonzero(np.diff(table[data], prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    long = ends - starts >= least
    starts, ends = starts[long], ends[long]
    if digit:
        at = np.flatnonzero(DIGIT_BYTES[data])
        has = np.searchsorted(at, ends) > np.searchsorted(at, starts)
        starts, ends = starts[has], ends[has]
    # All texts that the run touches.
    touched = np.zeros(len(bounds), dtype=np.int64)
    np.add.at(touched, np.searchsorted(bounds, starts, "right") - 1, 1)
    np.add.at(touched, np.searchsorted(bounds, ends, "left"), -1)
    return np.cumsum(touched)[:-1] > 0


def worth_reading(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Which texts can hold any match or candidate, from looks at their bytes only."""
    found = _with_long_run(data, bounds, HEX_BYTES, 24, False) | _with_long_run(data, bounds, KEY_BYTES, 16, True)
    whole = data.tobytes()
    small = whole.lower()
    for text, words in ((small, KEYWORDS), (whole, (b"AKIA",))):
        for word in words:
            at = text.find(word)
            while at >= 0:
                row = int(np.searchsorted(bounds, at, "right")) - 1
                found[row] = True
                at = text.find(word, int(bounds[row + 1]))
    return found


def read_texts(column: pa.Array) -> Iterator[tuple[int, str]]:
    """``(row, text)`` of the texts that are worth reading."""
    for first, _, data, bounds in text_blocks(column):
        for i in np.flatnonzero(worth_reading(data, bounds)):
            yield first + int(i), data[bounds[i]:bounds[i + 1]].tobytes().decode(errors="replace")


def window(text: str, start: int, end: int) -> str:
    """The characters around a candidate, with its start always at the same place."""
    own = text[start:min(end, start + INSIDE)].ljust(INSIDE, "\0")
    return (text[max(0, start - BEFORE):start].rjust(BEFORE, "\0") + own + text[end:end + WINDOW - BEFORE - INSIDE]
            ).ljust(WINDOW, "\0")


def encode_windows(windows: list[str]) -> np.ndarray:
    codes = np.array([list(map(ord, w)) for w in windows], dtype=np.int64).reshape(-1, WINDOW)
    return np.where(codes < ALPHABET, codes, 1)


@dataclass
class SecretModel:
    embedding: np.ndarray
    filters: np.ndarray
    offsets: np.ndarray
    top: np.ndarray
    bias: float
    threshold: float

    @classmethod
    def untrained(cls) -> SecretModel:
        """Random weights, the same every time; no score reaches the threshold."""
        random = np.random.default_rng(5)
        return cls(random.normal(0, 0.5, (ALPHABET, EMBEDDING)), random.normal(0, 0.2, (WIDTH * EMBEDDING, FILTERS)),
                   np.zeros(FILTERS), random.normal(0, 0.2, FILTERS), 0.0, 2.0)

    def weights(self) -> np.ndarray:
        return np.concatenate([self.embedding.ravel(), self.filters.ravel(), self.offsets, self.top, [self.bias]])

    def with_weights(self, weights: np.ndarray) -> SecretModel:
        """A network of its own with these weights."""
        parts = np.split(weights.copy(), np.cumsum([self.embedding.size, self.filters.size, FILTERS, FILTERS]))
        return SecretModel(parts[0].reshape(self.embedding.shape), parts[1].reshape(self.filters.shape), parts[2], parts[3],
                           float(parts[4][0]), self.threshold)

    def forward(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Logits, and for training the unfolded inputs and the winning place of each filter."""
        x = self.embedding[codes]
        unfolded = np.concatenate([x[:, k:WINDOW - WIDTH + 1 + k] for k in range(WIDTH)], axis=2)
        out = unfolded @ self.filters + self.offsets
        place = out.argmax(axis=1)
        best = np.maximum(np.take_along_axis(out, place[:, None], axis=1)[:, 0], 0)
        return best @ self.top + self.bias, unfolded, place

    def score(self, codes: np.ndarray) -> np.ndarray:
        return np.concatenate([np.zeros(0), *(1 / (1 + np.exp(-np.clip(self.forward(codes[i:i + 1000])[0], -30, 30)))
                                              for i in range(0, len(codes), 1000))])

    def trained(self, codes: np.ndarray, labels: np.ndarray, weight: np.ndarray, seed: int, rate: float = 0.3) -> SecretModel:
        """The network after one more pass over some examples, in random order."""
        model = self.with_weights(self.weights())
        order = np.random.default_rng(seed).permutation(len(labels))
        for rows in np.split(order, range(32, len(order), 32)):
            logits, unfolded, place = model.forward(codes[rows])
            error = (1 / (1 + np.exp(-np.clip(logits, -30, 30))) - labels[rows]) * weight[rows] / 32
            taken = np.take_along_axis(unfolded, place[:, :, None], axis=1)  # text, filter, input
            pooled = np.einsum("nfi,if->nf", taken, model.filters) + model.offsets
            back = error[:, None] * model.top * (pooled > 0)
            inputs = np.einsum("nf,if->nfi", back, model.filters).reshape(len(rows), FILTERS, WIDTH, EMBEDDING)
            model.top -= rate * np.maximum(pooled, 0).T @ error
            model.bias -= rate * error.sum()
            model.filters -= rate * np.einsum("nf,nfi->if", back, taken)
            model.offsets -= rate * back.sum(axis=0)
            seen = codes[rows][np.arange(len(rows))[:, None, None], place[:, :, None] + np.arange(WIDTH)]
            np.add.at(model.embedding, seen, -rate * inputs)
        return model


# Examples that one network is trained on before it is averaged with the others, and rounds of that.
BLOCK, ROUNDS = 8_000, 8
# Scores are counted in steps of this size to set the threshold.
SCORE_STEPS = 100_000


def _blocks_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(block, codes, labels)`` of rows that each hold a block of examples."""
    for batch in batches:
        for block, examples in zip(*(c.to_pylist() for c in batch.columns)):
            codes = np.frombuffer(b"".join(x["codes"] for x in examples), dtype=np.uint8).reshape(-1, WINDOW)
            yield block, codes, np.array([x["secret"] for x in examples], dtype=bool)


def fit(examples: DataFrame, recall: float = 0.98) -> SecretModel:
    """Train the network on all rows of ``(codes, secret)``; a fifth of them is held back to set the threshold."""
    model, order = SecretModel.untrained(), F.xxhash64("codes", "secret")
    examples = examples.withColumn("held", F.pmod(order, F.lit(5)) == 0).persist()
    counts = {(r["held"], r["secret"]): r["count"] for r in examples.groupBy("held", "secret").count().collect()}
    secrets, others = counts.get((False, True), 0), counts.get((False, False), 0)
    if not secrets or not others or (True, True) not in counts:
        examples.unpersist()
        return model  # nothing to learn from
    n_blocks = -(-sum(counts.values()) // BLOCK)
    blocks = (examples.withColumn("block", F.pmod(F.shiftright(order, 8), F.lit(n_blocks)).cast("int"))
              .repartition(n_blocks, "block").groupBy("held", "block")
              .agg(F.sort_array(F.collect_list(F.struct("codes", "secret"))).alias("examples")).persist())
    share = secrets / (secrets + others)

    def learned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, codes, labels in _blocks_of(batches):
            new = model.trained(codes, labels, np.where(labels, 0.5 / share, 0.5 / (1 - share)), block * ROUNDS + done)
            yield pa.RecordBatch.from_arrays([pa.array([new.weights() * len(labels)], pa.list_(pa.float64()))], names=["sums"])

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, codes, labels in _blocks_of(batches):
            yield pa.RecordBatch.from_arrays([pa.array(labels), pa.array((model.score(codes) * SCORE_STEPS).astype(np.int32))],
                                             names=["secret", "score"])

    own, held = (blocks.where(F.col("held") == held).select("block", "examples") for held in (False, True))
    for done in range(ROUNDS):
        sums = (own.mapInArrow(learned, "sums array<double>").select(F.posexplode("sums")).groupBy("pos")
                .agg(F.sum("col")).orderBy("pos").collect())
        # Sums differ in their last digits with the order of the tasks.
        model = model.with_weights(np.round([r[1] / (secrets + others) for r in sums], 9))
    found = held.mapInArrow(scored, "secret boolean, score int").groupBy("secret", "score").count().orderBy("score").collect()
    blocks.unpersist()
    examples.unpersist()
    # No higher than the recall allows, and no higher than false findings ask for.
    missed, wanted = int((1 - recall) * counts[True, True]), 0
    for r in found:
        if r["secret"] and missed >= 0:
            missed, wanted = missed - r["count"], r["score"]
    highest = max((r["score"] + 1 for r in found if not r["secret"]), default=0)
    model.threshold = max(0.5, min(wanted, highest) / SCORE_STEPS)
    return model


LETTERS = "abcdefghijklmnopqrstuvwxyz"
# Alphabets and lengths of made-up keys.
KEY_SHAPES = [(LETTERS + LETTERS.upper() + DIGITS + "+/", 20, 88), (LETTERS + LETTERS.upper() + DIGITS + "_-", 20, 88),
              (LETTERS + LETTERS.upper() + DIGITS, 16, 64), (DIGITS + "ABCDEF", 20, 64), (DIGITS + "abcdef", 20, 64),
              (LETTERS.upper() + DIGITS, 16, 52), (LETTERS + DIGITS, 16, 52)]
NAME_WORDS = ("user order item report image version data file test main index page local share python site packages "
              "backup config server model table release build node").split()


def made_up_key(random: Random) -> str:
    """A random key, sometimes with a short prefix as services give to theirs."""
    chars, least, most = random.choice(KEY_SHAPES)
    prefix = "".join(random.choices(LETTERS, k=random.randint(2, 5))) + random.choice("_-") if random.random() < 0.2 else ""
    while True:
        key = prefix + "".join(random.choices(chars, k=random.randint(least, most)))
        if CANDIDATE.fullmatch(key) and not PLAIN.fullmatch(key):
            return key


def made_up_name(random: Random, words: list[str]) -> str:
    """A number, id, date, name or path that is long enough for a candidate."""
    digits = lambda n: "".join(random.choices(DIGITS, k=n))
    kind = random.randrange(6)
    if kind == 0:
        return digits(random.randint(16, 24))
    if kind == 1:
        return "-".join("".join(random.choices(DIGITS + "abcdef", k=n)) for n in (8, 4, 4, 4, 12))
    if kind == 2:
        return random.choice("-_/").join([digits(4), digits(2), digits(2), digits(random.randint(4, 12))])
    joint, name = random.choice(["/", "_", "-", ""]), ""
    while len(name) < 16 or random.random() < 0.6:
        word = random.choice(words)
        name += (joint if name or joint == "/" else "") + (word.capitalize() if not joint else word)
        if random.random() < 0.3:
            name += (joint if random.random() < 0.5 else "") + digits(random.randint(1, 4))
    name = name if any(c in DIGITS for c in name) else name + digits(2)
    return name.upper() if joint in ("_", "-") and random.random() < 0.2 else name


def text_examples(text: str) -> list[tuple[str, str, str, int]]:
    """``(before, value, after, label)`` of known secrets (1) and known others (0) in a text."""
    base, rows = pattern_spans(text), []
    # A secret stands behind the text before its keyword, so that the keyword can't give it away.
    hidden = [(m.start(), m.start(2), m.end()) for m in ASSIGNMENT.finditer(text) if len(m[2]) >= 6]
    hidden += [(a, a, b) for a, kind, b in base if kind and not any(x < b and a < y for x, _, y in hidden)]
    spans = [(a, b, c, 1) for a, b, c in hidden]
    spans += [(m.start(), m.start(), m.end(), 0) for m in CANDIDATE.finditer(text)
              if not any(a < m.end() and m.start() < b for a, _, b in base)]
    for before, start, end, label in spans:
        value = text[start:end]
        if CANDIDATE.fullmatch(value) and bool(PLAIN.fullmatch(value)) != bool(label):
            # The network doesn't see more of a value.
            rows.append((text[max(0, before - BEFORE):before], value[:INSIDE], text[end:end + WINDOW], label))
    return rows


def made_up_examples(before: str, after: str, copies: int) -> Iterator[tuple[str, bool]]:
    """Windows of made-up keys and of made-up names, ``copies`` in all, at one place of a text."""
    random = Random(f"{before}|{after}")
    words = NAME_WORDS + re.findall(r"\b[a-z]{3,12}\b", after, re.ASCII)
    for _ in range(copies):
        secret = random.random() < 0.5
        value = made_up_key(random) if secret else made_up_name(random, words)
        yield window(before + value + after, len(before), len(before) + len(value)), secret


def train(docs: DataFrame, text_col: str = "text", least_made_up: int = 6_000, recall: float = 0.98) -> SecretModel:
    """Train on the known candidates of all documents, and on a made-up one in each text that may hold any.

    Where these are fewer than ``least_made_up``, each text gets several.
    """
    def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for _, text in read_texts(batch.column(0)):
                rows += text_examples(text)
                # A place between words, for made-up candidates.
                at = text.find(" ", len(text) // 2) + 1
                if at:
                    rows.append((text[max(0, at - BEFORE):at], "", text[at - 1:at + WINDOW], -1))
            yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate(
                (pa.string(), pa.string(), pa.string(), pa.int32()))], names=["before", "value", "after", "label"])

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for a, b, c, label in zip(*(column.to_pylist() for column in batch.columns)):
                rows += (made_up_examples(a, c, copies) if label < 0 else
                         [(window(a + b + c, len(a), len(a) + len(b)), label == 1)])
            codes = encode_windows([r[0] for r in rows]).astype(np.uint8)
            yield pa.RecordBatch.from_arrays([pa.array([c.tobytes() for c in codes], pa.binary()),
                                              pa.array([r[1] for r in rows], pa.bool_())], names=["codes", "secret"])

    # Copies of a document teach nothing new.
    found = docs.select(text_col).mapInArrow(examples, "before string, value string, after string, label int").distinct().persist()
    places = found.where("label < 0").count()
    copies = -(-least_made_up // max(places, 1))
    # Without any place, made-up candidates stand alone.
    alone = docs.sparkSession.createDataFrame([(" ", "", " ", -1)] if not places else [], found.schema)
    model = fit(found.unionByName(alone).mapInArrow(windows, "codes binary, secret boolean"), recall)
    found.unpersist()
    return model


def text_findings(text: str, model: SecretModel) -> list[tuple[str, int, int]]:
    """All spans of one text as ``(kind, start, end)``, by start and then by kind."""
    found = pattern_spans(text)
    more = [m.span() for m in CANDIDATE.finditer(text) if not any(a < m.end() and m.start() < b for a, _, b in found)]
    if more:
        scores = model.score(encode_windows([window(text, a, b) for a, b in more]))
        found = sorted(found + [(a, 3, b) for (a, b), s in zip(more, scores) if s >= model.threshold])
    return [(KINDS[kind], a, b) for a, kind, b in found]


def find_secrets(docs: DataFrame, model: SecretModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, findings)``: the secrets of every document as ``(kind, start, end)``.

    Positions are code points, ends exclusive.  ``kind`` is ``assign``, ``access``,
    ``hex``, or ``model`` for what only the network found.  Null and empty texts have
    no findings.  Null ids and repeated rows are scanned like any other; other
    columns are ignored.
    """
    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: list[list] = [[] for _ in range(batch.num_rows)]
            for row, text in read_texts(batch.column(1)):
                found[row] = [dict(zip(("kind", "start", "end"), x)) for x in text_findings(text, model)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, SPAN_TYPE)], names=[id_col, "findings"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(scanned, f"`{id_col}` {kind}, findings {SPAN}")


def redact_secrets(docs: DataFrame, model: SecretModel, text_col: str = "text", mark: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in ``text_col`` replaced by ``mark``; all columns and rows stay."""
    at = docs.columns.index(text_col)

    def cleaned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            new = {}
            for row, text in read_texts(batch.column(at)):
                parts, done = [], 0
                for _, start, end in text_findings(text, model):
                    if start >= done:
                        parts += [text[done:start], mark]
                    done = max(done, end)
                new[row] = "".join([*parts, text[done:]])
            if new:
                texts = batch.column(at).to_pylist()
                for row, text in new.items():
                    texts[row] = text
                batch = batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.types[at]))
            yield batch

    return docs.mapInArrow(cleaned, docs.schema)

"""Quality rules with the frequency of lines across the documents of a host.

Each document first passes rules on its own text: enough words, and not too many
of them in repeated three-word windows.  Then its lines are compared with the
rest of its host: a line that stands in a large share of the host's documents,
such as a menu or a footer, counts as removed, and a document of which too little
is left is rejected.

All work is done by built-in Spark expressions.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panewise.llm.components import saved

SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, also where ``body`` uses it for each element of an array."""
    return F.transform(F.array(value), body)[0]


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(text, SPACES), "")


def repeated_words(words: Column, size: int = 3) -> Column:
    """How many words lie in windows of ``size`` words that occur twice or more.

    Windows are sorted as numbers made of their hash and, in the lowest bits, of
    their position, so that equal windows become neighbours.
    """
    def hashed(w: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(w) - size), lambda i: F.xxhash64(*[w[i + k] for k in range(size)]))

    def count(w: Column) -> Column:
        # 2 ** bits positions are enough for this text.
        bits = F.length(F.bin(F.size(w)))

        def positions(ordered: Column, low: Column) -> Column:
            same = lambda x, other: F.coalesce((x.bitwiseXOR(other)).bitwiseAND(F.bitwise_not(low)) == 0, F.lit(False))
            twice = F.filter(ordered, lambda x, k: same(x, F.get(ordered, k + 1)) | same(x, F.get(ordered, k - 1)))
            return F.sort_array(F.transform(twice, lambda x: x.bitwiseAND(low)))

        def covered(at: Column) -> Column:
            gaps = F.transform(at, lambda x, k: F.least(F.lit(size), F.coalesce(F.get(at, k + 1) - x, F.lit(size))))
            return F.aggregate(gaps, F.lit(0).cast("bigint"), lambda total, x: total + x)

        def numbered(low: Column) -> Column:
            mixed = F.transform(hashed(w), lambda h, k: h.bitwiseAND(F.bitwise_not(low)).bitwiseOR(k.cast("bigint")))
            return let(F.sort_array(mixed), lambda ordered: let(positions(ordered, low), covered))

        return let(F.call_function("shiftleft", F.lit(1).cast("bigint"), bits) - 1, numbered)

    return let(words, lambda w: F.when(F.size(w) > size, count(w)).otherwise(F.lit(0).cast("bigint")))


def has_word(line: Column) -> Column:
    return F.trim(F.regexp_replace(line, SPACES, " ")) != ""


def fingerprint(line: Column) -> Column:
    """Hash of a line's letters and digits in lower case."""
    return F.xxhash64(F.trim(F.regexp_replace(F.lower(line), r"[^\p{L}\p{N}]+", " ")))


def without_lines(text: Column, removed: Column) -> Column:
    """A text without the lines whose fingerprints are in the array ``removed``; blank lines stay."""
    left = F.filter(F.split(text, "\n"), lambda line: ~(has_word(line) & F.array_contains(removed, fingerprint(line))))
    return F.when(removed.isNull(), text).otherwise(F.array_join(left, "\n"))


def with_text_statistics(docs: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The counts of a document's own text, and ``lines``: hash and words of each line with a word."""
    text = F.coalesce(F.col("text"), F.lit(""))
    filled = F.filter(F.split(text, "\n"), has_word)

    def measured(w: Column) -> Column:
        return F.struct(F.size(w).cast("bigint").alias("n_words"),
                        F.length(F.array_join(w, "")).cast("bigint").alias("word_chars"),
                        repeated_words(w).alias("n_repeat_words"))

    def by_line(lines: Column) -> Column:
        return F.struct((F.size(lines) - F.size(F.array_distinct(lines))).cast("bigint").alias("n_dup_lines"),
                        F.transform(lines, lambda line: F.struct(
                            fingerprint(line).alias("line"), F.size(words_of(line)).alias("words"))).alias("lines"))

    return docs.select("id", "host", *keep, F.xxhash64("text").alias("content"),
                       let(words_of(text), measured).alias("w"), let(filled, by_line).alias("l"),
                       F.regexp_count(text, F.lit(SYMBOLS)).cast("bigint").alias("n_symbols")).select(
        "id", "host", *keep, "content", "w.*", "n_symbols", "l.*")


def apply_line_rules(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source",
                     max_share: float = 0.05, min_docs: int = 10, min_left: float = 0.5,
                     min_words: int = 50, max_repeated: float = 0.5, clean_text: bool = False) -> DataFrame:
    """Statistics and verdict of every document.

    Returns ``(id_col, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, n_common_words, base_failed, kept)``.  Lines are compared in lower
    case by their letters and digits.  A line is common when it stands in more than
    ``max_share`` of its host's documents and in more than ``min_docs`` of them;
    copies of one text are one document here, so that a text isn't common by being copied.
    ``kept`` needs ``min_words`` words, at most ``max_repeated`` of them repeated,
    and at least ``min_left`` of them outside common lines.  With ``clean_text`` a column
    of this name follows: the text without its common lines, NULL for a null text.

    Null and empty texts have no words and fail.  Documents without a host form a
    host of their own.  Rows that repeat an id count as documents of their own.
    An empty table gives an empty result; other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                       F.coalesce(F.col(host_col).cast("string"), F.lit("")).alias("host"))
    stats = saved(with_text_statistics(rows, ["text"] if clean_text else []).withColumn("row", F.monotonically_increasing_id()), "line-statistics")
    lines = (stats.select("row", "host", F.explode("lines").alias("l")).select("row", "host", "l.line", "l.words"))
    seen = (stats.select("host", "content", F.explode("lines.line").alias("line"))
            .groupBy("host", "line").agg(F.count_distinct("content").alias("docs")).where(F.col("docs") > min_docs))
    hosts = stats.groupBy("host").agg(F.count_distinct("content").alias("host_docs"))
    common = seen.join(hosts, "host").where(F.col("docs") > max_share * F.col("host_docs")).select("host", "line")
    found = [F.sum("words").alias("n_common_words"), *([F.collect_set("line").alias("common")] if clean_text else [])]
    removed = lines.join(common, ["host", "line"]).groupBy("row").agg(*found)
    failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    left = F.col("n_words") - F.col("n_common_words")
    return (stats.drop("lines", "content").join(removed, "row", "left").fillna(0, ["n_common_words"])
            .withColumn("base_failed", failed)
            .withColumn("kept", ~failed & (left >= min_left * F.col("n_words")))
            .select(F.col("id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    "base_failed", "kept", "n_common_words",
                    *([without_lines(F.col("text"), F.col("common")).alias("clean_text")] if clean_text else [])))

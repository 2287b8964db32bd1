"""Rankings of sliding windows that late rows correct.

Every trigger adds the new rows to stored counts per pane (one slide of time) and key, then ranks
again just those windows that hold a changed pane.  So the stored ranking always equals the
ranking of all rows seen, however late they came, and nothing is kept in the state store.

Below ``root_path`` lie ``panes`` (the counts), ``ranking`` (the current places of every window) and
``changes``.  The last is for readers who keep a copy: each batch lists the places that no longer hold
(``removed``) and the new ones (``added``), so that a key which leaves the top is taken back.
A replayed batch starts from the tables as they were before it and writes the same rows again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from panewise.functions.time import utc_day
from panewise.operators.windows import pane_counts, top_n_of_panes
from panewise.streaming.sinks import BatchFolderTable, KeyedTable
from panewise.streaming.starting import start_stream


def ranking_table(root_path: str) -> KeyedTable:
    """The current ranking; new places of a window replace all its old ones."""
    return KeyedTable(f"{root_path}/ranking", ["window_end"], lambda df: utc_day(df["window_end"]))


def changes_table(root_path: str) -> BatchFolderTable:
    return BatchFolderTable(f"{root_path}/changes")


def _panes_table(root_path: str, key: str, slide_seconds: int) -> KeyedTable:
    def added_up(stored: DataFrame, new: DataFrame) -> DataFrame:
        return stored.unionByName(new).groupBy("_idx", key).agg(F.sum("_n").alias("_n"))
    return KeyedTable(f"{root_path}/panes", ["_idx", key],
                      lambda df: F.floor(df["_idx"] * F.lit(slide_seconds) / F.lit(3600)).cast("bigint"), added_up)


def start_corrected_ranking(events: DataFrame, key: str, size_seconds: int, slide_seconds: int, count_name: str,
                            root_path: str, checkpoint_path: str, name: str, n: int = 3,
                            trigger: dict | None = None) -> StreamingQuery:
    """Keep the ``n`` most frequent keys of every window of a stream ``(ts, key)``, ties to the smaller key.

    ``key`` must not be NULL, and the size must be a multiple of the slide.
    """
    if size_seconds % slide_seconds:
        raise ValueError("the window size must be a multiple of the slide")
    reach = size_seconds // slide_seconds - 1
    panes, ranking = _panes_table(root_path, key, slide_seconds), ranking_table(root_path)
    changes = changes_table(root_path)

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        new = pane_counts(batch, "ts", slide_seconds, [key]).persist()
        try:
            if new.isEmpty():
                return
            panes.upsert(new, batch_id)
            changed = new.select("_idx").distinct()
            # Windows end with the changed pane or one of the next; their panes reach as far back.
            around = changed.select(F.explode(F.sequence(F.col("_idx") - reach, F.col("_idx") + reach)).alias("_idx")).distinct()
            ends = (changed.select(F.explode(F.sequence(F.col("_idx") + 1, F.col("_idx") + 1 + reach)).alias("e")).distinct()
                    .select(F.timestamp_micros(F.col("e") * F.lit(slide_seconds * 1_000_000)).alias("window_end")))
            counts = panes.read(spark, near=around).join(around, "_idx", "left_semi")
            ranked = (top_n_of_panes(counts, size_seconds, slide_seconds, key, n, count_name)
                      .join(ends, "window_end", "left_semi").select("window_start", "window_end", "rank", key, count_name))
            ranking.upsert(ranked, batch_id)
            before, after = (ranking.read(spark, ranked.schema, before=b, near=ends).join(ends, "window_end", "left_semi")
                             .select(ranked.columns) for b in (batch_id, None))
            changes.write(before.subtract(after).withColumn("change", F.lit("removed"))
                          .unionByName(after.subtract(before).withColumn("change", F.lit("added"))), batch_id)
        finally:
            new.unpersist()

    return start_stream(events.select("ts", key), sink, checkpoint_path, name, trigger)


def start_corrected_hot_urls(requests: DataFrame, root_path: str, checkpoint_path: str, n: int = 3,
                             trigger: dict | None = None) -> StreamingQuery:
    """Top ``n`` URLs per 10 min window sliding by 5 s, corrected by every late request."""
    return start_corrected_ranking(requests, "url", 600, 5, "hits", root_path, checkpoint_path, "corrected_hot_urls", n,
                                   trigger)


def read_ranking(spark: SparkSession, root_path: str, schema: str) -> DataFrame:
    return ranking_table(root_path).read(spark, schema)

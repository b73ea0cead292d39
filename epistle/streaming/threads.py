"""Thread replies as records arrive, in whatever order they do.

Spark's managed state keeps the deliveries of each day, dealt into a few groups
by thread and pair of people: a call for every pair of people would cost far
more than the work in it.  A new delivery can make pairs and can part others, when it falls between
an original and what had seemed its reply.  Both go to the replies table as
rows that are only ever appended: `change` is 1 for a pair found and -1 for one
withdrawn.  No pair is found twice, as Spark commits a batch's rows and its
state together with its progress.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from epistle.operators.replies import THREAD_LAG_MS, thread_edges, thread_span
from epistle.streaming.common import file_stream
from epistle.streaming.jobs import _records, _trigger

_CHANGES = "original_filename string, reply_filename string, lag_ms long, change int"
_STATE = "deliveries array<struct<talk:string,date:long,filename:string,way:int>>"

GROUPS_A_DAY = 32

Delivery = tuple[int, str, int]  # date, filename, and 1 if the smaller address wrote, -1 if the greater, 0 if to oneself


def outermost(deliveries: Iterable[Delivery]) -> list[Delivery]:
    """The first and last delivery of each instant by filename, in order; no others can be part of a pair."""
    kept: dict[int, tuple[Delivery, Delivery]] = {}
    for d in deliveries:
        first, last = kept.get(d[0], (d, d))
        kept[d[0]] = min(first, d), max(last, d)
    return [d for date in sorted(kept) for d in dict.fromkeys(kept[date])]


def adjacent_pairs(deliveries: list[Delivery], start: int, max_lag_ms: int) -> set[tuple[str, str, int]]:
    """(original, reply, lag) of neighbours that went opposite ways, the reply sent at `start` or later."""
    return {
        (a[1], b[1], b[0] - a[0])
        for a, b in zip(deliveries, deliveries[1:])
        if b[0] >= start and 0 < b[0] - a[0] < max_lag_ms and a[2] + b[2] == 0
    }


def start_thread_replies(
    spark: SparkSession, landing: str, output: str, checkpoint: str,
    max_lag_ms: int = THREAD_LAG_MS, files_per_batch: int | None = None, once: bool = True, raw: bool = False,
) -> StreamingQuery:
    """Append the thread-scan replies among all records so far, and what no longer is one, to the table at `output`.

    Mail may arrive years late, so state is never dropped; a group holds a share
    of the threads of one day, and of the day before only its last `max_lag_ms`.
    """
    span = thread_span(max_lag_ms)

    def scan(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        known, new = defaultdict(list), defaultdict(list)
        for talk, *delivery in state.get[0] if state.exists else []:
            known[talk].append(tuple(delivery))
        for frame in frames:
            for talk, *delivery in zip(*(frame[c].tolist() for c in ("talk", "date", "filename", "way"))):
                new[talk].append(tuple(delivery))
        changes = []
        for talk, arrived in new.items():
            after = outermost([*known[talk], *arrived])
            before, now = (adjacent_pairs(some, key[0] * span, max_lag_ms) for some in (known[talk], after))
            changes += [(*pair, 1) for pair in sorted(now - before)] + [(*pair, -1) for pair in sorted(before - now)]
            known[talk] = after
        state.update(([(talk, *delivery) for talk, some in known.items() for delivery in some],))
        yield pd.DataFrame(changes, columns=["original_filename", "reply_filename", "lag_ms", "change"])

    edges = thread_edges(_records(file_stream(spark, landing, files_per_batch, raw)), max_lag_ms)
    near_end = F.col("date") >= (F.col("bucket") + 1) * span - max_lag_ms
    buckets = F.when(near_end, F.array(F.col("bucket"), F.col("bucket") + 1)).otherwise(F.array("bucket"))
    way = F.when(F.col("lo") == F.col("hi"), 0).when(F.col("sender") == F.col("lo"), 1).otherwise(-1)
    talk = F.md5(F.to_json(F.struct("thread", "lo", "hi")))
    edges = edges.select(F.explode(buckets).alias("bucket"), talk.alias("talk"), "date", "filename", way.alias("way"))
    edges = edges.withColumn("part", F.pmod(F.hash("talk"), F.lit(GROUPS_A_DAY)))
    changes = edges.groupBy("bucket", "part").applyInPandasWithState(
        scan, _CHANGES, _STATE, "append", GroupStateTimeout.NoTimeout
    )
    writer = changes.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    return _trigger(writer, once).start(output)


def read_reply_changes(spark: SparkSession, output: str) -> DataFrame:
    """The replies table as written: pairs found and withdrawn."""
    return spark.read.schema(_CHANGES).parquet(output)


def read_thread_replies(spark: SparkSession, output: str) -> DataFrame:
    """The pairs that stand after everything that has arrived."""
    changes = read_reply_changes(spark, output).groupBy("original_filename", "reply_filename", "lag_ms")
    return changes.agg(F.sum("change").alias("n")).where("n > 0").drop("n")

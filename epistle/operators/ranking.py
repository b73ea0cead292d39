"""Numbering rows in a total order across the whole cluster.

A window `row_number()` without a partition key (or with a key that has few
values) sends every row to one task.  Here the rows are range-partitioned and
sorted by the ordering instead, and each row's number is the count of rows in
earlier partitions plus its position in its own partition.  The per-partition
counts are one small row per partition, the only thing broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epistle.session import checkpoint_dir

# monotonically_increasing_id puts the partition index above bit 33.
_PARTITION_SHIFT = 33
_POSITION_MASK = (1 << _PARTITION_SHIFT) - 1


def number_rows(
    df: DataFrame,
    order: Sequence[Column],
    group: str | None = None,
    name: str = "rank",
) -> DataFrame:
    """Adds `name`: 1, 2, ... in `order`, restarting within each value of `group`.

    The sorted rows are checkpointed to the session's checkpoint directory so
    that the partition a row sits in is fixed before partitions are counted.
    """
    checkpoint_dir(df.sparkSession)
    keys = ([F.col(group).asc_nulls_first()] if group else []) + list(order)
    sorted_rows = df.orderBy(*keys).withColumn("_mid", F.monotonically_increasing_id())
    stable = sorted_rows.checkpoint(eager=True)
    part = (F.col("_mid") / (1 << _PARTITION_SHIFT)).cast("long")
    pos = F.col("_mid").bitwiseAND(F.lit(_POSITION_MASK))
    with_part = stable.withColumn("_part", part)

    grp = [group] if group else []
    sizes = with_part.groupBy("_part", *grp).agg(F.count(F.lit(1)).alias("_n"), F.min(pos).alias("_first"))
    w = Window.partitionBy(*grp).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_part", *grp, "_first", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_offset"))

    numbered = with_part.join(F.broadcast(starts), ["_part", *grp]).withColumn(
        name, (F.col("_offset") + pos - F.col("_first") + 1).cast("int")
    )
    return numbered.drop("_mid", "_part", "_offset", "_first")

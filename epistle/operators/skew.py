"""Help for joins where one key holds a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dealt_anew(rows: DataFrame, key: str) -> DataFrame:
    """Rows in no order of `key`, so that a join on it shuffles both sides and can split a hub's rows.

    Rows that an aggregate has left partitioned by the join key are joined in
    place, and adaptive execution then has to leave a skewed key in one task.
    """
    return rows.repartition(F.hash(F.col(key), F.lit("dealt")))

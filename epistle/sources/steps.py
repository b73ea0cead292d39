"""Results of a job's steps, kept as tables between them."""

from __future__ import annotations

from pyspark.sql import DataFrame

from epistle.session import work_dir


def written_step(rows: DataFrame, label: str) -> DataFrame:
    """Write the rows to a new folder under the checkpoint directory and read them back.

    What follows starts from finished files with a plan of its own, so a step
    never runs twice, and a job of many rounds does not slow down from round to
    round as the optimizer carries along what it knew about earlier ones.
    """
    path = work_dir(rows.sparkSession, label)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)

"""Intermediate tables kept in the session's shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from epistle.session import work_dir


def stored(table: DataFrame, label: str) -> DataFrame:
    """Write a table once and read it back.

    What follows reads finished files: a lost executor costs only its own
    tasks, expensive steps never run twice, and Spark knows the table's real
    size when it picks a join.
    """
    spark = table.sparkSession
    path = work_dir(spark, label)
    table.write.parquet(path)
    return spark.read.schema(table.schema).parquet(path)

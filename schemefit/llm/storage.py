"""Intermediate tables in the shared folder, and the tables these jobs read."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from schemefit.session import scratch_dir, table_path


def stored(df: DataFrame, purpose: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and continue from the stored rows, so that a
    lost executor costs a reread instead of the work above."""
    path = scratch_dir(df.sparkSession, purpose)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_row_keys(df: DataFrame, name: str) -> DataFrame:
    """Add ``name``, a number of its own for each row that stays the same however often ``df`` is read.

    It is made of the row's file and its place there.  Rows that do not come straight from Parquet
    files are stored first.
    """
    plan = df._jdf.queryExecution().analyzed().toString()
    if not re.fullmatch(r"Relation[^\n]*\] parquet\s*", plan):
        df = stored(df, "keyed-rows")
    placed = df.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_at"))
    files = stored(placed.select("_file").distinct().coalesce(1).withColumn("_n", F.monotonically_increasing_id()), "row-files")
    key = F.shiftleft("_n", 40) + F.col("_at")
    return placed.join(F.broadcast(files), "_file").select(*df.columns, key.alias(name))


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base, f"{name}.parquet"))

"""Global ordering helpers that never gather all rows into one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from schemefit.session import cut_lineage


def global_row_number(df: DataFrame, order: list, name: str = "row_number") -> DataFrame:
    """Number rows 1..N by a total ``order`` without a single-partition window.

    The rows are range-partitioned and sorted (``orderBy``), stored, and numbered inside each
    range partition; each partition's offset is the running sum of the sizes of the partitions
    before it, computed over one small row per partition.
    """
    stored = cut_lineage(df.orderBy(*order).withColumn("_part", F.spark_partition_id()))
    local = stored.withColumn("_local", F.row_number().over(Window.partitionBy("_part").orderBy(*order)))
    sizes = stored.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    return (
        local.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_offset") + F.col("_local")).cast("long"))
        .drop("_part", "_local", "_offset")
    )

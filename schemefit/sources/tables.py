"""Named input tables and managed output tables.

Input tables are Parquet files ``<base>/<name>.parquet``.  Output tables are stored under a
base folder chosen by the caller (shared storage on a cluster) and registered in the session
catalog under a namespace, which is created when absent.  Each overwrite writes a new version
folder and re-points the table at it, so the table's rows and schema are replaced while a
reader of the previous version is never left with half-deleted files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from schemefit.sources.versioned import latest_version, write_version


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read the input table ``name`` stored under ``base``.

    Only a plan is built: columns the job never selects and filters it applies are pushed into
    the Parquet scan by the optimizer.
    """
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def ensure_namespace(spark: SparkSession, namespace: str) -> None:
    """Create the namespace (database) when absent; safe to repeat."""
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{namespace}`")


def register_table(spark: SparkSession, namespace: str, name: str, location: str, fmt: str) -> str:
    ensure_namespace(spark, namespace)
    qualified = f"`{namespace}`.`{name}`"
    spark.sql(f"DROP TABLE IF EXISTS {qualified}")
    spark.sql(f"CREATE TABLE {qualified} USING {fmt} LOCATION '{location}'")
    return qualified


def overwrite_table(
    df: DataFrame,
    namespace: str,
    name: str,
    root: str,
    fmt: str = "parquet",
) -> str:
    """Replace a table's rows and schema with ``df``; returns the qualified table name.

    The rows go to a new version folder under ``root``; the namespace is created when absent
    and the table is re-registered at the new folder.
    """
    path = write_version(df, root, fmt)
    return register_table(df.sparkSession, namespace, name, path, fmt)


def open_table(spark: SparkSession, namespace: str, name: str, root: str, fmt: str = "parquet"):
    """Register the newest finished version under ``root`` (after a restart) and read it."""
    path = latest_version(spark, root)
    if path is None:
        return None
    return spark.table(register_table(spark, namespace, name, path, fmt))


def scan_table(spark: SparkSession, qualified_name: str) -> DataFrame:
    """Read a registered table by name, lazily."""
    return spark.table(qualified_name)

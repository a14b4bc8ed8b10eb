"""Named tables that outlive the run which wrote them, in any file format.

Each write adds a version below the table's folder, with its schema beside it, and points the name at
it.  A catalog that keeps names (a metastore) knows the table from then on; elsewhere
:func:`reopen_table` restores the name from the folder, without looking at the data.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from schemefit.sources.tables import ensure_namespace
from schemefit.sources.versioned import latest_version, write_version

#: Formats that store values of every type exactly.  In all others a row is kept as one JSON text.
TYPED_FORMATS = frozenset(("parquet", "orc", "json", "avro", "delta", "iceberg"))
TIMES = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
#: What makes a format give values back unchanged.
OPTIONS = {
    "json": TIMES,
    "csv": {"escape": '"', "header": "false", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"},
    "xml": {"rowTag": "row"},
}
RECORD = T.StructType([T.StructField("value", T.StringType())])


def _drop(spark: SparkSession, name: str) -> None:
    if spark.catalog.tableExists(name):
        kind = "VIEW" if spark.catalog.getTable(name).tableType == "VIEW" else "TABLE"
        spark.sql(f"DROP {kind} {name}")


def _point(spark: SparkSession, namespace: str, name: str, path: str, fmt: str, schema: T.StructType) -> DataFrame:
    """Let the name stand for the files in ``path``; only the catalog's entry is replaced."""
    ensure_namespace(spark, namespace)
    table = f"`{namespace}`.`{name}`"
    _drop(spark, table)
    if fmt in TYPED_FORMATS:
        spark.catalog.createTable(table, path=path, source=fmt, schema=schema, **OPTIONS.get(fmt, {}))
        return spark.table(table)
    records = f"`{namespace}`.`{name}_records`"
    _drop(spark, records)
    spark.catalog.createTable(records, path=path, source=fmt, schema=RECORD, **OPTIONS.get(fmt, {}))
    quoted = lambda text: "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
    options = ", ".join(quoted(x) for pair in TIMES.items() for x in pair)
    parsed = f"SELECT from_json(value, {quoted(schema.toDDL())}, map({options})) AS r FROM {records}"
    spark.sql(f"CREATE VIEW {table} AS SELECT r.* FROM ({parsed})")
    return spark.table(table)


def publish_table(df: DataFrame, namespace: str, name: str, root: str, fmt: str = "parquet") -> DataFrame:
    """Replace the rows and the schema of a named table by those of ``df``, and read it by its name.

    The namespace is created if absent.  Readers of the old version can finish; a run that stops before
    the end leaves the old table in place.  ``root`` is the table's own folder.
    """
    spark, fmt = df.sparkSession, fmt.lower()
    nullable = T.StructType([T.StructField(f.name, f.dataType) for f in df.schema])
    rows = df if fmt in TYPED_FORMATS else df.select(F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns]), TIMES).alias("value"))
    path = write_version(rows, root, fmt, **OPTIONS.get(fmt, {}))
    entry = [(path.rsplit("/", 1)[-1], fmt, nullable.json())]
    write_version(spark.createDataFrame(entry, "version string, format string, schema string").coalesce(1), f"{root}/entries")
    return _point(spark, namespace, name, path, fmt, nullable)


def reopen_table(spark: SparkSession, namespace: str, name: str, root: str) -> DataFrame:
    """Restore the name of the table in ``root``, as last published, and read it by its name."""
    entries = latest_version(spark, f"{root}/entries")
    if entries is None:
        raise FileNotFoundError(f"no published table under {root}")
    version, fmt, schema = spark.read.parquet(entries).first()
    return _point(spark, namespace, name, f"{root}/{version}", fmt, T.StructType.fromJson(json.loads(schema)))

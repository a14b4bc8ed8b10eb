"""Session helpers: locating shared storage for checkpoints and job outputs."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    This setting, or else the folder given to ``setCheckpointDir``, must be shared storage that
    every executor can reach.  Only a local session may have neither: it gets a fresh local
    folder, which later calls in the same session reuse.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root and sc._jsc.sc().getCheckpointDir().isDefined():
        return sc._jsc.sc().getCheckpointDir().get().rstrip("/")
    if not root:
        if not sc.master.startswith("local[") and sc.master != "local":
            raise ValueError(f"set {CHECKPOINT_CONF} to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="schemefit-ckpt-")
        spark.conf.set(CHECKPOINT_CONF, root)
    sc.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder name under the shared checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to reliable shared storage and continue from the stored copy.

    Used before steps that must not be recomputed (model calls) and in iterative jobs, so a lost
    executor re-reads the stored rows instead of replaying a long plan.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def table_path(base: str, name: str) -> str:
    return os.path.join(base, name) if "://" not in base else f"{base.rstrip('/')}/{name}"


def work_partitions(spark: SparkSession) -> int:
    """Partitions for CPU-heavy per-row work: at least twice the cores and at least the
    configured shuffle partitions, so large inputs keep their parallelism."""
    return max(2 * spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions", "1")))


def estimated_bytes(df: DataFrame) -> int:
    """The optimizer's size estimate for ``df`` (an upper bound for scans and aggregations)."""
    size = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(size if isinstance(size, int) else size.toString())


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the Python workers of the session's application.

    Steps that run Python on executors (Arrow batch kernels, model calls) import this package
    there.  Where it is not installed on the executors, it is zipped once per application and
    shipped with ``addPyFile``, which distributes it with the job.
    """
    import zipfile

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    parent = os.path.dirname(pkg_dir)
    out = os.path.join(tempfile.mkdtemp(prefix="schemefit-pyfiles-"), "schemefit.zip")
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as z:
        for root, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py"):
                    path = os.path.join(root, name)
                    z.write(path, os.path.relpath(path, parent))
    sc.addPyFile(out)
    _SHIPPED.add(app)

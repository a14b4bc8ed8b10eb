import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from schemefit.plans import answers, vectors
from schemefit.streaming import reports


def _split_by_arrival(spark, src, out_dir, col, parts):
    """Write ``src`` rows as ``parts`` files in arrival order, to replay them as a stream."""
    df = spark.read.parquet(src).withColumn("_part", F.ntile(parts).over(Window.orderBy(col)))
    paths = []
    for p in range(1, parts + 1):
        path = os.path.join(out_dir, f"part{p:03d}")
        df.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _stage(paths, upto, live):
    os.makedirs(live, exist_ok=True)
    for p in paths[:upto]:
        for f in os.listdir(p):
            if f.endswith(".parquet") and not os.path.exists(os.path.join(live, os.path.basename(p) + f)):
                os.link(os.path.join(p, f), os.path.join(live, os.path.basename(p) + f))


def test_report_stream_equals_batch_after_restart(spark, sf001, tmp_path):
    paths = _split_by_arrival(spark, f"{sf001}/completions.parquet", str(tmp_path / "src"), "created_at", 4)
    live = str(tmp_path / "live")
    root = str(tmp_path / "job")
    names = answers.curated(spark, sf001).select("slug", F.col("scheme_name").alias("_name"))
    _stage(paths, 1, live)
    reports.report_stream_job(spark, live, names, root)
    _stage(paths, 4, live)
    got = sorted(map(tuple, reports.report_stream_job(spark, live, names, root).collect()))
    assert got == sorted(map(tuple, answers.report_from_completions(spark, sf001).collect()))

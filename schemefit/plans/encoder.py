"""Training a text encoder on the catalog, and measuring how well it finds schemes again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from schemefit.operators import catalog as cat
from schemefit.operators.knn import knn_join
from schemefit.operators.trained_encoder import TrainedEncoder, train_encoder
from schemefit.plans.catalog import scheme_raw
from schemefit.plans.match import hashing_embedder
from schemefit.session import cut_lineage, scratch_dir

NEAREST = 10


def catalog_versions(raw: DataFrame) -> DataFrame:
    """The cleaned search string of every dated version of each scheme: (``slug``, ``scraped_at``,
    ``held_out``, ``search_context``).  The current version is not held out."""
    current = cat.curated_catalog(raw).select("slug", F.col("version_at").alias("scraped_at"), "search_context")
    dated = cat.versions_by_time(raw.where(F.col("scraped_at").isNotNull()))
    earlier = cat.curate_current(dated).select("slug", F.col("version_at").alias("scraped_at"), "search_context").join(
        current.select("slug", "scraped_at"), ["slug", "scraped_at"], "left_anti")
    columns = ["slug", "scraped_at", "held_out", "search_context"]
    return current.withColumn("held_out", F.lit(False)).select(columns).union(earlier.withColumn("held_out", F.lit(True)).select(columns))


def retrieval_share(embedded: DataFrame, k: int = NEAREST) -> float | None:
    """The share of held-out versions whose scheme is among the ``k`` nearest current ones.

    ``embedded`` has ``slug``, ``scraped_at``, ``held_out`` and ``embedding``; a version without a
    vector counts as a miss.  None without held-out versions.
    """
    key = F.to_json(F.struct("slug", F.unix_micros("scraped_at").alias("at")))
    versions = cut_lineage(embedded.withColumn("version", key))
    total = versions.where("held_out").count()
    if not total:
        return None
    usable = versions.where(F.col("embedding").isNotNull())
    hits = knn_join(usable.where("held_out").select("version", "embedding"), usable.where("NOT held_out").select("slug", "embedding"), k, "version", "slug")
    return hits.where(F.get_json_object("version", "$.slug") == F.col("slug")).count() / total


def train_text_encoder_job(spark: SparkSession, base: str, root: str) -> tuple[DataFrame, dict[str, float | None]]:
    """Train on the current catalog's search strings, save the encoder under ``<root>/encoder`` and
    embed all versions with the saved encoder.

    Returns the vectors and the retrieval shares of this encoder and of lexical hashing, which are
    also written to ``<root>/shares``.
    """
    versions = cut_lineage(catalog_versions(scheme_raw(spark, base)))
    train_encoder(versions.where("NOT held_out"), "search_context").save(spark, f"{root}/encoder")
    encoder = TrainedEncoder.load(spark, f"{root}/encoder")
    embedded = cut_lineage(encoder.embed(versions, "search_context").drop("search_context"))
    shares = {"trained": retrieval_share(embedded), "hashing": retrieval_share(hashing_embedder().embed(versions, "search_context"))}
    spark.createDataFrame(list(shares.items()), "encoder string, share double").coalesce(1).write.json(f"{root}/shares")
    return embedded, shares


def train_text_encoder(spark: SparkSession, base: str) -> DataFrame:
    """The vectors that a newly trained encoder gives each scheme's current and held-out versions."""
    return train_text_encoder_job(spark, base, scratch_dir(spark, "text-encoder"))[0]

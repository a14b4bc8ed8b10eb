"""Vector-index jobs: validation, reconciliation with the catalog, distances and search.

Inputs: ``scheme_vectors`` (slug, model, built_at, embedding), ``request_vectors``
(request_id, model, embedded_at, embedding) and the ``embedders`` registry.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from schemefit.functions.vectors import squared_l2
from schemefit.operators import knn
from schemefit.operators.embed import embedder_spec
from schemefit.operators.vectors import problem_column, valid_for_model, with_registry
from schemefit.session import cut_lineage
from schemefit.sources.tables import read_table

DEFAULT_MODEL = "textenc-s-384-v2"


def _valid_sql(col: str = "embedding", dim: str = "384") -> str:
    return (f"({col} IS NOT NULL AND len({col}) = {dim} AND "
            f"list_bool_and(list_transform({col}, lambda x: x IS NOT NULL AND isfinite(x))))")


def _dist_sql(a: str, b: str) -> str:
    return (f"list_sum(list_transform(list_zip({a}::DOUBLE[], {b}::DOUBLE[]), "
            f"lambda p: (p[1] - p[2]) * (p[1] - p[2])))")


def scheme_index(spark: SparkSession, base: str, model: str = DEFAULT_MODEL) -> DataFrame:
    """One valid scheme vector per slug for ``model`` (latest build wins)."""
    dim = embedder_spec(read_table(spark, base, "embedders"), model).dim
    sv = read_table(spark, base, "scheme_vectors")
    return valid_for_model(sv, "slug", model, dim, "built_at").select("slug", "embedding")


def request_index(spark: SparkSession, base: str, model: str = DEFAULT_MODEL) -> DataFrame:
    """One valid profile vector per request for ``model``."""
    dim = embedder_spec(read_table(spark, base, "embedders"), model).dim
    rv = read_table(spark, base, "request_vectors")
    return valid_for_model(rv, "request_id", model, dim, "embedded_at").select("request_id", "embedding")


def _both_tables(spark: SparkSession, base: str) -> DataFrame:
    sv = read_table(spark, base, "scheme_vectors").select(
        F.lit("scheme_vectors").alias("table_name"), F.col("slug").alias("row_key"), "model",
        F.col("built_at").alias("_at"), "embedding")
    rv = read_table(spark, base, "request_vectors").select(
        F.lit("request_vectors").alias("table_name"), F.col("request_id").cast("string").alias("row_key"),
        "model", F.col("embedded_at").alias("_at"), "embedding")
    return sv.unionByName(rv).distinct()


def validate_vectors(spark: SparkSession, base: str) -> DataFrame:
    """Stored scheme and profile vectors that search must not use, with the first problem."""
    rows = with_registry(_both_tables(spark, base), read_table(spark, base, "embedders"))
    return rows.select("table_name", "row_key", "model", problem_column().alias("problem")).where(
        F.col("problem").isNotNull()
    )


def split_valid_vectors(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    """(valid rows passed on to search, invalid rows with their problem for quarantine)."""
    rows = with_registry(_both_tables(spark, base), read_table(spark, base, "embedders")).withColumn(
        "problem", problem_column())
    keep = rows.where(F.col("problem").isNull()).drop("problem", "_dim", "_known")
    return keep, rows.where(F.col("problem").isNotNull()).select("table_name", "row_key", "model", "problem")


_BOTH_SQL = """(SELECT DISTINCT * FROM (
  SELECT 'scheme_vectors' AS table_name, slug AS row_key, model, built_at AS _at, embedding FROM scheme_vectors
  UNION ALL
  SELECT 'request_vectors', request_id::VARCHAR, model, embedded_at, embedding FROM request_vectors))"""

VALIDATE_VECTORS_SQL = f"""
WITH b AS {_BOTH_SQL},
p AS (SELECT table_name, row_key, b.model,
        CASE WHEN e.model IS NULL THEN 'unknown_model'
             WHEN embedding IS NULL THEN 'null_vector'
             WHEN len(embedding) <> e.dim THEN 'wrong_length'
             WHEN list_bool_or(list_transform(embedding, lambda x: x IS NULL)) THEN 'null_element'
             WHEN list_bool_or(list_transform(embedding, lambda x: NOT isfinite(x))) THEN 'non_finite' END AS problem
      FROM b LEFT JOIN embedders e ON b.model = e.model)
SELECT * FROM p WHERE problem IS NOT NULL
"""


def vector_dimension(spark: SparkSession, base: str) -> DataFrame:
    """Vector length observed per table and model, checked against the registered dimension."""
    rows = _both_tables(spark, base)
    reg = read_table(spark, base, "embedders").select("model", "dim")
    per = rows.groupBy("table_name", "model").agg(
        F.count("embedding").alias("n_vectors"),
        F.min(F.size("embedding")).cast("int").alias("min_len"),
        F.max(F.size("embedding")).cast("int").alias("max_len"),
    ).join(F.broadcast(reg), "model", "left")
    consistent = F.coalesce((F.col("min_len") == F.col("dim")) & (F.col("max_len") == F.col("dim")), F.lit(False))
    return per.select("table_name", "model", "n_vectors", "min_len", "max_len", F.col("dim").cast("int"),
                      consistent.alias("consistent"))


VECTOR_DIMENSION_SQL = f"""
WITH b AS {_BOTH_SQL},
p AS (SELECT table_name, model, count(embedding)::BIGINT AS n_vectors,
             min(len(embedding))::INTEGER AS min_len, max(len(embedding))::INTEGER AS max_len
      FROM b GROUP BY table_name, model)
SELECT table_name, p.model, n_vectors, min_len, max_len, e.dim::INTEGER AS dim,
       coalesce(min_len = e.dim AND max_len = e.dim, false) AS consistent
FROM p LEFT JOIN embedders e ON p.model = e.model
"""


def count_index(spark: SparkSession, base: str) -> DataFrame:
    """Per model: stored rows, distinct rows, valid slugs, catalog coverage and orphans."""
    sv = read_table(spark, base, "scheme_vectors")
    reg = read_table(spark, base, "embedders")
    catalog = read_table(spark, base, "scheme_raw").select("slug").distinct()
    n_catalog = catalog.count()
    rows = sv.groupBy("model").agg(F.count(F.lit(1)).alias("n_rows"))
    distinct_rows = sv.distinct().groupBy("model").agg(F.count(F.lit(1)).alias("n_distinct"))
    checked = with_registry(sv.select("slug", "model", "embedding"), reg)
    valid = checked.where(problem_column().isNull()).select("model", "slug").distinct()
    cover = (
        valid.join(catalog.withColumn("_in", F.lit(True)), "slug", "left")
        .groupBy("model")
        .agg(
            F.count(F.lit(1)).alias("n_valid"),
            F.count_if(F.col("_in").isNotNull()).alias("n_covered"),
            F.count_if(F.col("_in").isNull()).alias("n_orphan"),
        )
    )
    return (
        rows.join(distinct_rows, "model", "left")
        .join(cover, "model", "left")
        .select(
            "model", "n_rows", "n_distinct",
            F.coalesce("n_valid", F.lit(0)).cast("long").alias("n_valid"),
            F.lit(n_catalog).cast("long").alias("n_catalog"),
            F.coalesce("n_covered", F.lit(0)).cast("long").alias("n_covered"),
            F.coalesce("n_orphan", F.lit(0)).cast("long").alias("n_orphan"),
        )
    )


COUNT_INDEX_SQL = f"""
WITH v AS (SELECT DISTINCT s.model, slug FROM scheme_vectors s JOIN embedders e ON s.model = e.model
           WHERE {_valid_sql('embedding', 'e.dim')}),
c AS (SELECT DISTINCT slug FROM scheme_raw),
m AS (SELECT model, count(*) AS n_rows FROM scheme_vectors GROUP BY model),
d AS (SELECT model, count(*) AS n_distinct FROM (SELECT DISTINCT * FROM scheme_vectors) GROUP BY model),
cv AS (SELECT model, count(*) AS n_valid, count(c.slug) AS n_covered, count(*) - count(c.slug) AS n_orphan
       FROM v LEFT JOIN c USING (slug) GROUP BY model)
SELECT m.model, n_rows::BIGINT AS n_rows, n_distinct::BIGINT AS n_distinct,
       coalesce(n_valid, 0)::BIGINT AS n_valid, (SELECT count(*) FROM c)::BIGINT AS n_catalog,
       coalesce(n_covered, 0)::BIGINT AS n_covered, coalesce(n_orphan, 0)::BIGINT AS n_orphan
FROM m LEFT JOIN d USING (model) LEFT JOIN cv USING (model)
"""


def vectors_missing(spark: SparkSession, base: str, model: str = DEFAULT_MODEL) -> DataFrame:
    """Catalog schemes without a valid vector for ``model``: 'absent' or 'invalid'."""
    catalog = read_table(spark, base, "scheme_raw").select("slug").distinct()
    of_model = read_table(spark, base, "scheme_vectors").where(F.col("model") == model)
    reg = read_table(spark, base, "embedders")
    status = with_registry(of_model.select("slug", "model", "embedding"), reg).groupBy("slug").agg(
        F.count_if(problem_column().isNull()).alias("_n_valid")
    )
    return (
        catalog.join(status, "slug", "left")
        .where(F.coalesce(F.col("_n_valid"), F.lit(0)) == 0)
        .select("slug", F.when(F.col("_n_valid").isNull(), "absent").otherwise("invalid").alias("reason"))
    )


VECTORS_MISSING_SQL = f"""
WITH s AS (SELECT slug, count(*) AS n, count(*) FILTER (WHERE {_valid_sql('embedding', 'e.dim')}) AS n_valid
           FROM scheme_vectors s JOIN embedders e ON s.model = e.model
           WHERE s.model = '{DEFAULT_MODEL}' GROUP BY slug)
SELECT c.slug, CASE WHEN s.slug IS NULL THEN 'absent' ELSE 'invalid' END AS reason
FROM (SELECT DISTINCT slug FROM scheme_raw) c LEFT JOIN s USING (slug)
WHERE coalesce(n_valid, 0) = 0
"""


def stale_vectors(spark: SparkSession, base: str, model: str = DEFAULT_MODEL) -> DataFrame:
    """Schemes whose latest valid vector was built before their latest scrape."""
    dim = embedder_spec(read_table(spark, base, "embedders"), model).dim
    from schemefit.functions.vectors import is_valid_vector

    built = (
        read_table(spark, base, "scheme_vectors")
        .where((F.col("model") == model) & is_valid_vector("embedding", dim))
        .groupBy("slug")
        .agg(F.max("built_at").alias("built_at"))
    )
    scraped = read_table(spark, base, "scheme_raw").groupBy("slug").agg(F.max("scraped_at").alias("scraped_at"))
    return built.join(scraped, "slug").where(F.col("built_at") < F.col("scraped_at"))


STALE_VECTORS_SQL = f"""
WITH b AS (SELECT slug, max(built_at) AS built_at FROM scheme_vectors
           WHERE model = '{DEFAULT_MODEL}' AND {_valid_sql()} GROUP BY slug),
s AS (SELECT slug, max(scraped_at) AS scraped_at FROM scheme_raw GROUP BY slug)
SELECT slug, built_at, scraped_at FROM b JOIN s USING (slug) WHERE built_at < scraped_at
"""


def l2_distance(spark: SparkSession, base: str, model: str = DEFAULT_MODEL) -> DataFrame:
    """Squared L2 distance between each answered request and the scheme it was asked about."""
    pairs = read_table(spark, base, "completions").select("request_id", "slug").distinct()
    q = request_index(spark, base, model).withColumnRenamed("embedding", "_q")
    v = scheme_index(spark, base, model).withColumnRenamed("embedding", "_v")
    return pairs.join(q, "request_id", "left").join(v, "slug", "left").select(
        "request_id", "slug", squared_l2("_q", "_v").alias("distance")
    )


def _valid_one_sql(table: str, key: str, ts: str) -> str:
    return f"""(SELECT {key}, arg_max(embedding, {ts}) AS embedding FROM {table}
  WHERE model = '{DEFAULT_MODEL}' AND {_valid_sql()} GROUP BY {key})"""


Q_SQL = _valid_one_sql("request_vectors", "request_id", "embedded_at")
V_SQL = _valid_one_sql("scheme_vectors", "slug", "built_at")

L2_DISTANCE_SQL = f"""
WITH q AS {Q_SQL}, v AS {V_SQL},
p AS (SELECT DISTINCT request_id, slug FROM completions)
SELECT p.request_id, p.slug, {_dist_sql('q.embedding', 'v.embedding')} AS distance
FROM p LEFT JOIN q USING (request_id) LEFT JOIN v USING (slug)
"""


def knn_join(spark: SparkSession, base: str, k: int = 2, model: str = DEFAULT_MODEL) -> DataFrame:
    """Exact k nearest scheme vectors for every logged profile vector."""
    dim = embedder_spec(read_table(spark, base, "embedders"), model).dim
    return knn.knn_join(request_index(spark, base, model), scheme_index(spark, base, model), k,
                        "request_id", "slug", dim=dim)


def _knn_sql(k: int) -> str:
    return f"""
WITH q AS {Q_SQL}, v AS {V_SQL},
d AS (SELECT q.request_id, v.slug, {_dist_sql('q.embedding', 'v.embedding')} AS distance FROM q, v),
r AS (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY distance, slug) AS rank FROM d)
SELECT request_id, rank::BIGINT AS rank, slug, distance FROM r WHERE rank <= {k}
"""


KNN_JOIN_SQL = _knn_sql(2)


def knn_search(spark: SparkSession, base: str, request_id: int | None = None, k: int = 2,
               model: str = DEFAULT_MODEL) -> DataFrame:
    """Exact k nearest scheme vectors for one request's vector (default: the smallest
    request_id with a valid vector)."""
    q = request_index(spark, base, model)
    if request_id is None:
        row = q.orderBy("request_id").select("embedding").first()
    else:
        row = q.where(F.col("request_id") == request_id).select("embedding").first()
    items = scheme_index(spark, base, model)
    if row is None:
        return knn.knn_search(items, [0.0], k, "slug").limit(0)
    return knn.knn_search(items, row["embedding"], k, "slug")


KNN_SEARCH_SQL = f"""
WITH q AS (SELECT * FROM {Q_SQL} ORDER BY request_id LIMIT 1), v AS {V_SQL},
d AS (SELECT v.slug, {_dist_sql('q.embedding', 'v.embedding')} AS distance FROM q, v)
SELECT row_number() OVER (ORDER BY distance, slug)::BIGINT AS rank, slug, distance
FROM d ORDER BY distance, slug LIMIT 2
"""


def scheme_neighbors(spark: SparkSession, base: str, k: int = 5, model: str = DEFAULT_MODEL) -> DataFrame:
    """Each scheme's k nearest other schemes by vector."""
    idx = scheme_index(spark, base, model)
    dim = embedder_spec(read_table(spark, base, "embedders"), model).dim
    out = knn.knn_join(idx, idx.withColumnRenamed("slug", "neighbor_slug"), k, "slug", "neighbor_slug",
                       exclude_self=True, dim=dim)
    return out


SCHEME_NEIGHBORS_SQL = f"""
WITH v AS {V_SQL},
d AS (SELECT a.slug, b.slug AS neighbor_slug, {_dist_sql('a.embedding', 'b.embedding')} AS distance
      FROM v a, v b WHERE a.slug <> b.slug),
r AS (SELECT *, row_number() OVER (PARTITION BY slug ORDER BY distance, neighbor_slug) AS rank FROM d)
SELECT slug, rank::BIGINT AS rank, neighbor_slug, distance FROM r WHERE rank <= 5
"""


def embedder_upgrade_impact(spark: SparkSession, base: str, old: str = "textenc-s-384-v1", new: str = DEFAULT_MODEL,
                            k: int = 10) -> DataFrame:
    """How each scheme's k nearest schemes differ between two embedders.

    Only schemes with a valid vector under both take part; each embedder ranks within its own space.
    """
    by_model = {model: scheme_index(spark, base, model) for model in (old, new)}
    shared = cut_lineage(by_model[old].select("slug").join(by_model[new].select("slug"), "slug"))

    def nearest(model: str, name: str) -> DataFrame:
        index = by_model[model].join(shared, "slug")
        hits = knn.knn_join(index, index.withColumnRenamed("slug", "near"), k, "slug", "near", exclude_self=True)
        return hits.groupBy("slug").agg(F.array_sort(F.collect_list("near")).alias(name))

    none = F.array().cast("array<string>")
    lists = shared.join(nearest(old, "_old"), "slug", "left").join(nearest(new, "_new"), "slug", "left").select(
        "slug", F.coalesce("_old", none).alias("_old"), F.coalesce("_new", none).alias("_new"))
    kept = F.size(F.array_intersect("_old", "_new")).cast("long")
    return lists.select(
        "slug", kept.alias("n_kept"),
        F.when(F.size("_old") > 0, kept.cast("double") / F.size("_old")).alias("share"),
        F.array_except("_old", "_new").alias("lost"), F.array_except("_new", "_old").alias("gained"))


def _nearest_sql(model: str, k: int) -> str:
    dim = f"(SELECT max(dim) FROM embedders WHERE model = '{model}')"
    valid = f"""SELECT slug, arg_max(embedding, built_at) AS embedding FROM scheme_vectors
                WHERE model = '{model}' AND {_valid_sql('embedding', dim)} GROUP BY slug"""
    return f"""(SELECT slug, list(near ORDER BY near) AS near FROM (
    SELECT a.slug, b.slug AS near, row_number() OVER (PARTITION BY a.slug ORDER BY {_dist_sql('a.embedding', 'b.embedding')}, b.slug) AS rank
    FROM ({valid}) a, ({valid}) b WHERE a.slug <> b.slug AND a.slug IN (FROM both_models) AND b.slug IN (FROM both_models))
  WHERE rank <= {k} GROUP BY slug)"""


EMBEDDER_UPGRADE_IMPACT_SQL = f"""
WITH both_models AS (
  SELECT slug FROM scheme_vectors s JOIN embedders e ON s.model = e.model
  WHERE s.model IN ('textenc-s-384-v1', '{DEFAULT_MODEL}') AND {_valid_sql('embedding', 'e.dim')}
  GROUP BY slug HAVING count(DISTINCT s.model) = 2),
n AS (SELECT o.slug, o.near AS before, n.near AS after
      FROM {_nearest_sql('textenc-s-384-v1', 10)} o JOIN {_nearest_sql(DEFAULT_MODEL, 10)} n USING (slug))
SELECT slug, len(list_intersect(before, after))::BIGINT AS n_kept, len(list_intersect(before, after)) / len(before)::DOUBLE AS share,
       list_filter(before, lambda x: NOT list_contains(after, x)) AS lost,
       list_filter(after, lambda x: NOT list_contains(before, x)) AS gained
FROM n
"""


def cluster_scheme_vectors(spark: SparkSession, base: str, k: int = 64, model: str = DEFAULT_MODEL) -> DataFrame:
    """Scheme vectors partitioned into k clusters of nearby programmes (a k-means fixed point)."""
    from schemefit.operators.cluster import kmeans_fixed_point

    return kmeans_fixed_point(scheme_index(spark, base, model), "slug", k)


def approx_knn_join(spark: SparkSession, base: str, k: int = 10, model: str = DEFAULT_MODEL,
                    n_probe: int = 8) -> DataFrame:
    """About the k nearest scheme vectors per profile vector via an IVF index, exact distances."""
    from schemefit.operators.ann import ivf_knn_join

    return ivf_knn_join(request_index(spark, base, model), scheme_index(spark, base, model), k,
                        "request_id", "slug", n_probe=n_probe)


def quarantine_vectors_job(spark: SparkSession, base: str, quarantine_root: str) -> DataFrame:
    """Write invalid stored vectors with their problem to a quarantine table (a new version
    under ``quarantine_root``) and return the valid rows for search."""
    from schemefit.sources.versioned import write_version

    keep, bad = split_valid_vectors(spark, base)
    write_version(bad, quarantine_root)
    return keep

"""Matching jobs: embedding, retrieval of the nearest schemes, prompts, answers and reports.

The flow for a table of profiles:

    profiles -> embed -> exact k nearest catalog vectors -> attach payload by slug
             -> render prompt -> generate -> clean answer -> section -> ranked report

Retrieval ranks narrow rows (key, distance) first and fetches the catalog text only for the k
hits, so payload text never travels through the ranking shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from schemefit.functions import report as rp
from schemefit.functions.text import split_list, tidy_code
from schemefit.operators import knn
from schemefit.operators.embed import HashingEmbedder, embedder_for, embedder_spec
from schemefit.operators.generate import MAX_NEW_TOKENS, SharedTerms, generate
from schemefit.operators.requests import distinct_requests
from schemefit.plans.catalog import curated
from schemefit.plans.index import build_index_job, open_index
from schemefit.plans.sqlparts import CURATED_CTE, strip_ws, tokens, trim_ws
from schemefit.plans.vectors import DEFAULT_MODEL, Q_SQL, V_SQL, _dist_sql, request_index, scheme_index
from schemefit.session import cut_lineage, scratch_dir, work_partitions
from schemefit.sources.tables import read_table

HASH_DIM = 384
HASH_MAX_TOKENS = 256


def hashing_embedder() -> HashingEmbedder:
    return HashingEmbedder(HASH_DIM, HASH_MAX_TOKENS)


def hash_embed(spark: SparkSession, base: str) -> DataFrame:
    """Each curated scheme's search string embedded with the lexical hashing embedder."""
    return hashing_embedder().embed(curated(spark, base).select("slug", "search_context"), "search_context").select(
        "slug", "embedding")


def _hash_sql(table: str, key: str, text: str) -> str:
    return f"""
tok_{table} AS (SELECT {key}, ({tokens(text)})[1:{HASH_MAX_TOKENS}] AS toks FROM {table}),
bk_{table} AS (SELECT {key}, ('0x' || substr(md5(w), 1, 8))::BIGINT % {HASH_DIM} AS bucket
               FROM (SELECT {key}, unnest(toks) AS w FROM tok_{table})),
cnt_{table} AS (SELECT {key}, bucket, count(*) AS n FROM bk_{table} GROUP BY ALL),
nrm_{table} AS (SELECT {key}, sqrt(sum(n * n)) AS norm FROM cnt_{table} GROUP BY {key}),
grid_{table} AS (SELECT {key}, norm, unnest(range({HASH_DIM})) AS bucket FROM nrm_{table}),
emb_{table} AS (SELECT g.{key}, list((coalesce(c.n, 0) / g.norm)::FLOAT ORDER BY g.bucket) AS embedding
                FROM grid_{table} g LEFT JOIN cnt_{table} c ON g.{key} = c.{key} AND g.bucket = c.bucket
                GROUP BY g.{key})"""


HASH_EMBED_SQL = f"""WITH {CURATED_CTE},{_hash_sql('curated', 'slug', 'search_context')}
SELECT c.slug, e.embedding FROM curated c LEFT JOIN emb_curated e USING (slug)
"""


def profiles(spark: SparkSession, base: str) -> DataFrame:
    """One profile per request, from its earliest delivery."""
    return distinct_requests(read_table(spark, base, "profile_requests"), "profile")


def match_top2(spark: SparkSession, base: str, k: int = 2) -> DataFrame:
    """Flagship: each profile's k closest current schemes, hashing embedder on both sides."""
    emb = hashing_embedder()
    # stored once: it feeds both the catalog embedding and the name lookup of the hits
    cat = cut_lineage(curated(spark, base).select("slug", "scheme_name", "search_context"))
    items = emb.embed(cat.select("slug", "search_context"), "search_context").where(F.col("embedding").isNotNull())
    queries = emb.embed(profiles(spark, base), "profile").where(F.col("embedding").isNotNull())
    hits = knn.knn_join(queries, items, k, "request_id", "slug", dim=HASH_DIM)
    return hits.join(cat.select("slug", "scheme_name"), "slug").select(
        "request_id", "rank", "slug", "scheme_name", "distance")


MATCH_TOP2_SQL = f"""WITH {CURATED_CTE},
prof AS (SELECT request_id, profile FROM (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY received_at) AS _rn
         FROM profile_requests) WHERE _rn = 1),
{_hash_sql('curated', 'slug', 'search_context')},
{_hash_sql('prof', 'request_id', 'profile')},
d AS (SELECT q.request_id, v.slug, {_dist_sql('q.embedding', 'v.embedding')} AS distance
      FROM emb_prof q, emb_curated v),
r AS (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY distance, slug) AS rank FROM d)
SELECT request_id, rank::BIGINT AS rank, slug, curated.scheme_name, distance
FROM r JOIN curated USING (slug) WHERE rank <= 2
"""

# --- retrieval over stored vectors -------------------------------------------------------------


def neighbours(spark: SparkSession, base: str, k: int = 2, model: str = DEFAULT_MODEL) -> DataFrame:
    dim = embedder_spec(read_table(spark, base, "embedders"), model).dim
    return knn.knn_join(request_index(spark, base, model), scheme_index(spark, base, model), k, "request_id", "slug",
                        dim=dim)


def payload(spark: SparkSession, base: str) -> DataFrame:
    """The catalog fields the prompt needs, keyed by slug."""
    return curated(spark, base).select("slug", "scheme_name", "eligibility", "benefits")


def attach_payload(spark: SparkSession, base: str, k: int = 2, model: str = DEFAULT_MODEL) -> DataFrame:
    """Each retrieved neighbour with its scheme's name, eligibility and benefits, joined by slug.

    Neighbours whose slug left the catalog are dropped; ranks are kept as retrieved.
    """
    hits = neighbours(spark, base, k, model)
    return hits.join(payload(spark, base), "slug").select(
        "request_id", "rank", "slug", "scheme_name", "eligibility", "benefits", "distance")


ATTACH_PAYLOAD_SQL = f"""WITH {CURATED_CTE},
q AS {Q_SQL}, v AS {V_SQL},
d AS (SELECT q.request_id, v.slug, {_dist_sql('q.embedding', 'v.embedding')} AS distance FROM q, v),
r AS (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY distance, slug) AS rank FROM d)
SELECT request_id, rank::BIGINT AS rank, slug, scheme_name, eligibility, benefits, distance
FROM r JOIN curated USING (slug) WHERE rank <= 2
"""


def render_prompt(spark: SparkSession, base: str, instruction: str = rp.DEFAULT_INSTRUCTION,
                  question: str = rp.DEFAULT_QUESTION) -> DataFrame:
    """One chat prompt per (profile, retrieved scheme) pair."""
    hits = attach_payload(spark, base)
    prof = profiles(spark, base)
    return hits.join(prof, "request_id", "left").select(
        "request_id", "rank", "slug",
        rp.render_prompt("scheme_name", "eligibility", "benefits", "profile", instruction, question).alias("prompt"),
    )


def _value_sql(x: str) -> str:
    return f"replace(replace(coalesce({x}, ''), '<|im_start|>', ' '), '<|im_end|>', ' ')"


def _prompt_sql(instruction: str = rp.DEFAULT_INSTRUCTION, question: str = rp.DEFAULT_QUESTION) -> str:
    ins = instruction.replace("'", "''")
    qs = question.replace("'", "''")
    return ("'<|im_start|>system\n' || " + _value_sql(f"'{ins}'") + " || '<|im_end|>\n<|im_start|>user\nScheme: ' || "
            + _value_sql("scheme_name") + " || '\nCriteria: ' || " + _value_sql("eligibility")
            + " || '\nBenefits: ' || " + _value_sql("benefits") + " || '\n\nUser Profile: ' || "
            + _value_sql("profile") + " || '\n\n' || " + _value_sql(f"'{qs}'")
            + " || '<|im_end|>\n<|im_start|>assistant\n'")


RENDER_PROMPT_SQL = f"""WITH {CURATED_CTE},
q AS {Q_SQL}, v AS {V_SQL},
prof AS (SELECT request_id, profile FROM (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY received_at) AS _rn
         FROM profile_requests) WHERE _rn = 1),
d AS (SELECT q.request_id, v.slug, {_dist_sql('q.embedding', 'v.embedding')} AS distance FROM q, v),
r AS (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY distance, slug) AS rank FROM d),
a AS (SELECT request_id, rank, slug, scheme_name, eligibility, benefits FROM r JOIN curated USING (slug) WHERE rank <= 2)
SELECT request_id, rank::BIGINT AS rank, slug, {_prompt_sql()} AS prompt FROM a LEFT JOIN prof USING (request_id)
"""


def assemble_report(spark: SparkSession, base: str, title: str = rp.DEFAULT_TITLE) -> DataFrame:
    """One ranked Markdown report per request with a valid vector, from its retrieved
    neighbours and the latest successful logged answer about each."""
    dim = embedder_spec(read_table(spark, base, "embedders"), DEFAULT_MODEL).dim
    queries = cut_lineage(request_index(spark, base))
    raw_hits = knn.knn_join(queries, scheme_index(spark, base), 2, "request_id", "slug", dim=dim, queries_stored=True)
    hits = raw_hits.join(payload(spark, base), "slug")
    answers = (
        read_table(spark, base, "completions")
        .where(F.col("error").isNull())
        .groupBy("request_id", "slug")
        .agg(F.max(F.struct("created_at", "completion_id", "raw_text")).alias("_latest"))
        .select("request_id", "slug", rp.clean_completion("_latest.raw_text").alias("analysis"))
    )
    sections = hits.join(answers, ["request_id", "slug"], "left").select(
        "request_id",
        F.struct("rank", rp.render_section("scheme_name", F.coalesce("analysis", F.lit(""))).alias("section")).alias("_s"),
    )
    every = queries.select(
        "request_id", F.lit(None).cast(sections.schema["_s"].dataType).alias("_s"))
    grouped = sections.unionByName(every).groupBy("request_id").agg(F.array_sort(F.collect_list("_s")).alias("_ss"))
    return grouped.select(
        "request_id",
        F.concat(rp.report_header(title), rp.join_sections(F.col("_ss"))).alias("report"),
        F.size("_ss").cast("long").alias("n_matches"),
    )


ASSEMBLE_REPORT_SQL = f"""WITH {CURATED_CTE},
q AS {Q_SQL}, v AS {V_SQL},
d AS (SELECT q.request_id, v.slug, {_dist_sql('q.embedding', 'v.embedding')} AS distance FROM q, v),
r AS (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY distance, slug) AS rank FROM d),
a AS (SELECT request_id, rank, slug, scheme_name FROM r JOIN curated USING (slug) WHERE rank <= 2),
l AS (SELECT request_id, slug, arg_max(raw_text, (created_at, completion_id)) AS raw_text
      FROM completions WHERE error IS NULL GROUP BY request_id, slug),
s AS (SELECT a.request_id, a.rank, '### ' || a.scheme_name || '\n**Analysis:** ' ||
             coalesce({strip_ws("split_part(l.raw_text, '<|im_end|>', 1)")}, '') || '\n---\n' AS section
      FROM a LEFT JOIN l USING (request_id, slug))
SELECT q.request_id, '## Matches\n\n' || coalesce(string_agg(section, '' ORDER BY rank), '') AS report,
       count(section)::BIGINT AS n_matches
FROM q LEFT JOIN s USING (request_id) GROUP BY q.request_id
"""

# --- generation ---------------------------------------------------------------------------------

# Rough subword count: each word run and each other non-space symbol counts as one token.
TOKEN_ESTIMATE_PATTERN = r"[\p{L}\p{N}]+|[^\s\p{L}\p{N}]"
CONTEXT_TOKENS = 2048


def estimated_tokens(col: str = "prompt"):
    """Word-and-symbol token count, a tokenizer-free estimate of a prompt's length."""
    return F.size(F.regexp_extract_all(F.col(col), F.lit(TOKEN_ESTIMATE_PATTERN), 0)).cast("long")


def oversize_prompts(spark: SparkSession, base: str, context: int = CONTEXT_TOKENS,
                     max_new_tokens: int = MAX_NEW_TOKENS) -> DataFrame:
    """Rendered prompts that, with the answer budget, would not fit the generator's context."""
    prompts = render_prompt(spark, base)
    return (
        prompts.select("request_id", "rank", "slug", estimated_tokens("prompt").alias("prompt_tokens"))
        .withColumn("needed_tokens", F.col("prompt_tokens") + F.lit(max_new_tokens))
        .where(F.col("needed_tokens") > F.lit(context))
    )


def generate_analysis(spark: SparkSession, base: str, generator=None) -> DataFrame:
    """Run the generator once per rendered prompt (at most 200 new tokens, stop at the
    end-of-turn marker) and clean each answer; failures are recorded per row."""
    gen = generator if generator is not None else SharedTerms()
    prompts = render_prompt(spark, base).repartition(work_partitions(spark), "request_id")
    answered = cut_lineage(generate(prompts, gen))
    return answered.select("request_id", "rank", "slug", "prompt", "completion",
                           rp.clean_completion("completion").alias("analysis"), "error")


def answer_profiles(prof: DataFrame, vectors: DataFrame, catalog: DataFrame, embedder, generator=None, k: int = 2,
                    title: str = rp.DEFAULT_TITLE) -> DataFrame:
    """One report per profile (request_id, profile), from a stored index and its payload.

    Only profiles are embedded.  A profile without matches (blank, or no letter or digit) gets
    the title alone.
    """
    queries = embedder.embed(prof, "profile").where(F.col("embedding").isNotNull())
    items = vectors.where(F.col("embedding").isNotNull()).select("slug", "embedding")
    hits = knn.knn_join(queries.select("request_id", "embedding"), items, k, "request_id", "slug", dim=embedder.dim,
                        items_stored=True)
    pairs = (
        hits.join(catalog.select("slug", "scheme_name", "eligibility", "benefits"), "slug")
        .join(prof, "request_id")
        .select("request_id", "rank", "slug", "scheme_name",
                rp.render_prompt("scheme_name", "eligibility", "benefits", "profile").alias("prompt"))
    )
    gen = generator if generator is not None else SharedTerms()
    answered = cut_lineage(generate(pairs.repartition(work_partitions(prof.sparkSession), "request_id"), gen))
    sections = answered.select(
        "request_id",
        F.struct("rank", rp.render_section("scheme_name", F.coalesce(rp.clean_completion("completion"), F.lit("")))
                 .alias("section")).alias("_s"),
    )
    every = prof.select("request_id", F.lit(None).cast(sections.schema["_s"].dataType).alias("_s"))
    grouped = sections.unionByName(every).groupBy("request_id").agg(F.array_sort(F.collect_list("_s")).alias("_ss"))
    return grouped.select(
        "request_id",
        F.concat(rp.report_header(title), rp.join_sections(F.col("_ss"))).alias("report"),
        F.size("_ss").cast("long").alias("n_matches"),
    )


def index_for_matching(spark: SparkSession, base: str, model: str = DEFAULT_MODEL, embed_factory=None,
                       index_root: str | None = None) -> tuple[DataFrame, DataFrame, object]:
    """(vectors, payload, embedder) of the index under ``index_root``, built first if none is named."""
    emb = embedder_for(embedder_spec(read_table(spark, base, "embedders"), model), embed_factory)
    if index_root is None:
        index_root = scratch_dir(spark, "index")
        build_index_job(spark, base, index_root, model, embed_factory)
    return *open_index(spark, index_root, emb), emb


def match_profiles(spark: SparkSession, base: str, k: int = 2, model: str = DEFAULT_MODEL, generator=None,
                   embed_factory=None, title: str = rp.DEFAULT_TITLE, index_root: str | None = None) -> DataFrame:
    """End to end for every submitted profile: embed, retrieve k schemes, generate and report."""
    index = index_for_matching(spark, base, model, embed_factory, index_root)
    return answer_profiles(profiles(spark, base), *index, generator, k, title)


def match_profile_text(spark: SparkSession, base: str, text: str, k: int = 2, model: str = DEFAULT_MODEL, generator=None,
                       embed_factory=None, title: str = rp.DEFAULT_TITLE, index_root: str | None = None) -> DataFrame:
    """The report for one profile typed by a user, computed by the same distributed matcher."""
    prof = spark.createDataFrame([(0, text)], "request_id long, profile string")
    index = index_for_matching(spark, base, model, embed_factory, index_root)
    return answer_profiles(prof, *index, generator, k, title).select("report")


def retrieval_distance_by_rank(spark: SparkSession, base: str, k: int = 2, model: str = DEFAULT_MODEL) -> DataFrame:
    """Distribution of retrieval distance per rank over all profile vectors, to watch match
    quality drift: requests, mean, and approximate median and 90th percentile per rank."""
    hits = neighbours(spark, base, k, model)
    q = F.percentile_approx("distance", [0.5, 0.9], 10_000)
    return hits.groupBy("rank").agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.avg("distance").alias("mean_distance"),
        q.alias("_q"),
    ).select("rank", "n_requests", "mean_distance", F.col("_q")[0].alias("p50_distance"),
             F.col("_q")[1].alias("p90_distance"))


def _phrase(text) -> F.Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def _word_runs(words: F.Column, n: int) -> F.Column:
    """All runs of ``n`` neighbouring words, each joined by spaces."""
    starts = F.when(F.size(words) >= n, F.sequence(F.lit(1), F.size(words) - (n - 1)))
    runs = F.transform(starts, lambda i: F.array_join(F.slice(words, i, n), " "))
    return F.coalesce(runs, F.array().cast("array<string>"))


def match_quality_by_category(spark: SparkSession, base: str) -> DataFrame:
    """Per category that profiles name: how often the top match has that category, or any named one.

    A profile names a category by the words of one of its terms, next to each other and in order.
    Word sequences as long as some term are looked up, so profiles are never paired with all terms.
    """
    terms = read_table(spark, base, "category_terms").select(
        _phrase(F.col("term")).alias("_w"), tidy_code("category").alias("category"))
    terms = terms.where((F.size("_w") > 0) & (F.col("category") != "")).select(
        F.size("_w").alias("_n"), F.array_join("_w", " ").alias("_phrase"), "category").distinct()
    lengths = [r["_n"] for r in terms.select("_n").distinct().collect()]
    words = profiles(spark, base).select("request_id", _phrase(F.col("profile")).alias("_w"))
    runs = [_word_runs(F.col("_w"), n) for n in lengths]
    phrases = F.array_distinct(F.concat(F.array().cast("array<string>"), *runs))
    named = (
        words.select("request_id", F.explode(phrases).alias("_phrase"))
        .join(terms.select("_phrase", "category"), "_phrase")
        .groupBy("request_id").agg(F.collect_set("category").alias("_named"))
    )
    categories = curated(spark, base).select("slug", split_list("schemecategory", lower=True).alias("_has"))
    top = match_top2(spark, base).where("rank = 1").select("request_id", "slug").join(categories, "slug")
    return (
        named.join(top.drop("slug"), "request_id", "left")
        .select(F.explode("_named").alias("category"), "_has", F.arrays_overlap("_named", "_has").alias("_agree"))
        .groupBy("category")
        .agg(F.count(F.lit(1)).alias("n_requests"), F.count_if(F.array_contains("_has", F.col("category"))).alias("n_same"),
             F.count_if("_agree").alias("n_agree"))
        .withColumn("share", F.col("n_agree").cast("double") / F.col("n_requests"))
    )


def _phrase_sql(x: str) -> str:
    return f"' ' || array_to_string(regexp_extract_all(lower({x}), '[\\p{{L}}\\p{{M}}\\p{{N}}]+'), ' ') || ' '"


MATCH_QUALITY_BY_CATEGORY_SQL = f"""
WITH top AS (SELECT request_id, slug FROM ({MATCH_TOP2_SQL}) WHERE rank = 1),
has AS (WITH {CURATED_CTE}
        SELECT DISTINCT slug, lower({trim_ws('p')}) AS category FROM (SELECT slug, unnest(string_split(schemecategory, ',')) AS p FROM curated)),
t AS (SELECT DISTINCT {_phrase_sql('term')} AS phrase, lower({trim_ws('category')}) AS category FROM category_terms),
p AS (SELECT request_id, {_phrase_sql('profile')} AS words FROM profile_requests
      QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY received_at, profile NULLS FIRST) = 1),
named AS (SELECT DISTINCT request_id, category FROM p JOIN t ON contains(words, phrase) WHERE trim(phrase) <> '' AND category <> ''),
hit AS (SELECT request_id, category FROM top JOIN has USING (slug)),
agree AS (SELECT DISTINCT request_id FROM named JOIN hit USING (request_id, category))
SELECT category, count(*)::BIGINT AS n_requests,
       count(*) FILTER (WHERE (request_id, category) IN (SELECT (request_id, category) FROM hit))::BIGINT AS n_same,
       count(*) FILTER (WHERE request_id IN (FROM agree))::BIGINT AS n_agree,
       count(*) FILTER (WHERE request_id IN (FROM agree)) / count(*)::DOUBLE AS share
FROM named GROUP BY category
"""

import pyarrow as pa
from pyspark.sql import functions as F

from schemefit.llm.batches import map_texts


def _rows_at_once(texts):
    return [pa.array([len(texts)] * len(texts), pa.int64())]


def test_long_texts_are_computed_in_parts(spark):
    """A batch of long texts does not pile up all its results; every row comes back, in its place."""
    docs = spark.range(60, numPartitions=1).select("id", F.repeat(F.lit("word "), 200_000).alias("text"))
    rows = map_texts(docs, "text", ["id"], "n long", lambda: _rows_at_once).collect()
    assert [r.id for r in rows] == list(range(60))
    assert max(r.n for r in rows) <= 10


def test_kept_texts_are_sent_once(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "id long, text string")

    def lengths(texts, ids, upper):
        return [pa.array([f"{t}{i}{u}" for t, i, u in zip(texts, ids, upper)])]

    out = map_texts(docs, ["text", "id", F.upper("text")], ["text", "id"], "all string", lambda: lengths)
    assert [tuple(r) for r in out.select("id", "text", "all").collect()] == [(1, "a b", "a b1A B"), (2, None, "None2None")]
    sent = out._jdf.queryExecution().analyzed().toString()
    assert " AS in0" in sent and " AS in1" not in sent

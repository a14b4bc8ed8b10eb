"""Running Python over texts on the executors, one Arrow batch at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from schemefit.session import ship_package

#: Rows are computed and handed back in parts of about this size, so that results do not pile up for a whole batch.
PART_BYTES = 8 << 20


def parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The rows of ``batch`` in parts of about ``PART_BYTES``, without copying them."""
    rows = max(1, batch.num_rows * PART_BYTES // max(batch.nbytes, PART_BYTES))
    for at in range(0, batch.num_rows, rows):
        yield batch.slice(at, rows)


def map_texts(
    docs: DataFrame, inputs: str | Column | list[str | Column], keep: list[str], add: str, per_batch: Callable[[], Callable[..., list[pa.Array]]]
) -> DataFrame:
    """Add the columns of schema ``add`` to ``docs``, computed from ``inputs`` batch by batch.

    ``per_batch`` is called once per task and returns the function for each batch: it takes one
    array per input column and gives one per added column.  ``keep`` names the columns of ``docs`` to return; added
    columns replace kept ones of the same name.  An input given by the name of a kept column is sent to Python only
    once.  The rows stay where they are: no shuffle.
    """
    ship_package(docs.sparkSession)
    inputs = inputs if isinstance(inputs, list) else [inputs]
    added = docs.sparkSession.createDataFrame([], add).schema
    names = {f.name for f in added}
    kept = [f for f in docs.schema if f.name in keep and f.name not in names]
    renamed = [F.col(f"`{f.name}`").alias(f"c{i}") for i, f in enumerate(kept)]
    schema = docs.select(renamed).schema
    for f in added:
        schema = schema.add(f)

    sent = {f.name: i for i, f in enumerate(kept)}
    extra = [x for x in inputs if not (isinstance(x, str) and x in sent)]
    places = iter(range(len(kept), len(kept) + len(extra)))
    at = [sent[x] if isinstance(x, str) and x in sent else next(places) for x in inputs]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = per_batch()
        for batch in (part for whole in batches for part in parts(whole)):
            columns = batch.columns[: len(kept)] + compute(*map(batch.column, at))
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    given = [(F.col(x) if isinstance(x, str) else x).alias(f"in{i}") for i, x in enumerate(extra)]
    out = docs.select(*renamed, *given).mapInArrow(run, schema)
    return out.toDF(*[f.name for f in kept], *added.names)

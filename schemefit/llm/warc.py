"""Web archives (WARC): writing pages, and reading archives of any size in parallel.

A reader that starts in the middle of an archive cannot tell a record from a payload that contains
one.  So tasks note every place that looks like a record and where its successor would be, first
within their part of a file, then from part to part; pointer jumping from the start of the file
reaches exactly the true records.  Payloads are read in a second pass and stay where they are.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from schemefit.llm.storage import stored
from schemefit.session import ship_package

#: Smaller payloads are always stored whole.
MIN_REVISIT_BYTES = 1000
#: Repeated payloads whose first record may be broadcast (about 60 bytes each); more are joined.
BROADCAST_PAYLOADS = 500_000
#: Parts into which the pages of one payload are dealt in that join, as many pages may share it.
PAYLOAD_PARTS = 64

VERSION = "WARC/1."
RECORD_END = "\r\n\r\n"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_ID = "urn:page:"
#: Bytes between two archive parts as Spark cuts them: the line end before a record and its version.
CUT = len("\n" + VERSION)

RECORD = "type string, record_id string, target_uri string, date string, refers_to string, payload_digest string, payload_bytes long, payload binary"


# --- writing ---------------------------------------------------------------------------------------


def _first_holders(pages: DataFrame, id_col: str, payload: Column) -> DataFrame:
    """(``_size``, ``_digest``, ``_first``): the largest id of each payload that several pages share."""
    large = pages.select(id_col, payload.alias("p")).where(F.octet_length("p") >= MIN_REVISIT_BYTES)
    keyed = large.select(id_col, F.octet_length("p").alias("_size"), F.sha1("p").alias("_digest"))
    shared = keyed.groupBy("_size", "_digest").agg(F.max(id_col).alias("_first"), F.count("*").alias("n")).where("n > 1")
    return stored(shared.drop("n"), "archive-payloads")


def _with_first(pages: DataFrame, shared: DataFrame) -> DataFrame:
    if shared.count() <= BROADCAST_PAYLOADS:
        return pages.join(F.broadcast(shared), ["_size", "_digest"], "left")
    part = F.pmod(F.monotonically_increasing_id(), F.lit(PAYLOAD_PARTS)).cast("int")
    parts = shared.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(PAYLOAD_PARTS - 1))))
    return pages.withColumn("_part", part).join(parts, ["_size", "_digest", "_part"], "left")


def _header(name: str, value: Column | str) -> Column:
    """A header line, or nothing for NULL."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), value if isinstance(value, Column) else F.lit(value), F.lit("\r\n")), F.lit(""))


def write_pages(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> None:
    """Write each page as one record of the WARC files in the new folder ``path``.

    Records hold an HTTP response with the page in UTF-8; a NULL page is empty.  Of pages with equal
    payloads of at least ``MIN_REVISIT_BYTES`` bytes, the one with the largest id is stored and the
    others refer to it (``revisit``).  White space in addresses is escaped, a NULL address left out.
    Pages without an id get a random record id; they may refer to others but are not referred to.
    Files are not compressed, so that many tasks can read one.
    """
    payload = F.coalesce(F.col(html_col), F.lit(""))
    sized = pages.select(
        F.col(id_col).alias("_id"), F.col(url_col).cast("string").alias("_url"), payload.alias("_html"),
        F.octet_length(payload).alias("_size"), F.sha1(payload).alias("_digest"),
    )
    rows = _with_first(sized, _first_holders(pages, id_col, payload))
    revisit = F.coalesce(F.col("_first").isNotNull() & ~F.col("_first").eqNullSafe(F.col("_id")), F.lit(False))
    url = F.col("_url")
    for space in " \t\r\n\v\f":
        url = F.replace(url, F.lit(space), F.lit(f"%{ord(space):02X}"))
    named = lambda i: F.concat(F.lit(f"<{RECORD_ID}"), i.cast("string"), F.lit(">"))
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("_size").cast("string"), F.lit(RECORD_END)
    )
    block = F.concat(http, F.when(revisit, F.lit("")).otherwise(F.col("_html")))
    record = F.concat(
        F.lit(f"{VERSION}1\r\n"),
        _header("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _header("WARC-Record-ID", F.coalesce(named(F.col("_id")), F.concat(F.lit("<urn:uuid:"), F.uuid(), F.lit(">")))),
        _header("WARC-Date", dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")),
        _header("WARC-Target-URI", url),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("_digest"))),
        _header("WARC-Refers-To", F.when(revisit, named(F.col("_first")))),
        _header("WARC-Profile", F.when(revisit, SAME_PAYLOAD)),
        _header("Content-Type", "application/http;msgtype=response"),
        _header("Content-Length", F.octet_length(block).cast("string")),
        F.lit("\r\n"), block,
    )
    rows.select(record.alias("value")).write.option("lineSep", RECORD_END).text(path)


# --- reading ---------------------------------------------------------------------------------------


def _parts(spark: SparkSession, path: str) -> DataFrame:
    """The archives cut at everything that looks like a record: (``file``, ``block``, ``value``).

    ``block`` is the place where the reading task's part of the file begins.  Both passes must see the
    same parts, so a session of its own holds the settings that decide on them.
    """
    reader = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if reader.conf.isModifiable(key):
            reader.conf.set(key, value)
    reader.conf.set("spark.sql.files.minPartitionNum", "1")
    lines = reader.read.option("lineSep", "\n" + VERSION).text(path)
    return lines.select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), "value")


_HEADER_LINE = re.compile(rb"^([!-9;-~]+):[ \t]*(.*?)[ \t]*\r?$", re.M)


def _headers(head: bytes) -> dict[bytes, bytes]:
    return {name.lower(): value for name, value in _HEADER_LINE.findall(head)}


def _record_size(head: bytes | None) -> int:
    """Bytes from behind a record's version to behind the next one's, given its headers; 0 if there
    is no length among them."""
    length = _headers(head).get(b"content-length", b"") if head is not None else b""
    return len(head) + len(RECORD_END) + int(length) + len(RECORD_END + VERSION) if length.isdigit() else 0


def _follow(starts: np.ndarray, after: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """From each place to the last one that its successors reach, and what that one points to."""
    at = np.minimum(np.searchsorted(starts, after), len(starts) - 1)
    at = np.where((starts[at] == after) & (after > starts), at, np.arange(len(starts)))
    while not np.array_equal(further := at[at], at):
        at = further
    return starts[at], after[at]


def _links(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Candidates of each part of a file (``at``), the ``last`` record that follows within the part
    and where the one after that begins (``to``), counted from the part's first row.  A row without
    ``at`` gives the length of the part."""

    def done(key, sizes: list[int], steps: list[int]) -> pa.RecordBatch:
        ends = np.cumsum(np.array(sizes, np.int64))
        starts = ends - sizes
        if key[1] == 0:
            starts[0] = len(VERSION)
        last, to = _follow(starts, starts + np.array(steps, np.int64))
        some = np.array(steps) > 0
        n = int(some.sum()) + 1
        numbers = [pa.array([*c[some].tolist(), end], pa.int64()) for c, end in ((starts, None), (last, None), (to, int(ends[-1])))]
        return pa.RecordBatch.from_arrays([pa.array([key[0]] * n), pa.array([key[1]] * n, pa.int64()), *numbers], names=["file", "block", "at", "last", "to"])

    key, sizes, steps = None, [], []
    for batch in batches:
        for file, block, size, head in zip(*(c.to_pylist() for c in batch.columns)):
            if (file, block) != key:
                if sizes:
                    yield done(key, sizes, steps)
                key, sizes, steps = (file, block), [], []
            if block == 0 and not sizes:  # only here the version is still there
                head = head[len(VERSION) :] if head is not None and head.startswith(VERSION.encode()) else None
            sizes.append(size)
            steps.append(_record_size(head))
    if sizes:
        yield done(key, sizes, steps)


def _entries(links: DataFrame) -> DataFrame:
    """(``file``, ``at``): the first true record of each part of a file, by pointer jumping over the
    parts: in each round, known records point out others and all pointers double their reach."""
    targets = links.select("file", F.col("to").alias("at")).distinct()
    start = F.col("at") == len(VERSION)
    hops = links.join(targets.withColumn("hit", F.lit(True)), ["file", "at"], "left").where(F.col("hit") | start)
    hops = stored(hops.select("file", "at", "to", start.alias("known")), "archive-hops")
    found = 0
    while (now := hops.where("known").count()) > found:
        found = now
        told = hops.where("known").select("file", F.col("to").alias("at"), F.lit(True).alias("told")).distinct()
        onward = hops.select("file", F.col("at").alias("to"), F.col("to").alias("onward"))
        hops = stored(
            hops.join(told, ["file", "at"], "left").join(onward, ["file", "to"], "left")
            .select("file", "at", F.col("onward").alias("to"), (F.col("known") | F.coalesce("told", F.lit(False))).alias("known")),
            "archive-hops",
        )
    return hops.where("known").select("file", "at")


def _chain(parts: DataFrame) -> DataFrame:
    """What a task must know to tell true records in its part of a file, one row for each part:
    where it begins (``base``), its first true record (``entry``), the last one before it (``owner``)
    and where that ends (``until``), and whether some record lies in several parts (``split``)."""
    head = F.when(F.instr("value", RECORD_END) > 0, F.substring_index("value", RECORD_END, 1)).cast("binary")
    size = (F.octet_length("value") + CUT).cast("long")
    links = stored(parts.select("file", "block", size, head).mapInArrow(_links, "file string, block long, at long, last long, to long"), "archive-links")
    in_file = Window.partitionBy("file").orderBy("block")
    before = in_file.rowsBetween(Window.unboundedPreceding, -1)
    bases = links.where("at IS NULL").select("file", "block", F.coalesce(F.sum("to").over(before), F.lit(0)).alias("base"), F.lead("block").over(in_file).isNull().alias("ends"), F.col("to").alias("size"))
    bases = stored(bases, "archive-parts")
    placed = links.where("at IS NOT NULL").join(bases, ["file", "block"]).select("file", "block", *[(F.col(c) + F.col("base")).alias(c) for c in ("at", "last", "to")])
    entries = _entries(placed).join(placed, ["file", "at"]).select("file", "block", F.col("at").alias("entry"), "last", "to")
    known = bases.join(entries, ["file", "block"], "left")
    goes_on = F.coalesce(~F.col("ends") & (F.col("to") > F.col("base") + F.col("size")), F.lit(False))
    carried = F.last(F.when(F.col("last").isNotNull(), F.struct("last", "to")), ignorenulls=True).over(before)
    return stored(
        known.withColumn("carried", carried).select(
            "file", "block", "base", "entry", F.col("carried.last").alias("owner"), F.col("carried.to").alias("until"),
            (goes_on | F.coalesce(F.col("carried.to") > F.col("base"), F.lit(False))).alias("split"),
        ),
        "archive-chain",
    )


def _record(raw: bytes) -> tuple:
    """The columns of ``RECORD`` from a record's bytes behind its version."""
    head, _, rest = raw.partition(RECORD_END.encode())
    headers = _headers(head)
    text = lambda name: headers[name].decode("utf-8", "replace") if name in headers else None
    bare = lambda name: value.strip("<>") if (value := text(name)) is not None else None
    payload, size = rest[: int(headers[b"content-length"])], None
    if headers.get(b"content-type", b"").startswith(b"application/http"):
        http, _, payload = payload.partition(RECORD_END.encode())
        size = _headers(http).get(b"content-length")
    whole = size is None or not size.isdigit() or text(b"warc-type") != "revisit"
    return (
        text(b"warc-type"), bare(b"warc-record-id"), bare(b"warc-target-uri"), text(b"warc-date"), bare(b"warc-refers-to"),
        text(b"warc-payload-digest"), len(payload) if whole else int(size), payload,
    )


def _cut_records(fragments: bool):
    """Rows of :func:`_chain` and the parts' values to records that lie within one part, or to the
    pieces of all others."""
    mark = f"\n{VERSION}".encode()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, out, record = None, [], None

        def close(at_end: bool) -> None:
            """Let go of the open record: a piece of one if it goes on in the next part."""
            nonlocal record
            if record is None:
                return
            file, at, pieces, size = record
            raw = b"".join(pieces)
            partial = at_end and len(raw) < size and split
            if partial == fragments:
                out.append((file, at, at, raw) if fragments else (file, at - len(VERSION), *_record(raw)))
            record = None

        kinds = [pa.string(), pa.int64(), pa.int64(), pa.binary()] if fragments else [pa.string(), pa.int64(), *[pa.string()] * 6, pa.int64(), pa.binary()]
        names = ["file", "owner", "at", "raw"] if fragments else ["file", "position", *[c.split()[0] for c in RECORD.split(", ")]]
        batch_of = lambda rows: pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows) if rows else [[]] * len(kinds), kinds)], names=names)
        at, follows, split = 0, None, False
        for batch in batches:
            for file, block, base, entry, owner, until, some, value in zip(*(c.to_pylist() for c in batch.columns)):
                if (file, block) != key:
                    close(True)
                    key, at, follows, split = (file, block), base, entry, some
                place, size = at, len(value) + CUT
                if base == 0 and at == 0:
                    place, value = len(VERSION), value[len(VERSION) :]
                if place == follows:
                    close(False)
                    step = _record_size(value.partition(RECORD_END.encode())[0])
                    record, follows = (file, place, [value], step - len(RECORD_END + VERSION)), place + step
                elif record is not None and place < follows:
                    record[2].append(mark + value)
                elif fragments and owner is not None and place < until:
                    out.append((file, owner, place, mark + value))
                at += size
            yield batch_of(out)
            out.clear()
        close(True)
        yield batch_of(out)

    return run


def _join_pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted pieces (file, owner, at, raw) to records."""
    names = ["file", "position", *[c.split()[0] for c in RECORD.split(", ")]]
    kinds = [pa.string(), pa.int64(), *[pa.string()] * 6, pa.int64(), pa.binary()]

    def done(key, pieces: list[bytes]) -> pa.RecordBatch:
        row = (key[0], key[1] - len(VERSION), *_record(b"".join(pieces)))
        return pa.RecordBatch.from_arrays([pa.array([x], k) for x, k in zip(row, kinds)], names=names)

    key, pieces = None, []
    for batch in batches:
        for file, owner, raw in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(3).to_pylist()):
            if (file, owner) != key and pieces:
                yield done(key, pieces)
                pieces = []
            key = (file, owner)
            pieces.append(raw)
    if pieces:
        yield done(key, pieces)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of the WARC files under ``path``: ``file``, ``position`` and the columns of ``RECORD``.

    The payload of an HTTP response is what follows its headers.  A ``revisit`` has no payload of its
    own; its ``payload_bytes`` and ``payload_digest`` are those of the record it refers to.  Payloads may
    hold anything, whole archives included.  What follows a damaged record in a file is left out, and
    missing headers are NULL.  Compressed files are read by one task each.
    """
    ship_package(spark)
    parts = _parts(spark, path)
    chain = _chain(parts)
    # One row of about 150 bytes for each part of a file, which by default has 128 MB.
    known = F.broadcast(chain).join(parts.withColumn("value", F.col("value").cast("binary")), ["file", "block"])
    columns = ["file", "block", "base", "entry", "owner", "until", "split", "value"]
    schema = f"file string, position long, {RECORD}"
    records = known.select(columns).mapInArrow(_cut_records(False), schema)
    if chain.where("split").isEmpty():
        return records
    pieces = known.where("split").select(columns).mapInArrow(_cut_records(True), "file string, owner long, at long, raw binary")
    sorted_pieces = pieces.repartition("file", "owner").sortWithinPartitions("file", "owner", "at")
    return records.union(sorted_pieces.mapInArrow(_join_pieces, schema))

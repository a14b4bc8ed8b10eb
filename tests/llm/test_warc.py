"""Archives written and read back, with payloads that look like archives themselves."""

import hashlib

import pytest

from schemefit.llm.warc import read_archives, write_pages

INNER = "WARC/1.1\r\nWARC-Type: response\r\nContent-Length: {}\r\n\r\n{}\r\n\r\n"


def odd_payloads():
    nested = INNER.format(5, "inner") * 3
    return [
        None, "", "x", "é" * 700, "line\r\n\r\n", nested, f"text\r\n\r\n{nested}", f"\n{INNER.format(10**6, 'never ends')}", "\nWARC/1.", "\nWARC/1.1\r\n\r\n",
        "same " * 250, "same " * 250, "same " * 250, "same " * 199, "same " * 199, ("\r\n" + nested) * 40, "\x00 binary \x1f", "a" * 300_000,
    ]


@pytest.mark.parametrize("part_bytes", ["128m", "1000", "77"])
def test_pages_survive_their_archive(spark, tmp_path, part_bytes):
    """Small parts cut most records, so that their pieces lie with several tasks."""
    payloads = odd_payloads() if part_bytes != "77" else odd_payloads()[:-1]
    pages = [(i, f"http://a.example/{i} \n", html, "x") for i, html in enumerate(payloads)] + [(None, None, "same " * 250, "x"), (None, None, None, "x")]
    write_pages(spark.createDataFrame(pages, "page_id long, url string, html string, type string").repartition(2), f"{tmp_path}/archive")
    spark.conf.set("spark.sql.files.maxPartitionBytes", part_bytes)
    spark.conf.set("spark.sql.files.openCostInBytes", "10")
    try:
        rows = read_archives(spark, f"{tmp_path}/archive").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
    assert len(rows) == len(pages)
    by_id = {r.record_id: r for r in rows}
    for i, url, html, _ in pages[: len(payloads)]:
        row, payload = by_id[f"urn:page:{i}"], (html or "").encode()
        assert (row.payload_bytes, row.payload_digest) == (len(payload), f"sha1:{hashlib.sha1(payload).hexdigest()}")
        assert row.target_uri == f"http://a.example/{i}%20%0A"
        if i in (10, 11):
            assert (row.type, row.refers_to, row.payload) == ("revisit", "urn:page:12", b"")
        else:
            assert (row.type, row.refers_to, bytes(row.payload)) == ("response", None, payload)
    unnamed = [r for r in rows if r.record_id.startswith("urn:uuid:")]
    assert {(r.type, r.refers_to, r.target_uri) for r in unnamed} == {("revisit", "urn:page:12", None), ("response", None, None)}


def test_an_empty_and_a_damaged_archive(spark, tmp_path):
    write_pages(spark.createDataFrame([], "page_id long, url string, html string"), f"{tmp_path}/empty")
    assert read_archives(spark, f"{tmp_path}/empty").count() == 0
    (tmp_path / "damaged.warc").write_bytes((INNER.format(3, "one") + INNER.format(4, "three") + INNER.format(3, "two")).encode())
    (tmp_path / "text.warc").write_bytes(b"no archive\nWARC/1.1\r\nContent-Length: 1\r\n\r\nx\r\n\r\n")
    rows = read_archives(spark, f"{tmp_path}/*.warc").collect()
    assert [(r.position, bytes(r.payload), r.record_id) for r in sorted(rows, key=lambda r: r.position)] == [(0, b"one", None), (len(INNER.format(3, "one")), b"thre", None)]

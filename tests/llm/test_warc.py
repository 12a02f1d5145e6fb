"""Web archives: what was written comes back, whole."""

import hashlib
import tempfile

import pytest

from moodtide.llm import warc

PAGES = "page_id long, url string, html string, digest string, payload int"
LONG = "<p>héllo</p>\r\n\r\nWARC/1.1\r\n" * 40


def read(spark, rows, **settings):
    path = tempfile.mkdtemp() + "/archives"
    warc.write_archives(spark.createDataFrame([(*r, "x", 1) for r in rows], PAGES), path, **settings)
    return path, warc.read_pages(spark, path).collect()


@pytest.mark.parametrize("segment_bytes", [64, 1000, 1 << 20])
def test_pages_come_back(spark, segment_bytes):
    rows = [(5, "http://a/5", LONG), (3, "http://a/3", LONG), (9, None, LONG), (1, "http://a/1", "tiny"), (2, "u\r\nX: 1", "tiny"), (4, "u", None),
            (6, "u", ""), (7, "u", "0\r\n\r\n" * 99), (8, "u", "y" * 300_000), (8, "u", "y" * 300_000), (8, "u", "z" * 5000), (None, None, "w" * 200)]
    _, got = read(spark, rows, segment_bytes=segment_bytes, records_per_file=5)
    first = {}
    for i, _, html in rows:
        if i is not None and len((html or "").encode()) >= 100:
            first[html] = min(first.get(html, i), i)
    want = []
    for i, url, html in rows:
        data = (html or "").encode()
        refers = first.get(html) if first.get(html, i) != i else None
        kind = "response" if refers is None else "revisit"
        want.append((i, (url or "").replace("\r", " ").replace("\n", " ") or None, kind, refers, hashlib.sha256(data).hexdigest(), len(data), b"" if refers else data))
    assert sorted(map(repr, want)) == sorted(repr((*r[:6], bytes(r[6]))) for r in got)


def test_damage_is_an_error(spark):
    path, _ = read(spark, [(1, "u", "x" * 500)], segment_bytes=100)
    records = "".join(r.value for r in spark.read.text(path, wholetext=True).collect())
    for bad in (records[:-300], records.replace("WARC-Segment-Number: 3", "WARC-Segment-Number: 9"), records.replace("Total-Length: ", "Total-Length: 1")):
        other = tempfile.mkdtemp() + "/archives"
        spark.createDataFrame([(bad,)], "value string").write.option("lineSep", "\r\n").text(other)
        with pytest.raises(Exception, match="segment|length|ends inside|no WARC record"):
            warc.read_pages(spark, other).collect()


def test_no_pages(spark):
    assert read(spark, [])[1] == []

import gzip
import hashlib
import os

from songlake.llm import warc

PAGES = "page_id long, url string, html string"


def test_round_trip_with_revisits(spark, workdir):
    long, wide = "<p>" + "é" * 200, "x" * 99
    rows = [(i, f"http://a.example/{i}", f"<html>{i} " + "text " * (i * 7)) for i in range(60)]
    rows += [(100, "u", long), (90, "u v\n", long), (95, None, long), (101, "u", wide), (102, "u", wide), (103, "u", None), (104, "u", "")]
    rows += [(200, "u", "y" * 3_000_000), (None, "u", long), (95, None, long)]
    pages = spark.createDataFrame(rows, PAGES).withColumn("digest", warc.F.lit(1)).withColumn("shard", warc.F.lit("own"))
    root = workdir + "/a"
    manifest = warc.write_archives(pages.repartition(5), root, shard_bytes=20_000, file_bytes=3_000).orderBy("file").collect()
    assert len(manifest) > 4 and sum(m.records for m in manifest) == len(rows)
    got = sorted(((r.page_id or -1, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in warc.read_archives(spark, root).collect()), key=str)
    firsts = {}
    for i, _, html in rows:
        if html and len(html.encode()) >= 100 and i is not None:
            firsts[html] = min(i, firsts.get(html, i))
    want = []
    for i, _, html in rows:
        data, first = (html or "").encode(), firsts.get(html, i)
        revisit = i is not None and first != i
        want.append((i or -1, len(data), hashlib.sha256(data).hexdigest(), "revisit" if revisit else "response", first if revisit else None))
    assert got == sorted(want, key=str)
    again = warc.write_archives(pages.repartition(2), workdir + "/b", shard_bytes=20_000, file_bytes=3_000).orderBy("file").collect()
    assert again == manifest
    for m in manifest:
        with open(os.path.join(root, m.file), "rb") as f:
            data = f.read()
        assert hashlib.sha256(data).hexdigest() == m.sha256 and gzip.decompress(data).startswith(b"WARC/1.1\r\n")


def test_no_pages(spark, workdir):
    assert warc.write_archives(spark.createDataFrame([], PAGES), workdir + "/a").count() == 0
    assert warc.read_archives(spark, workdir + "/a").count() == 0

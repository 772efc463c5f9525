import base64
import gzip
import hashlib
from collections import Counter
from pathlib import Path

from tunedeck.llm.stores import arrow_uri
from tunedeck.llm.warc import register_warc, warc_round_trip, archive_pages

# Made-up pages, one of which holds text that looks like an archive record.
HTML = [None, "", "<p>é</p>", "<p>same</p>", "<p>same</p>", "x\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n", "long " * 100_000, "<p>same</p>", "\n\n"]


def _pages(spark):
    rows = [(i + 1, f"http://a.example/{i}\r\nX: y" if i else None, h, "clash", 1) for i, h in enumerate(HTML)]
    return spark.createDataFrame(rows, "page_id long, url string, html string, payload string, refers_to int").repartition(3)


def test_every_page_comes_back(spark, tmp_path):
    _pages(spark).write.parquet(f"{tmp_path}/pages.parquet")
    got = {r.page_id: r for r in warc_round_trip(spark, str(tmp_path)).collect()}
    first = {}
    for i, html in enumerate(HTML, 1):
        data = (html or "").encode()
        origin = first.setdefault(data, i)
        assert got[i].payload_bytes == len(data)
        assert got[i].payload_digest == base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert (got[i].record_type, got[i].refers_to) == (("response", None) if origin == i else ("revisit", origin))
    assert len(got) == len(HTML)


def test_filters_reach_the_reader(spark, tmp_path):
    archive_pages(_pages(spark), f"{tmp_path}/archive")
    register_warc(spark)
    records = spark.read.format("warc").load(f"{tmp_path}/archive")
    revisits = records.where("record_type = 'revisit'")
    assert revisits.count() == 3 and {r.http_length for r in revisits.collect()} == {0, 11}
    assert "= revisit" not in revisits._jdf.queryExecution().executedPlan().toString()
    assert records.where("record_id in ('<urn:page:3>', '<urn:page:9>') and http_length > 5").count() == 1
    light = spark.read.format("warc").option("payload", "false").load(f"{tmp_path}/archive")
    assert light.where("payload is not null").count() == 0 and light.count() == len(HTML)


def test_no_pages(spark, tmp_path):
    _pages(spark).limit(0).write.parquet(f"{tmp_path}/pages.parquet")
    assert warc_round_trip(spark, str(tmp_path)).count() == 0


def test_repeated_and_missing_page_ids(spark, tmp_path):
    rows = [(1, "a"), (2, "a"), (2, "a"), (2, "b"), (1, "a"), (3, "b"), (None, "a"), (None, "c")]
    spark.createDataFrame([(i, "u", h) for i, h in rows], "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    got = warc_round_trip(spark, str(tmp_path)).collect()
    sha = lambda h: base64.b32encode(hashlib.sha1(h.encode()).digest()).decode()
    revisits = {(2, "a"): 1, (3, "b"): 2}
    want = Counter((i, sha(h), "revisit" if (i, h) in revisits else "response", revisits.get((i, h))) for i, h in rows)
    assert Counter((r.page_id, r.payload_digest, r.record_type, r.refers_to) for r in got) == want


def test_compressed_archives(spark, tmp_path):
    archive_pages(_pages(spark), f"{tmp_path}/plain")
    (tmp_path / "packed").mkdir()
    for part in Path(f"{tmp_path}/plain").glob("part-*"):
        data = part.read_bytes()  # cut in two, since archives hold many gzip members
        half = len(data) // 2
        (tmp_path / "packed" / f"{part.name}.warc.gz").write_bytes(gzip.compress(data[:half]) + gzip.compress(data[half:]))
    register_warc(spark)
    plain, packed = (spark.read.format("warc").load(f"{tmp_path}/{d}") for d in ("plain", "packed"))
    key = lambda r: r.record_id
    assert sorted(packed.collect(), key=key) == sorted(plain.collect(), key=key)
    assert packed.where("record_type = 'revisit'").count() == 3


def test_addresses_of_object_stores():
    assert arrow_uri("s3a://bucket/a/s3a://b") == "s3://bucket/a/s3a://b"
    assert [arrow_uri(u) for u in ("s3n://b/x", "file:///x", "/x", "hdfs://h/x")] == ["s3://b/x", "file:///x", "/x", "hdfs://h/x"]

"""WARC archives: written by Spark's text writer, read by a Python data source.

    register_warc(spark)
    spark.read.format("warc").load(folder).where("record_type = 'response'")

One archive file, plain or ``.gz``, is one read partition. Comparisons of ``record_type`` and the
other header columns with constants are pushed into the reader. It parses a
record's headers first and steps over the body of a record that is not wanted,
or of every record when the option ``payload`` is ``false``.
"""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, EqualNullSafe, EqualTo, Filter, In, InputPartition

from tunedeck.llm.stores import open_store
from tunedeck.session import new_run_dir, ship_package, stored
from tunedeck.sources.inputs import read_input

SCHEMA = (
    "record_id string, record_type string, target_uri string, date string, payload_digest string, "
    "refers_to string, http_length long, payload binary"
)
# Columns that repeat a WARC header, and the header in lower case.
HEADERS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "target_uri": "warc-target-uri",
    "date": "warc-date",
    "payload_digest": "warc-payload-digest",
    "refers_to": "warc-refers-to",
}
BATCH_BYTES = 16 << 20
_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def base32_sha1(data: Column) -> Column:
    """The SHA-1 of a binary column as 32 upper-case base-32 characters."""
    digits, letters = F.sha1(data), F.lit(_BASE32)
    out = []
    for i in range(8):  # five hex digits make four letters
        bits = F.conv(F.substring(digits, 5 * i + 1, 5), 16, 10).cast("int")
        for shift in (15, 10, 5, 0):
            out.append(F.substring(letters, F.shiftright(bits, shift).bitwiseAND(31) + 1, F.lit(1)))
    return F.concat(*out)


def _header(name: str, value: Column) -> Column:
    """A header line; nothing for a null value. Line ends in a value become spaces."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), F.regexp_replace(value, "[\\r\\n]+", " "), F.lit("\r\n")), F.lit(""))


def write_warc(captures: DataFrame, folder: str) -> None:
    """Writes one WARC/1.1 record per row of (record_id, target_uri, payload, refers_to).

    A null payload counts as empty. A row with ``refers_to``, the id of a record
    with the same payload, becomes a revisit record: its HTTP headers keep the
    payload's length, the payload itself is left out. All others are responses.
    """
    body = F.coalesce(F.col("payload").cast("binary"), F.lit(b""))
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
        F.octet_length(body).cast("string"),
        F.lit("\r\n\r\n"),
    )
    revisit = F.col("refers_to").isNotNull()
    kept = F.when(revisit, F.lit(b"")).otherwise(body)
    head = F.concat(
        F.lit("WARC/1.1\r\n"),
        _header("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _header("WARC-Record-ID", F.col("record_id")),
        _header("WARC-Date", F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        _header("WARC-Target-URI", F.col("target_uri")),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), base32_sha1(body))),
        _header("WARC-Refers-To", F.col("refers_to")),
        _header("WARC-Profile", F.when(revisit, _REVISIT)),
        F.lit("Content-Type: application/http;msgtype=response\r\n"),
        _header("Content-Length", (F.octet_length(http) + F.octet_length(kept)).cast("string")),
        F.lit("\r\n"),
        http,
    )
    # The text writer puts out a string's bytes as they are, and ends each record.
    record = F.concat(head.cast("binary"), kept).cast("string").alias("value")
    captures.select(record).write.option("lineSep", "\r\n\r\n").text(folder)


class _File(InputPartition):
    def __init__(self, path: str):
        self.path = path


class WarcReader(DataSourceReader):
    def __init__(self, folder: str, payload: bool):
        self._folder, self._payload = folder, payload
        self._wanted: list[tuple[str, frozenset]] = []

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for f in filters:
            values = f.value if isinstance(f, In) else (f.value,) if isinstance(f, (EqualTo, EqualNullSafe)) else None
            if values is not None and len(f.attribute) == 1 and f.attribute[0] in HEADERS:
                self._wanted.append((HEADERS[f.attribute[0]], frozenset(values)))
            else:
                yield f

    def partitions(self) -> list[InputPartition]:
        from pyarrow import fs

        store, path = open_store(self._folder)
        files = store.get_file_info(fs.FileSelector(path, recursive=True))
        return [_File(f.path) for f in files if f.is_file and f.size and not f.base_name.startswith(("_", "."))]

    def read(self, partition: _File | None) -> Iterator[pa.RecordBatch]:
        if partition is None:  # an archive without records has no partitions
            return
        store, _ = open_store(self._folder)
        rows, held = [], 0
        with self._open(store, partition.path) as data:
            while headers := self._headers(data, b"WARC/"):
                length = int(headers["content-length"])
                if any(headers.get(name) not in values for name, values in self._wanted):
                    data.seek(length, io.SEEK_CUR)
                    continue
                end = data.tell() + length
                http = self._headers(data, b"HTTP/") if headers.get("content-type", "").startswith("application/http") else {}
                size, payload = end - data.tell(), None
                if self._payload and headers["warc-type"] != "revisit":
                    payload = data.read(size)
                else:
                    data.seek(size, io.SEEK_CUR)
                rows.append((*map(headers.get, HEADERS.values()), int(http.get("content-length", size)), payload))
                held += len(payload or b"")
                if held > BATCH_BYTES or len(rows) == 10_000:
                    yield self._batch(rows)
                    rows, held = [], 0
        if rows:
            yield self._batch(rows)

    @staticmethod
    def _open(store, path: str) -> io.BufferedReader:
        """The archive's bytes; a compressed one may hold one gzip member per record."""
        data = store.open_input_file(path)
        return io.BufferedReader(gzip.GzipFile(fileobj=data) if path.endswith(".gz") else data, 1 << 20)

    @staticmethod
    def _headers(data: io.BufferedReader, first: bytes) -> dict[str, str]:
        """The header block at the read position, names in lower case; empty at the file's end."""
        line = data.readline()
        while line == b"\r\n":
            line = data.readline()
        if not line:
            return {}
        if not line.startswith(first):
            raise ValueError(f"expected {first!r}, found {line[:80]!r}")
        found = {"": line.decode("utf-8", "replace").strip()}
        while (line := data.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            found[name.strip().lower()] = value.strip()
        return found

    @staticmethod
    def _batch(rows: list[tuple]) -> pa.RecordBatch:
        types = [pa.string()] * len(HEADERS) + [pa.int64(), pa.binary()]
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*rows), types)], names=[*HEADERS, "http_length", "payload"]
        )


class WarcSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options["path"], self.options.get("payload", "true").lower() != "false")


def register_warc(spark: SparkSession) -> None:
    ship_package(spark)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


def archive_pages(pages: DataFrame, folder: str) -> None:
    """Writes (page_id, url, html) rows as an archive in which every payload is stored once.

    Of pages with the same bytes, the one with the least id is a response and
    the others are revisits of it. Rows that repeat that page's id and bytes are
    responses too, as are pages without an id; pages that share an id but not
    their bytes are told apart. A null html counts as empty, and other columns
    are left out. Only page ids and digests are compared; the list of revisits is
    stored first, so that Spark knows its size when it plans the join with the pages.
    """
    digest = F.sha1(F.coalesce("html", F.lit("")).cast("binary")).alias("digest")
    digests = pages.select("page_id", digest)
    first = digests.groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("copies"))
    repeated = digests.join(first.where("copies > 1"), "digest").where("page_id > first")
    listed = stored(repeated.select("page_id", "digest", "first").distinct(), "revisits")
    captures = pages.select("page_id", "url", "html", digest).join(listed, ["page_id", "digest"], "left")
    name = lambda c: F.concat(F.lit("<urn:page:"), F.col(c).cast("string"), F.lit(">"))
    write_warc(
        captures.select(
            name("page_id").alias("record_id"), F.col("url").alias("target_uri"), F.col("html").alias("payload"), name("first").alias("refers_to")
        ),
        folder,
    )


def warc_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Archives every page and reads the archive back: payload sizes, digests and record types."""
    archive = new_run_dir(spark, "warc")
    archive_pages(read_input(spark, folder, "pages"), archive)
    register_warc(spark)
    records = spark.read.format("warc").load(archive)
    page = lambda c: F.regexp_extract(c, "page:(-?\\d+)", 1).cast("long")
    stored = F.col("payload").isNotNull()
    return records.select(
        page("record_id").alias("page_id"),
        F.when(stored, F.octet_length("payload").cast("long")).otherwise(F.col("http_length")).alias("payload_bytes"),
        F.when(stored, base32_sha1(F.col("payload"))).otherwise(F.substring_index("payload_digest", ":", -1)).alias("payload_digest"),
        "record_type",
        F.when(F.col("refers_to").isNotNull(), page("refers_to")).alias("refers_to"),
    )

"""Web archives in which repeated payloads are stored once.

Only headers are shuffled to find repeats: page id, payload digest and size. Of equal payloads of
at least ``LEAST_REPEAT_BYTES``, the page with the largest id keeps its response; the others
become revisit records that refer to it. The list of repeats is written first, so that Spark knows
its size: payloads stay where they are unless the list is too large to send to every executor.

Archives are WARC 1.1 files in which each record is a gzip member of its own, so that readers can
start at any record. Spark's text writer commits them, under its own file names.
"""

from __future__ import annotations

import gzip
import hashlib
import io
from collections.abc import Iterator
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phreatic.llm.rows import small_batches
from phreatic.llm.storage import written
from phreatic.session import shared_path
from phreatic.sources.tables import table_path

LEAST_REPEAT_BYTES = 1000
RECORDS = (
    "page_id long, url string, record_type string, refers_to long, "
    "payload_bytes long, payload_digest string, payload binary"
)
HTTP_HEADER = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

#: Records in one file at most; a file is read as a whole.
FILE_RECORDS = 20_000

_RECORD = "urn:x-page:"
_ROWS = 200


def resolve_revisits(pages: DataFrame) -> DataFrame:
    """Add payload_bytes, payload_digest (SHA-1) and refers_to to pages.

    ``refers_to`` is NULL for responses. Repeated rows of the responding page are responses
    too. A NULL ``html`` is an empty payload; a page without an id never takes a revisit.
    """
    digested = pages.withColumns(
        {
            "payload_bytes": F.octet_length(F.coalesce("html", F.lit(""))).cast("long"),
            "payload_digest": F.sha1(F.encode(F.coalesce("html", F.lit("")), "UTF-8")),
        }
    )
    repeats = (
        digested.where(F.col("payload_bytes") >= LEAST_REPEAT_BYTES)
        .groupBy(F.col("payload_digest").alias("digest"))
        .agg(F.max("page_id").alias("response"), F.count("*").alias("copies"))
        .where("copies > 1 AND response IS NOT NULL")
    )
    repeats = written(repeats, "repeated-payloads")
    joined = digested.join(
        repeats,
        (F.col("payload_digest") == F.col("digest")) & (F.col("payload_bytes") >= LEAST_REPEAT_BYTES),
        "left",
    )
    refers = F.when(~F.col("page_id").eqNullSafe(F.col("response")), F.col("response"))
    return joined.withColumn("refers_to", refers).drop("digest", "response", "copies")


def warc_record(resolved: DataFrame) -> DataFrame:
    """One WARC record per row."""
    name = F.concat(F.lit(_RECORD), F.coalesce(F.col("page_id").cast("string"), F.lit("none")))
    revisit = F.col("refers_to").isNotNull()
    target = F.regexp_replace(F.coalesce("url", F.lit("")), r"\s", "%20")
    block = F.when(revisit, HTTP_HEADER).otherwise(F.concat(F.lit(HTTP_HEADER), F.coalesce("html", F.lit(""))))
    lines = [
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: <"), name, F.lit(">")),
        F.concat(F.lit("WARC-Date: "), F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        F.concat(F.lit("WARC-Target-URI: "), target),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("payload_digest")),
        F.concat(F.lit("WARC-Payload-Length: "), F.col("payload_bytes").cast("string")),
        F.when(revisit, F.concat(F.lit(f"WARC-Refers-To: <{_RECORD}"), F.col("refers_to").cast("string"), F.lit(">"))),
        F.when(revisit, F.lit(f"WARC-Profile: {REVISIT_PROFILE}")),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string")),
    ]
    return resolved.select(F.concat(F.concat_ws("\r\n", *lines), F.lit("\r\n\r\n"), block, F.lit("\r\n\r\n")).alias("record"))


def compressed_members(records: DataFrame) -> DataFrame:
    """Each record as a gzip member, ready for a writer that ends every row with a zero byte.

    A member ends with the record's length, lowest byte first, so below 16 MB its last byte is zero
    and left to the writer. After longer records the zero is padding, which gzip readers skip.
    """

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "record"):
            members = [gzip.compress(record.as_py().encode(), 6, mtime=0) for record in batch.column("record")]
            yield pa.record_batch([pa.array([m.removesuffix(b"\0") for m in members], pa.binary())], names=["value"])

    return records.mapInArrow(compress, "value binary")


def write_archives(pages: DataFrame, path: str) -> None:
    """Write pages (page_id, url, html) as deduplicated archives into a new folder."""
    records = warc_record(resolve_revisits(pages.select("page_id", "url", "html")))
    members = compressed_members(records).select(F.col("value").cast("string"))
    members.write.option("lineSep", "\0").option("maxRecordsPerFile", FILE_RECORDS).text(path)


def read_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and payload of each record of one archive, in order."""
    with gzip.open(io.BytesIO(content)) as archive:
        while archive.readline():
            headers = {}
            while (line := archive.readline()) != b"\r\n":
                key, _, value = line.decode().rstrip("\r\n").partition(": ")
                headers[key] = value
            block = archive.read(int(headers["Content-Length"]))
            archive.read(4)
            yield headers, block.partition(b"\r\n\r\n")[2]


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every record below ``path``, payload included; a revisit has an empty payload.

    A response whose payload does not match its digest stops the job.
    """

    def page(name: str | None) -> int | None:
        digits = name and name.strip("<>").removeprefix(_RECORD)
        return int(digits) if digits and digits != "none" else None

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["page_id", "url", "record_type", "refers_to", "payload_bytes", "payload_digest", "payload"]
        kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
        rows: list[tuple] = []

        def flush() -> pa.RecordBatch:
            columns = [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)]
            rows.clear()
            return pa.record_batch(columns, names=names)

        for batch in batches:
            for content in batch.column("content"):
                for headers, payload in read_records(content.as_py()):
                    digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
                    if headers["WARC-Type"] == "response" and hashlib.sha1(payload).hexdigest() != digest:
                        raise ValueError(f"damaged payload in {headers['WARC-Record-ID']}")
                    rows.append(
                        (
                            page(headers["WARC-Record-ID"]),
                            headers["WARC-Target-URI"],
                            headers["WARC-Type"],
                            page(headers.get("WARC-Refers-To")),
                            int(headers["WARC-Payload-Length"]),
                            digest,
                            payload,
                        )
                    )
                    if len(rows) == _ROWS:
                        yield flush()
        if rows:
            yield flush()

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    return files.select("content").mapInArrow(parse, RECORDS)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, then list what the archives hold for each page."""
    path = shared_path(spark, "archives", uuid4().hex)
    write_archives(spark.read.parquet(table_path(folder, "pages")), path)
    records = read_archives(spark, path)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")

"""Web archives without repeated payloads.

Pages are written as WARC records.  The first page with a payload keeps it in a response
record; pages with the same payload become revisit records that refer to it.  To find
them only headers are shuffled: the payload digest, its size and the page id.
"""

from __future__ import annotations

import gzip
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.storage import read_table, stored
from strata.plans.workspace import fresh_folder

#: Two line ends close every record, which makes them the separator of the files written.
RECORD_END = "\r\n\r\n"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def resolve_revisits(headers: DataFrame, min_bytes: int = 100) -> DataFrame:
    """``headers`` plus ``refers_to``, the page that holds the payload, and its ``refers_to_url``.

    ``headers`` needs ``page_id``, ``url``, ``payload_digest`` and ``payload_bytes``.  Of pages
    with equal payloads of at least ``min_bytes``, the smallest id holds the payload and has
    NULLs here, as have pages with smaller payloads.
    """
    originals = (
        headers.where(F.col("payload_bytes") >= min_bytes)
        .groupBy("payload_digest")
        .agg(F.min(F.struct("page_id", "url")).alias("original"), F.count(F.lit(1)).alias("copies"))
        .where("copies > 1")
        .drop("copies")
    )
    other = (F.col("payload_bytes") >= min_bytes) & (F.col("original.page_id") != F.col("page_id"))
    return headers.join(originals, "payload_digest", "left").select(
        *headers.columns,
        F.when(other, F.col("original.page_id")).alias("refers_to"),
        F.when(other, F.col("original.url")).alias("refers_to_url"),
    )


def _record() -> Column:
    """The text of one record, without its end: WARC header, HTTP header, payload."""
    revisit = F.col("refers_to").isNotNull()

    def line(name: str, value: Column) -> Column:
        return F.concat(F.lit(f"{name}: "), value)

    def address(url: str) -> Column:
        return F.regexp_replace(url, r"[\x00-\x20\x7F]+", "")

    def record_id(page: str) -> Column:
        return F.format_string("<urn:x-page:%d>", page)

    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
        F.col("payload_bytes").cast("string"),
        F.lit("\r\n\r\n"),
    )
    block = F.concat(http, F.when(revisit, F.lit("")).otherwise(F.coalesce("html", F.lit(""))))
    now = F.to_utc_timestamp(F.current_timestamp(), F.current_timezone())
    header = F.concat_ws(
        "\r\n",
        F.lit("WARC/1.1"),
        line("WARC-Type", F.when(revisit, F.lit("revisit")).otherwise(F.lit("response"))),
        line("WARC-Record-ID", record_id("page_id")),
        line("WARC-Date", F.date_format(now, "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        line("WARC-Target-URI", address("url")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "payload_digest")),
        F.when(revisit, line("WARC-Profile", F.lit(SAME_PAYLOAD))),
        F.when(revisit, line("WARC-Refers-To", record_id("refers_to"))),
        line("WARC-Refers-To-Target-URI", address("refers_to_url")),
        F.lit("Content-Type: application/http; msgtype=response"),
        line("Content-Length", F.octet_length(block).cast("string")),
    )
    return F.concat(header, F.lit("\r\n\r\n"), block)


def write_archives(
    pages: DataFrame, path: str, min_bytes: int = 100, archive_bytes: int = 32_000_000
) -> None:
    """Write ``pages`` to gzipped WARC files of about ``archive_bytes`` in the new folder ``path``.

    ``pages`` needs ``page_id``, ``url`` and ``html``; other columns are ignored.  Every row
    gives one record with a header made afresh.  A NULL html is an empty payload, and a NULL
    url leaves out the address.  Rows without an id are left out, since no record could be
    told from another; rows that share an id each get a record.  Spark commits the files,
    so tasks that run again leave no second copy.
    """
    pages = pages.where("page_id is not null").select("page_id", "url", "html")
    payload = F.coalesce("html", F.lit(""))
    headers = stored(
        pages.select(
            "page_id",
            "url",
            F.sha2(payload, 256).alias("payload_digest"),
            F.octet_length(payload).cast("long").alias("payload_bytes"),
        ),
        "page-headers",
    )
    files = int(-(-(headers.agg(F.sum("payload_bytes")).first()[0] or 1) // archive_bytes)) or 1
    revisits = (
        resolve_revisits(headers, min_bytes)
        .where("refers_to is not null")
        .select("page_id", "payload_digest", "refers_to", "refers_to_url")
        .distinct()
    )
    described = pages.withColumns(
        {"payload_digest": F.sha2(payload, 256), "payload_bytes": F.octet_length(payload).cast("long")}
    )
    records = (
        described.repartition(files, "page_id")
        .join(revisits, ["page_id", "payload_digest"], "left")
        .select(_record().alias("value"))
    )
    records.write.option("lineSep", RECORD_END).option("compression", "gzip").text(path)


def parse_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (lower-case names) and block of every record of an unpacked archive."""
    at = 0
    while at < len(archive):
        end = archive.index(b"\r\n\r\n", at)
        lines = archive[at:end].decode().split("\r\n")
        fields = {k.lower(): v for k, v in (x.split(": ", 1) for x in lines[1:])}
        start = end + 4
        at = start + int(fields["content-length"])
        yield fields, archive[start:at]
        at += 4


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of the archives in ``path``, one row each.

    ``page_id``, ``url``, ``record_type``, ``refers_to``, ``payload_digest``, ``payload_bytes``
    and ``payload``.  The digest of a response is taken from its payload as read; a revisit
    has none, and states the digest and size of the payload that it refers to.
    """
    schema = (
        "page_id long, url string, record_type string, refers_to long, "
        "payload_digest string, payload_bytes long, payload binary"
    )
    names = [x.split()[0] for x in schema.split(", ")]
    types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary()]

    def page(record_id: str | None) -> int | None:
        return int(record_id.strip("<>").rpartition(":")[2]) if record_id else None

    def row(fields: dict[str, str], block: bytes) -> tuple:
        http, _, payload = block.partition(b"\r\n\r\n")
        kind, target = fields["warc-type"], page(fields.get("warc-refers-to"))
        if kind == "response":
            digest, size = hashlib.sha256(payload).hexdigest(), len(payload)
        else:
            digest = fields["warc-payload-digest"].removeprefix("sha256:")
            size, payload = int(http.rpartition(b": ")[2]), None
        uri = fields.get("warc-target-uri")
        return page(fields["warc-record-id"]), uri, kind, target, digest, size, payload

    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                rows = []
                for record in parse_records(gzip.decompress(content.as_py())):
                    rows.append(row(*record))
                    if len(rows) == 1000:
                        yield _batch(rows, names, types)
                        rows = []
                yield _batch(rows, names, types)

    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.gz")
        .load(path)
        .select("content")
        .mapInArrow(parsed, schema)
    )


def _batch(rows: list[tuple], names: list[str], types: list[pa.DataType]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages of a folder and list the records read back from the archives."""
    path = fresh_folder(spark, "archives")
    write_archives(read_table(spark, folder, "pages"), path)
    return read_archives(spark, path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )

"""WARC archives in which a payload is stored once and later captures refer to it.

Archives are written by Spark's text writer and read by its binary file reader,
so they can lie in any file system that Spark reaches, and a lost executor's
part is written again.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpace.session import run_folder

BREAK = "\r\n"
#: Compressed records are handed to the writer about so many bytes at a time, and a file takes so many of these pieces.
PIECE_BYTES, FILE_PIECES = 4 << 20, 8
#: An archive is unpacked so many bytes at a time.
READ_BYTES = 16 << 10
RECORD = "page_id long, uri string, date string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"


def base32_sha1(payload: Column) -> Column:
    """SHA-1 in the base32 alphabet that WARC digests use: four letters for every five hexadecimal digits."""
    sha1 = F.sha1(payload)
    groups = [F.lpad(F.conv(F.substring(sha1, 1 + 5 * i, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def resolve_revisits(captures: DataFrame, smallest_payload: int = 0) -> DataFrame:
    """``captures`` (``page_id``, ``payload``) with ``payload_bytes``, ``payload_digest``, ``record_type`` and ``refers_to``.

    Only headers are shuffled by digest: of captures with equal payloads of at
    least ``smallest_payload`` bytes, the one with the smallest ``page_id`` is the
    response and the others become revisits that refer to it.  Payloads move once,
    by ``page_id``.  A null payload counts as empty.  Rows that repeat the
    response's ``page_id`` and payload are responses too; a null ``page_id`` is
    always a response.  Columns that have the names of the new ones are replaced.
    """
    payload = F.coalesce(F.col("payload").cast("binary"), F.lit(b""))
    captures = captures.drop("record_type", "refers_to").withColumns({"payload": payload, "payload_bytes": F.octet_length(payload).cast("long"), "payload_digest": base32_sha1(payload)})
    headers = captures.filter(F.col("payload_bytes") >= smallest_payload).filter("page_id is not null").select("page_id", "payload_digest")
    first = headers.groupBy("payload_digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).filter("n > 1").drop("n")
    revisits = headers.join(first, "payload_digest").filter("page_id > refers_to").distinct()
    return captures.join(revisits, ["page_id", "payload_digest"], "left").withColumn(
        "record_type", F.when(F.col("refers_to").isNull(), "response").otherwise("revisit"))


def compressed(record: bytes) -> bytes:
    """A gzip member that ends with a zero byte.

    Its last four bytes say how long the record is, so only one of 16 MB or more can end otherwise; an empty member follows that one.
    """
    def member(data: bytes) -> bytes:
        packer = zlib.compressobj(wbits=31)
        return packer.compress(data) + packer.flush()

    packed = member(record)
    return packed if packed.endswith(b"\0") else packed + member(b"")


def unpacked(archive: bytes) -> Iterator[bytes]:
    """What each gzip member of an archive holds."""
    archive, at = memoryview(archive), 0
    while at < len(archive):
        unpacker, parts = zlib.decompressobj(wbits=31), []
        while not unpacker.eof:
            given = archive[at : at + READ_BYTES]
            if not given:
                raise EOFError("the archive ends within a record")
            parts.append(unpacker.decompress(given))
            at += len(given) - len(unpacker.unused_data)
        yield b"".join(parts)


def pack_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compresses each record by itself and joins them to pieces, leaving out each piece's last byte, a zero."""
    held, size = [], 0
    piece = lambda: pa.RecordBatch.from_pydict({"piece": pa.array([b"".join(held)[:-1]], pa.binary())})
    for batch in batches:
        for record in batch.column(0):
            held.append(compressed(record.as_py()))
            size += len(held[-1])
            if size >= PIECE_BYTES:
                yield piece()
                held, size = [], 0
    if held:
        yield piece()


def write_archives(records: DataFrame, path: str, date: Column | None = None) -> None:
    """Writes resolved captures as WARC 1.1 files into the new folder ``path``.

    Each record is a gzip member of its own, so readers can start at any of them.  A file
    ends at about 32 MB, or later if its records are larger than a piece.

    ``uri`` is the captured address; white space and control characters in it are
    dropped, as they would end the header, and a null address leaves the header
    out.  A revisit holds the HTTP header alone, with the length of the payload
    it leaves out.
    """
    date = date if date is not None else F.current_timestamp()
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{BREAK}Content-Type: text/html; charset=utf-8{BREAK}Content-Length: "), F.col("payload_bytes"), F.lit(BREAK * 2))
    revisit = F.col("record_type") == "revisit"
    uri = F.regexp_replace("uri", r"[\x00-\x20\x7f]", "")
    header = F.concat_ws(
        BREAK,
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.col("record_type")),
        F.concat(F.lit("WARC-Record-ID: <urn:page:"), F.col("page_id"), F.lit(">")),
        F.concat(F.lit("WARC-Date: "), F.date_format(date, "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        F.concat(F.lit("WARC-Target-URI: "), uri),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("payload_digest")),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: <urn:page:"), F.col("refers_to"), F.lit(">"))),
        F.when(revisit, F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), (F.octet_length(http) + F.when(revisit, 0).otherwise(F.col("payload_bytes"))).cast("string")),
    )
    body = F.when(revisit, F.lit("")).otherwise(F.col("payload").cast("string"))
    packed = records.select(F.concat(header, F.lit(BREAK * 2), http, body, F.lit(BREAK * 2)).cast("binary").alias("record")).mapInArrow(pack_records, "piece binary")
    # The writer puts back the zero byte that each piece ends with.
    packed.select(F.col("piece").cast("string")).write.option("lineSep", "\0").option("maxRecordsPerFile", FILE_PIECES).text(path)


def parse_record(record: bytes) -> dict:
    """The header fields and the payload of one record."""
    end = record.index(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in record[:end].decode().split(BREAK)[1:])
    http, _, payload = record[end + 4 : end + 4 + int(fields["Content-Length"])].partition(b"\r\n\r\n")
    page = lambda name: int(m[1]) if (m := re.fullmatch(r"<urn:page:(-?\d+)>", fields.get(name, ""))) else None
    return {
        "page_id": page("WARC-Record-ID"), "uri": fields.get("WARC-Target-URI"), "date": fields["WARC-Date"],
        "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]),
        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"), "record_type": fields["WARC-Type"],
        "refers_to": page("WARC-Refers-To"), "payload": payload if fields["WARC-Type"] == "response" else None,
    }


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """One row per record of the archives in ``path``; ``payload`` is null for revisits, and for all if not wanted."""
    names = [f.split()[0] for f in RECORD.split(", ")]
    schema = pa.schema([(n, {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}[f.split()[1]]) for n, f in zip(names, RECORD.split(", "))])

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch.column(0):
                rows, held = [], 0
                for record in map(parse_record, filter(None, unpacked(archive.as_py()))):
                    held += len(record["payload"] or b"")
                    rows.append(record if payloads else record | {"payload": None})
                    if len(rows) == 5000 or held > 16 << 20:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    return files.select("content").mapInArrow(parse, RECORD)


def page_archive_records(spark: SparkSession, base: str) -> DataFrame:
    """Archives every crawled page with repeated payloads as revisits, and lists the records read back from the archives."""
    pages = spark.read.parquet(f"{base}/pages.parquet")
    path = run_folder(spark, "archives") + "/warc"
    write_archives(resolve_revisits(pages.select("page_id", F.col("url").alias("uri"), F.col("html").alias("payload"))), path)
    return read_archives(spark, path, payloads=False).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")

"""Web archives (WARC): writing pages, normalising monolithic gzip files, reading records back.

Many archives are one gzip stream for the whole file, so that reading one record means inflating
everything before it. `normalise` inflates each such stream once, writes every record as a gzip
member of its own and keeps an index of their offsets beside the archive. After that any record
can be read alone, and a file is still readable from start to end by ordinary tools.

Files are opened through the file system that their address names (local, HDFS, S3, ...), in
pieces, so a task holds one record at a time, not a file.
"""

from __future__ import annotations

import json
import re
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pandas as pd
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestone.llm.tables import read_table, stored
from lodestone.session import fresh_output_dir

MIN_SHARED_BYTES = 1000  # smaller payloads are stored every time
CHUNK = 1 << 20
GZIP = 31  # zlib's number for the gzip format with the largest window
LEVEL = 4
RECORD_END = "\r\n\r\n"
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
ID_PREFIX = "urn:page:"
ARCHIVED_AT = "2025-01-01T00:00:00Z"
FIELDS = "page_id bigint, record_type string, refers_to bigint, payload_bytes bigint, payload_digest string"


def _page_records(pages: DataFrame) -> DataFrame:
    """`pages` with payload (null as the empty text), payload_bytes, payload_digest (SHA-1) and
    keeper: the largest page_id with the same payload, for repeated payloads of enough bytes."""
    payload = F.coalesce("html", F.lit(""))
    read = pages.select(
        "page_id", F.coalesce("url", F.lit("")).alias("url"), payload.alias("payload"),
        F.octet_length(payload).cast("long").alias("payload_bytes"), F.sha1(payload).alias("payload_digest"),
    )
    repeated = (
        read.where(F.col("payload_bytes") >= MIN_SHARED_BYTES).groupBy("payload_digest")
        .agg(F.max("page_id").alias("keeper"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    )
    return read.join(stored(repeated, "repeated-payloads"), "payload_digest", "left")


def write_archives(pages: DataFrame, path: str, archived_at: str = ARCHIVED_AT) -> None:
    """Writes a record for every row of `pages` (page_id, url, html) to gzip files under `path`,
    each file one stream. Of equal payloads one response is stored; others are revisits of it."""
    revisit = F.coalesce(F.col("page_id") != F.col("keeper"), F.lit(False))
    block = F.concat(F.lit(HTTP_HEAD), F.when(revisit, "").otherwise(F.col("payload")))
    text = lambda value: F.coalesce(value.cast("string"), F.lit(""))
    head = F.concat_ws(
        "\r\n", F.lit("WARC/1.1"), F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit(f"WARC-Record-ID: <{ID_PREFIX}"), text(F.col("page_id")), F.lit(">")),
        F.lit(f"WARC-Date: {archived_at}"),
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace("url", r"[\r\n]", " ")),
        F.when(revisit, F.concat(F.lit(f"WARC-Refers-To: <{ID_PREFIX}"), text(F.col("keeper")), F.lit(">"))),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("payload_digest")),
        F.concat(F.lit("WARC-Payload-Length: "), text(F.col("payload_bytes"))),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), text(F.octet_length(block))),
    )
    records = _page_records(pages).select(F.concat(head, F.lit(RECORD_END), block).alias("value"))
    records.write.option("compression", "gzip").option("lineSep", RECORD_END).text(path)


class _Stream:
    """Reads an inflated gzip file of any number of members in order."""

    def __init__(self, source: BinaryIO) -> None:
        self.source, self.gzip, self.held = source, zlib.decompressobj(GZIP), bytearray()

    def _more(self) -> bool:
        data = self.gzip.unused_data or self.gzip.unconsumed_tail or self.source.read(CHUNK)
        if self.gzip.eof:
            self.gzip = zlib.decompressobj(GZIP)
        if data:
            self.held += self.gzip.decompress(data, 4 * CHUNK)
        return bool(data)

    def head(self) -> bytes:
        """The next record's header with the empty line that ends it; empty at the end."""
        seen = 0
        while (end := self.held.find(b"\r\n\r\n", seen)) < 0:
            seen = max(0, len(self.held) - 3)
            if not self._more():
                if self.held.strip():
                    raise ValueError("an archive ends within a record's header")
                return b""
        return self.take(end + 4)

    def take(self, size: int) -> bytes:
        while len(self.held) < size:
            if not self._more():
                raise ValueError("an archive ends within a record")
        out = bytes(self.held[:size])
        del self.held[:size]
        return out


def header_fields(head: bytes) -> dict[str, str]:
    """A record header's fields by lower-case name."""
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines if line)}


def records(source: BinaryIO) -> Iterator[tuple[bytes, dict[str, str], bytes]]:
    """(header, its fields, block) of every record in a gzip archive."""
    stream = _Stream(source)
    while head := stream.head():
        fields = header_fields(head)
        block = stream.take(int(fields["content-length"]))
        stream.take(len(RECORD_END))
        yield head, fields, block


def _normalise_file(path: str, target: str) -> tuple[int, int]:
    """Rewrites one archive as `target` with a member for each record, and `target`.idx with a
    JSON line for each: record id, type, offset and length. A file gets its name only once it is
    whole, so a lost or repeated task leaves no broken archive."""
    source_fs, source = FileSystem.from_uri(path)
    target_fs, final = FileSystem.from_uri(target)
    partial, offset, count = f"{final}.{uuid.uuid4().hex}", 0, 0
    with (
        source_fs.open_input_stream(source, compression=None) as data,
        target_fs.open_output_stream(partial, compression=None) as archive,
        target_fs.open_output_stream(f"{partial}.idx", compression=None) as index,
    ):
        for head, fields, block in records(data):
            member = zlib.compressobj(LEVEL, zlib.DEFLATED, GZIP)
            packed = member.compress(head) + member.compress(block) + member.compress(RECORD_END.encode()) + member.flush()
            archive.write(packed)
            entry = {"id": fields.get("warc-record-id"), "type": fields.get("warc-type"), "offset": offset, "length": len(packed)}
            index.write(json.dumps(entry).encode() + b"\n")
            offset, count = offset + len(packed), count + 1
    target_fs.move(f"{partial}.idx", f"{final}.idx")
    target_fs.move(partial, final)
    return offset, count


def _uri(path: str) -> str:
    """Spark writes local addresses as file:/x; the usual form is file:///x."""
    return re.sub(r"^file:/+", "file:///", path) if ":" in path.split("/")[0] else f"file://{path}"


def normalise(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Normalises all gzip archives under `source` into `target`, one task for each file.
    Returns (path, bytes, records) for each archive written."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(source).select("path")
    folder = _uri(target)
    fs, at = FileSystem.from_uri(folder)
    fs.create_dir(at)

    def rewrite(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path in batch["path"]:
                name = re.sub(r"(\.txt)?\.gz$", "", path.rsplit("/", 1)[1]) + ".warc.gz"
                size, count = _normalise_file(_uri(path), f"{folder}/{name}")
                yield pd.DataFrame({"path": [f"{folder}/{name}"], "bytes": [size], "records": [count]})

    many = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return stored(files.repartition(many, "path").mapInPandas(rewrite, "path string, bytes bigint, records bigint"), "archives")


def read_record(path: str, offset: int, length: int) -> tuple[dict[str, str], bytes]:
    """One record of a normalised archive, found by its index entry: header fields and block."""
    fs, at = FileSystem.from_uri(_uri(path))
    with fs.open_input_file(at) as archive:
        archive.seek(offset)
        whole = zlib.decompress(archive.read(length), GZIP)
    head, _, rest = whole.partition(b"\r\n\r\n")
    return header_fields(head), rest[: -len(RECORD_END)]


def _page(text: str | None) -> int | None:
    found = re.fullmatch(rf"<{ID_PREFIX}(-?\d+)>", text or "")
    return int(found[1]) if found else None


def read_archives(archives: DataFrame) -> DataFrame:
    """(page_id, record_type, refers_to, payload_bytes, payload_digest) of every record in
    `archives` (path). A response's size and digest are taken from its payload as read; a
    revisit has no payload and states those of the response."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import hashlib

        for batch in batches:
            for path in batch["path"]:
                fs, at = FileSystem.from_uri(path)
                rows = []
                with fs.open_input_stream(at, compression=None) as archive:
                    for _, fields, block in records(archive):
                        size, digest = int(fields["warc-payload-length"]), fields["warc-payload-digest"].removeprefix("sha1:")
                        if fields["warc-type"] == "response":
                            payload = block.partition(b"\r\n\r\n")[2]
                            size, digest = len(payload), hashlib.sha1(payload).hexdigest()
                        rows.append((_page(fields["warc-record-id"]), fields["warc-type"], _page(fields.get("warc-refers-to")), size, digest))
                frame = pd.DataFrame(rows, columns=["page_id", "record_type", "refers_to", "payload_bytes", "payload_digest"])
                yield frame.astype({"page_id": "Int64", "refers_to": "Int64"})

    many = int(archives.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return archives.select("path").repartition(many, "path").mapInPandas(read, FIELDS)


def archive_pages(pages: DataFrame) -> DataFrame:
    """Archives every row of `pages` (page_id, url, html; other columns are ignored), normalises
    the archives and reads them back.

    One row per row of `pages`: page_id, payload_bytes, payload_digest (SHA-1), record_type and
    refers_to. Of pages with equal payloads of at least 1000 bytes the one with the largest
    page_id is the response and the others revisit it; smaller payloads are responses all. Rows
    that repeat that page_id are responses too. A null html is an empty payload; a null page_id
    stays null. An empty table gives no rows."""
    spark = pages.sparkSession
    raw = fresh_output_dir(spark, "archives-as-written")
    write_archives(pages, raw)
    archives = normalise(spark, raw, fresh_output_dir(spark, "archives"))
    return read_archives(archives).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def archive_pages_job(spark: SparkSession, root: str) -> DataFrame:
    """`archive_pages` over the whole `pages` table."""
    return archive_pages(read_table(spark, root, "pages"))

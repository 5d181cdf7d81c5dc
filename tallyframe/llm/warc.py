"""Writes web pages as WARC archives and reads archives back record by record.

An archive is a sequence of gzip members, one per record. The reader decompresses each member
step by step, takes as many bytes as the record announces, and checks the payload against its
digest. It holds one record at a time, however large the archive.

Pages with equal payloads are stored once: the page with the largest key is the response, the
others are ``revisit`` records that name it and keep only the HTTP header.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm.storage import new_folder, open_store

RECORD_COLUMNS = (
    "record_id string, record_type string, target_uri string, refers_to string, payload_bytes long, "
    "payload_digest string, problem string, payload binary"
)
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
UNSAFE = re.compile(r"[\x00-\x20\x7f]")
CHUNK = 1 << 20


def _header(lines: dict[str, str | None]) -> bytes:
    return "".join(f"{name}: {value}\r\n" for name, value in lines.items() if value is not None).encode()


def record_bytes(
    record_id: str, url: str | None, payload: bytes, digest: str, refers_to: str | None, date: str
) -> bytes:
    """One WARC record as a gzip member: a response, or a revisit of ``refers_to`` without the payload."""
    block = b"HTTP/1.1 200 OK\r\n" + _header({"Content-Type": "text/html; charset=utf-8", "Content-Length": str(len(payload))}) + b"\r\n"
    if refers_to is None:
        block += payload
    uri = UNSAFE.sub(lambda found: f"%{ord(found[0]):02X}", url) if url else record_id
    header = b"WARC/1.1\r\n" + _header({
        "WARC-Type": "revisit" if refers_to else "response", "WARC-Record-ID": f"<{record_id}>", "WARC-Date": date,
        "WARC-Target-URI": uri, "WARC-Payload-Digest": f"sha1:{digest}", "WARC-Refers-To": refers_to and f"<{refers_to}>",
        "WARC-Profile": refers_to and REVISIT_PROFILE, "Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block)),
    })
    gzip = zlib.compressobj(6, zlib.DEFLATED, 31)
    return gzip.compress(header + b"\r\n" + block + b"\r\n\r\n") + gzip.flush()


def gzip_members(stream) -> Iterator[bytes]:
    """The decompressed content of each gzip member of ``stream``, read ``CHUNK`` bytes at a time."""
    data = stream.read(CHUNK)
    while data:
        member, parts = zlib.decompressobj(31), []
        while not member.eof:
            if not data:
                raise ValueError("the archive ends within a record")
            parts.append(member.decompress(data))
            data = member.unused_data or (b"" if member.eof else stream.read(CHUNK))
        yield b"".join(parts)
        data = data or stream.read(CHUNK)


def _fields(block: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in block.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def parse_record(content: bytes) -> tuple:
    """The values of ``RECORD_COLUMNS`` for one record; ``problem`` is null for a sound one."""
    head, _, rest = content.partition(b"\r\n\r\n")
    if not head.startswith(b"WARC/"):
        raise ValueError("not a WARC record")
    fields = _fields(head)
    length = int(fields["content-length"])
    block, kind = rest[:length], fields["warc-type"]
    http, _, payload = block.partition(b"\r\n\r\n")
    digest = fields.get("warc-payload-digest", "").removeprefix("sha1:")
    problem = None if len(block) == length and rest[length:] == b"\r\n\r\n" else "length"
    if kind == "response" and not problem and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
        problem = "digest"
    size = len(payload) if kind == "response" else int(_fields(http).get("content-length", 0))
    refers_to = fields.get("warc-refers-to")
    return (fields["warc-record-id"].strip("<>"), kind, fields.get("warc-target-uri"), refers_to and refers_to.strip("<>"), size, digest, problem, payload)


def write_archives(pages: DataFrame, folder: str, date: str, least_shared: int = 0, most_bytes: int = 1 << 30) -> DataFrame:
    """Write one record per row and return the manifest: ``file`` and ``n_records``.

    ``pages`` has ``page_id``, ``url``, ``html`` and ``row_id``, a text that differs in every
    row. A null ``html`` is an empty payload. Payloads of at least ``least_shared`` bytes are
    shared; among rows with the same largest ``page_id`` the largest ``row_id`` is the response.
    Archives are closed once they exceed ``most_bytes``. ``folder`` must be new and within reach
    of every worker. The manifest names only files of tasks that succeeded.
    """
    def write(batches):
        task = TaskContext.get()
        store, path = open_store(folder)
        sink, files, counts = None, [], []
        for batch in batches:
            for row in batch.to_pylist():
                if sink is None:
                    name = f"{task.partitionId():06d}-{task.taskAttemptId()}-{len(files):04d}.warc.gz"
                    sink = store.open_output_stream(f"{path}/{name}", compression=None)
                    files.append(f"{folder}/{name}")
                    counts.append(0)
                digest = base64.b32encode(bytes.fromhex(row["sha1"])).decode()
                sink.write(record_bytes(row["record_id"], row["url"], row["html"].encode(), digest, row["refers_to"], date))
                counts[-1] += 1
                if sink.tell() > most_bytes:
                    sink.close()
                    sink = None
        if sink is not None:
            sink.close()
        yield pa.RecordBatch.from_arrays([pa.array(files, pa.string()), pa.array(counts, pa.int64())], names=["file", "n_records"])

    store, path = open_store(folder)
    store.create_dir(path)
    html = F.coalesce("html", F.lit(""))
    rows = pages.select("url", html.alias("html"), F.sha1(html.cast("binary")).alias("sha1"), F.struct("page_id", "row_id").alias("record"))
    # Only payloads seen more than once need a common response, so this side holds no other.
    shared = rows.where(F.octet_length("html") >= least_shared).groupBy("sha1").agg(F.max("record").alias("response"), F.count("*").alias("n"))
    rows = rows.join(shared.where("n > 1").drop("n"), "sha1", "left")
    uri = lambda record: F.concat(F.lit("urn:page:"), F.coalesce(record["page_id"].cast("string"), F.lit("")), F.lit(":"), record["row_id"])
    revisit = F.when(F.col("record") != F.col("response"), uri(F.col("response")))
    rows = rows.select("url", "html", "sha1", uri(F.col("record")).alias("record_id"), revisit.alias("refers_to"))
    rows.mapInArrow(write, "file string, n_records long").write.parquet(f"{folder}/manifest")
    return pages.sparkSession.read.parquet(f"{folder}/manifest")


def read_archives(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """Every record of the files in column ``file``, with ``RECORD_COLUMNS``; an archive is read by one task.

    A record whose payload or length differs from what it announces has a ``problem``. A file
    that ends within a record, or holds something else, fails the job. Without ``payloads`` the
    payload is checked but not returned.
    """
    names = [column.split()[0] for column in RECORD_COLUMNS.split(", ")]
    types = [pa.int64() if name == "payload_bytes" else pa.binary() if name == "payload" else pa.string() for name in names]

    def batch_of(records: list[tuple]) -> pa.RecordBatch:
        columns = zip(*records, strict=True) if records else [()] * len(names)
        return pa.RecordBatch.from_arrays([pa.array(values, kind) for values, kind in zip(columns, types, strict=True)], names=names)

    def read(batches):
        for batch in batches:
            for file in batch["file"].to_pylist():
                store, path = open_store(file)
                records, size = [], 0
                with store.open_input_stream(path, compression=None) as stream:
                    for content in gzip_members(stream):
                        record = parse_record(content)
                        records.append(record if payloads else (*record[:-1], None))
                        size += len(content)
                        if size > 8 * CHUNK:
                            yield batch_of(records)
                            records, size = [], 0
                yield batch_of(records)

    files = archives.select("file")
    return files.repartition(max(1, files.count())).mapInArrow(read, RECORD_COLUMNS)


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read these back and report each page's record, to check an export."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet").select(
        "page_id", "url", "html", F.concat_ws("-", F.hex(F.xxhash64("_metadata.file_path")), "_metadata.row_index").alias("row_id")
    )
    archives = write_archives(pages, new_folder(spark, "warc"), date="2024-01-01T00:00:00Z")
    key = lambda uri: F.nullif(F.split_part(uri, F.lit(":"), F.lit(3)), F.lit("")).cast("long")
    return read_archives(archives, payloads=False).select(
        key(F.col("record_id")).alias("page_id"), "payload_bytes", "payload_digest", "record_type", key(F.col("refers_to")).alias("refers_to"), "problem"
    )

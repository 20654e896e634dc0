"""Web archives compressed record by record with a Zstandard dictionary.

Every archive trains a dictionary on its own first records and carries it in a leading skippable frame, so a
reader needs nothing else, and each record can be read by itself.  Archives are written through Arrow's file
systems under names of their own; only the table of contents, which Spark commits, says which of them count, so
repeated and lost tasks leave no records behind.
"""

from __future__ import annotations

import base64
import hashlib
import io
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DICTIONARY_FRAME = 0x184D2A5D  # a skippable frame that holds the dictionary
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
ID = "urn:page:"


def with_revisits(pages: DataFrame, key: str, payload: str, least_bytes: int = 0) -> DataFrame:
    """Add `digest` (SHA-1 of the payload) and `refers_to`: the smallest key with an equal payload, null for itself.

    Payloads under `least_bytes` refer to nothing.  Rows with the smallest key all keep their payload, and so do rows
    with a null key if no equal payload has another key.
    """
    hashed = pages.withColumn("digest", F.sha1(payload))
    firsts = hashed.where(F.octet_length(payload) >= least_bytes).groupBy("digest").agg(F.min(key).alias("__first"), F.count(F.lit(1)).alias("__n"))
    repeated = firsts.where("__n > 1").drop("__n")
    return hashed.join(repeated, "digest", "left").withColumn("refers_to", F.when(~F.col(key).eqNullSafe(F.col("__first")), F.col("__first"))).drop("__first")


def _record(page: dict, date: str) -> bytes:
    """One record: a response with its payload, or a revisit with the response's headers only."""
    payload, refers_to = page["payload"], page["refers_to"]
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{ID}{'' if page['key'] is None else page['key']}>",
        "WARC-Date": date,
        "WARC-Target-URI": " ".join((page["url"] or "").split()),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(page["digest"])).decode(),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if refers_to is not None:
        headers |= {"WARC-Refers-To": f"<{ID}{refers_to}>", "WARC-Profile": REVISIT_PROFILE}
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items()).encode() + b"\r\n" + block + b"\r\n\r\n"


def _dictionary(records: list[bytes], size: int) -> zstandard.ZstdCompressionDict:
    """Trained on the records; if they are too few or too alike for training, their first bytes serve as they are."""
    try:
        return zstandard.train_dictionary(size, records, k=1024, d=8)
    except zstandard.ZstdError:
        return zstandard.ZstdCompressionDict(b"".join(records)[:size].ljust(8, b" "), dict_type=zstandard.DICT_TYPE_RAWCONTENT)


def write_archives(
    pages: DataFrame, path: str, date: str, key: str = "page_id", url: str = "url", html: str = "html",
    least_bytes: int = 0, archive_bytes: int = 256 << 20, dictionary_bytes: int = 64 << 10, training_bytes: int = 4 << 20,
) -> None:
    """Write a record for each page into archives in the new folder `path`, with a table of contents in `path/contents`.

    The payload is the html in UTF-8; null counts as empty.  Pages with equal payloads refer to the one with the
    smallest key, see `with_revisits`.  `date` is the capture time for all records.  An archive is closed after
    `archive_bytes`; its dictionary is trained on its first `training_bytes`.  Other columns aren't stored.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = fs.FileSystem.from_uri(path)
        waiting: list[bytes] = []
        size = 0

        def records() -> Iterator[bytes]:
            for batch in batches:
                for k in range(batch.num_rows):
                    yield _record({name: batch.column(name)[k].as_py() for name in batch.schema.names}, date)

        source = records()
        more = True
        while more:
            waiting, size = [], 0
            for record in source:
                waiting.append(record)
                size += len(record)
                if size >= training_bytes:
                    break
            if not waiting:
                return
            dictionary = _dictionary(waiting, dictionary_bytes)
            compress = zstandard.ZstdCompressor(level=3, dict_data=dictionary).compress
            store.create_dir(folder, recursive=True)
            name, count, more = f"{uuid.uuid4().hex}.warc.zst", 0, False
            with store.open_output_stream(f"{folder}/{name}") as out:
                data = dictionary.as_bytes()
                out.write(struct.pack("<II", DICTIONARY_FRAME, len(data)) + data)
                for record in waiting:
                    out.write(compress(record))
                count = len(waiting)
                waiting = []
                for record in source:
                    out.write(compress(record))
                    count += 1
                    if out.tell() >= archive_bytes:
                        more = True
                        break
                total = out.tell()
            yield pa.RecordBatch.from_pydict({"archive": [name], "records": [count], "bytes": [total]})

    rows = pages.select(F.col(key).alias("key"), F.col(url).alias("url"), F.encode(F.coalesce(html, F.lit("")), "utf-8").alias("payload"))
    with_revisits(rows, "key", "payload", least_bytes).mapInArrow(write, "archive string, records bigint, bytes bigint").write.parquet(f"{path}/contents")


def _records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record."""
    while line := stream.readline():
        if line != b"WARC/1.1\r\n":
            raise ValueError(f"not a record: {line[:40]!r}")
        headers = {}
        while (line := stream.readline()) != b"\r\n":
            name, _, value = line.decode().partition(":")
            headers[name] = value.strip()
        block = stream.read(int(headers["Content-Length"]))
        stream.read(4)
        yield headers, block


def read_archives(spark: SparkSession, path: str, key_type: str = "bigint") -> DataFrame:
    """All records of a folder of archives, an archive for each task at a time.

    Columns: `page_id`, `url`, `record_type`, `payload_digest` (base32 SHA-1), `payload_bytes` (of the full payload),
    `refers_to`, and `payload` (null for revisits).  A response whose payload doesn't match its digest raises an error.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = fs.FileSystem.from_uri(path)
        for name in (n for batch in batches for n in batch.column(0).to_pylist()):
            with store.open_input_stream(f"{folder}/{name}") as source:
                _, size = struct.unpack("<II", source.read(8))
                dictionary = zstandard.ZstdCompressionDict(source.read(size))
                plain = io.BufferedReader(zstandard.ZstdDecompressor(dict_data=dictionary).stream_reader(source, read_across_frames=True), 1 << 20)
                rows, held = [], 0
                for headers, block in _records(plain):
                    http, _, payload = block.partition(b"\r\n\r\n")
                    digest, response = headers["WARC-Payload-Digest"].removeprefix("sha1:"), headers["WARC-Type"] == "response"
                    if response and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
                        raise ValueError(f"{name}: {headers['WARC-Record-ID']} doesn't match its digest")
                    rows.append({
                        "page_id": headers["WARC-Record-ID"].strip("<>").removeprefix(ID) or None,
                        "url": headers["WARC-Target-URI"],
                        "record_type": headers["WARC-Type"],
                        "payload_digest": digest,
                        "payload_bytes": int(http.rpartition(b"Content-Length: ")[2]),
                        "refers_to": headers["WARC-Refers-To"].strip("<>").removeprefix(ID) if "WARC-Refers-To" in headers else None,
                        "payload": payload if response else None,
                    })
                    held += len(block)
                    if held > 16 << 20:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema)

    text = pa.string()
    schema = pa.schema({"page_id": text, "url": text, "record_type": text, "payload_digest": text, "payload_bytes": pa.int64(), "refers_to": text, "payload": pa.binary()})
    archives = spark.read.parquet(f"{path}/contents").select("archive")
    archives = archives.repartition(max(1, archives.count()), "archive")
    found = archives.mapInArrow(read, "page_id string, url string, record_type string, payload_digest string, payload_bytes bigint, refers_to string, payload binary")
    return found.withColumns({c: F.col(c).cast(key_type) for c in ("page_id", "refers_to")})

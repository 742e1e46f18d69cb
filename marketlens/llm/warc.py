"""Web archives of Zstandard-compressed WARC records, written and read back by Spark tasks.

An archive starts with a skippable frame that holds the dictionary its records were compressed with;
then each record has a frame of its own, so that any record can be read by itself. Records whose payload
an earlier page already holds are written as revisits: headers only, naming the page they refer to.

Spark's text writer stores the archives, one per file, in whatever file system the folder is on. It ends
each file with a separator, so the archive's last byte, the end of an empty skippable frame, is left to it.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DICTIONARY_FRAME, EMPTY_FRAME = 0x184D2A5D, struct.pack("<II", 0x184D2A50, 0)
SHORTEST_REVISITED = 100
ARCHIVE_BYTES = 48_000_000
DICTIONARY_BYTES, DICTIONARY_SAMPLES = 32_768, 400
RECORD = "page_id long, url string, record_type string, refers_to long, payload binary, payload_bytes long, payload_digest string"


def with_revisits(pages: DataFrame) -> DataFrame:
    """Pages with their payload digest and, if a smaller page_id has the same payload, that page.

    Payloads under 100 bytes are never revisits. Rows that repeat the smallest page_id are all responses.
    """
    html = F.coalesce("html", F.lit(""))
    known = pages.select("page_id", "url", html.alias("html"), F.sha2(html, 256).alias("digest"))
    first = known.where(F.octet_length("html") >= SHORTEST_REVISITED).groupBy("digest").agg(F.min("page_id").alias("first_id"))
    repeats = F.col("first_id").isNotNull() & ~F.col("first_id").eqNullSafe(F.col("page_id"))
    return known.join(first, "digest", "left").select(
        "page_id", "url", "html", "digest", F.when(repeats, F.col("first_id")).alias("refers_to"))


def record_bytes(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One WARC record; a revisit keeps the HTTP headers, with the full payload's length, and no payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    headers = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": f"<urn:page:{page_id}>",
               "WARC-Target-URI": None if url is None else quote(url, safe="!#$%&'()*+,/:;=?@[]~"), "WARC-Date": "1970-01-01T00:00:00Z",
               "WARC-Payload-Digest": f"sha256:{digest}", "Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    if refers_to is not None:
        headers |= {"WARC-Refers-To": f"<urn:page:{refers_to}>",
                    "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    head = "".join(f"{name}: {value}\r\n" for name, value in headers.items() if value is not None)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def archive(records: list[bytes]) -> bytes:
    """Records as one archive; without enough of them to train a dictionary, the archive has none."""
    out, dictionary = [], None
    try:
        dictionary = zstandard.train_dictionary(DICTIONARY_BYTES, records[:: max(1, len(records) // DICTIONARY_SAMPLES)])
        content = dictionary.as_bytes()
        out.append(struct.pack("<II", DICTIONARY_FRAME, len(content)) + content)
    except zstandard.ZstdError:
        pass
    tool = zstandard.ZstdCompressor(level=3, dict_data=dictionary, write_checksum=True)
    return b"".join([*out, *map(tool.compress, records), EMPTY_FRAME])


def frames(data: bytes) -> Iterator[bytes]:
    """The content of each record's frame, decoded one at a time."""
    view, at, tool = memoryview(data), 0, zstandard.ZstdDecompressor()
    if int.from_bytes(view[:4], "little") == DICTIONARY_FRAME:
        size = int.from_bytes(view[4:8], "little")
        tool = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(view[8:8 + size]))
        at = 8 + size
    while at < len(view):
        magic = int.from_bytes(view[at:at + 4], "little")
        if magic & 0xFFFFFFF0 == 0x184D2A50:
            at += 8 + int.from_bytes(view[at + 4:at + 8], "little")
            continue
        frame, parts = tool.decompressobj(), []
        while not frame.eof:
            if at >= len(view):
                raise ValueError("the archive ends within a record")
            parts.append(frame.decompress(view[at:at + 16_384]))
            at += min(16_384, len(view) - at)
        at -= len(frame.unused_data)
        yield b"".join(parts)


def _headers(text: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in text.decode().split("\r\n")[1:] if line)


def parse(record: bytes) -> dict:
    """A record's fields; raises ValueError if a header is missing or a length or digest is wrong."""
    head, found, rest = record.partition(b"\r\n\r\n")
    headers = _headers(head)
    missing = {"WARC-Type", "WARC-Record-ID", "WARC-Date", "Content-Length", "WARC-Payload-Digest"} - headers.keys()
    if not found or not head.startswith(b"WARC/1.") or missing:
        raise ValueError(f"not a whole WARC record; missing: {sorted(missing)}")
    if len(rest) != int(headers["Content-Length"]) + 4 or not rest.endswith(b"\r\n\r\n"):
        raise ValueError("the record's length is not the one it states")
    http, _, payload = rest[:-4].partition(b"\r\n\r\n")
    length, digest = int(_headers(http)["Content-Length"]), headers["WARC-Payload-Digest"].removeprefix("sha256:")
    revisit = headers["WARC-Type"] == "revisit"
    if not revisit and (len(payload) != length or hashlib.sha256(payload).hexdigest() != digest):
        raise ValueError("the payload does not match its stated length and digest")

    def page(name: str) -> int | None:
        number = headers.get(name, "None").removeprefix("<urn:page:").removesuffix(">")
        return None if number == "None" else int(number)

    return {"page_id": page("WARC-Record-ID"), "url": headers.get("WARC-Target-URI"), "record_type": headers["WARC-Type"],
            "refers_to": page("WARC-Refers-To"), "payload": None if revisit else payload, "payload_bytes": length, "payload_digest": digest}


def write_archives(pages: DataFrame, folder: str) -> None:
    """Write all pages (page_id, url, html) to archives of bounded size in a new ``folder``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def done(records: list[bytes]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([archive(records)[:-1]], pa.binary())], ["content"])

        records, size = [], 0
        for batch in batches:
            for row in zip(*(batch.column(i) for i in range(5))):
                page_id, url, html, digest, refers_to = (value.as_py() for value in row)
                records.append(record_bytes(page_id, url, html.encode("utf-8"), digest, refers_to))
                size += len(records[-1])
                if size >= ARCHIVE_BYTES:
                    yield done(records)
                    records, size = [], 0
        if records:
            yield done(records)

    made = with_revisits(pages).mapInArrow(run, "content binary")
    made.select(F.col("content").cast("string").alias("value")).write.option("lineSep", "\0").option("maxRecordsPerFile", 1).text(folder)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every record in the archives of ``folder``; a damaged record fails the read."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                records, size = [], 0
                for frame in frames(content.as_py()):
                    records.append(parse(frame))
                    size += len(frame)
                    if size >= 4_000_000:
                        yield pa.RecordBatch.from_pylist(records, schema)
                        records, size = [], 0
                yield pa.RecordBatch.from_pylist(records, schema)

    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                        ("payload", pa.binary()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string())])
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder)
    return files.select("content").mapInArrow(run, RECORD)

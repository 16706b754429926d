"""Web pages in Zstandard-compressed WARC archives.

An archive starts with a skippable frame that holds the compression dictionary,
followed by one Zstandard frame per record.  Pages with equal payloads are
stored once: the page with the smallest id has a ``response`` record, and the
others a ``revisit`` record that refers to it.  Reading loads the dictionary,
decodes frame by frame, and checks each record's headers, lengths and digest.

A null ``html`` is an empty payload.  Payloads under ``MIN_SHARED`` bytes are
always stored themselves.  Rows that repeat a ``page_id`` with the same payload
are all responses if theirs is the smallest id.
"""

from __future__ import annotations

import hashlib
import os
import uuid
from collections.abc import Iterator

import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.batches import stored
from orderlake.llm.files import locate

MIN_SHARED = 100
DICTIONARY_MAGIC = 0x184D2A5D
# The dictionary is trained on the beginnings of a sample of pages.
DICTIONARY_PAGES = 400
DICTIONARY_BYTES = 32_768
SAMPLE_CHARS = 8_192
# An archive is closed once it holds this many bytes.
ARCHIVE_BYTES = 1 << 28
READ_BYTES = 1 << 16
DATE = "1970-01-01T00:00:00Z"


def train_dictionary(pages: DataFrame) -> bytes:
    """A dictionary for pages like these; empty if they are too few to train one."""
    text = F.substring(F.col("html").cast("string"), 1, SAMPLE_CHARS).alias("text")
    # the pages are picked by id alone, so that no task sends texts that are not used
    picked = pages.where("html IS NOT NULL").select("page_id").orderBy(F.xxhash64("page_id"), "page_id").limit(DICTIONARY_PAGES)
    sample = pages.join(F.broadcast(picked.distinct()), "page_id", "left_semi").select(text).limit(2 * DICTIONARY_PAGES)
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, [r.text.encode() for r in sample.collect()]).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b""


def to_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str = DATE) -> bytes:
    """One WARC record; a revisit holds the HTTP headers only."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": "".join((url or "urn:page").split()),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if refers_to is not None:
        headers["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        headers["WARC-Refers-To"] = f"<urn:page:{refers_to}>"
    lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def _headers(head: bytes, first: bytes) -> dict[str, str]:
    line, *rest = head.decode().split("\r\n")
    if not line.startswith(first.decode()):
        raise ValueError(f"unexpected start line {line[:40]!r}")
    return {name.lower(): value.strip() for name, _, value in (r.partition(":") for r in rest)}


def _page(uri: str | None) -> int | None:
    number = (uri or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def from_record(record: bytes) -> dict:
    """Page, payload size and digest, type and target of a record; raises ValueError if it is damaged."""
    head, _, rest = record.partition(b"\r\n\r\n")
    warc = _headers(head, b"WARC/1.1")
    size, kind = int(warc["content-length"]), warc["warc-type"]
    if len(rest) != size + 4 or rest[size:] != b"\r\n\r\n" or kind not in ("response", "revisit"):
        raise ValueError(f"record {warc.get('warc-record-id')} has a wrong length or type")
    http, _, payload = rest[:size].partition(b"\r\n\r\n")
    payload_bytes, digest = int(_headers(http, b"HTTP/1.1")["content-length"]), warc["warc-payload-digest"].removeprefix("sha256:")
    if kind == "response" and (len(payload) != payload_bytes or hashlib.sha256(payload).hexdigest() != digest):
        raise ValueError(f"record {warc['warc-record-id']} has a payload unlike its headers")
    return {
        "page_id": _page(warc["warc-record-id"]), "payload_bytes": payload_bytes, "payload_digest": digest,
        "record_type": kind, "refers_to": _page(warc.get("warc-refers-to")), "url": warc["warc-target-uri"],
    }


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write all pages (page_id, url, html) to archives in an existing ``folder``: one row (path, records) per archive.

    Each attempt of a task writes files of its own, and only the files of
    successful ones are listed.
    """
    dictionary = train_dictionary(pages)
    html = F.coalesce(F.col("html").cast("string"), F.lit(""))
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), html.alias("html"))
    rows = rows.withColumn("digest", F.sha2("html", 256))
    shared = rows.where(F.octet_length("html") >= MIN_SHARED).groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
    shared = shared.where("n > 1").select(F.col("digest").alias("_digest"), "first")
    refers_to = F.when(F.col("page_id") != F.col("first"), F.col("first")).alias("refers_to")
    placed = rows.join(shared, F.col("digest") == F.col("_digest"), "left").select("page_id", "url", "html", "digest", refers_to)

    def write(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        data = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        compressor = zstandard.ZstdCompressor(dict_data=data)
        start = DICTIONARY_MAGIC.to_bytes(4, "little") + len(dictionary).to_bytes(4, "little") + dictionary
        file, path, records = None, "", 0
        for part in parts:
            for row in part.itertuples(index=False):
                if file is None:
                    path, records = os.path.join(folder, f"{uuid.uuid4().hex}.warc.zst"), 0
                    store, place = locate(path)
                    file = store.open_output_stream(place)
                    file.write(start if dictionary else b"")
                page_id, target = (None if pd.isna(x) else int(x) for x in (row.page_id, row.refers_to))
                file.write(compressor.compress(to_record(page_id, row.url, row.html.encode(), row.digest, target)))
                records += 1
                if file.tell() >= ARCHIVE_BYTES:
                    file.close()
                    file = None
                    yield pd.DataFrame({"path": [path], "records": records})
        if file is not None:
            file.close()
            yield pd.DataFrame({"path": [path], "records": records})

    exact = placed.withColumns({c: F.col(c).cast("string") for c in ("page_id", "refers_to")})  # pandas has no nullable long by default
    return stored(exact.mapInPandas(write, "path string, records long"))


def read_records(uri: str) -> Iterator[bytes]:
    """Records of one archive, one frame at a time."""
    store, path = locate(uri)
    with store.open_input_stream(path) as file:
        chunk, dictionary = file.read(READ_BYTES), None
        if int.from_bytes(chunk[:4], "little") == DICTIONARY_MAGIC:
            end = 8 + int.from_bytes(chunk[4:8], "little")
            while len(chunk) < end:
                more = file.read(end - len(chunk))
                if not more:
                    raise ValueError(f"{uri} ends within its dictionary")
                chunk += more
            dictionary, chunk = zstandard.ZstdCompressionDict(chunk[8:end]), chunk[end:]
        decompressor = zstandard.ZstdDecompressor(dict_data=dictionary)
        while chunk := chunk or file.read(READ_BYTES):
            frame, parts = decompressor.decompressobj(), []
            while True:
                parts.append(frame.decompress(chunk))
                if frame.eof:
                    chunk = frame.unused_data
                    break
                chunk = file.read(READ_BYTES)
                if not chunk:
                    raise ValueError(f"{uri} ends within a record")
            yield b"".join(parts)


def read_archives(archives: DataFrame) -> DataFrame:
    """Every record of the archives (path, records): (page_id, payload_bytes, payload_digest, record_type, refers_to, url)."""
    names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"]

    def read(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for path, records in zip(part["path"], part["records"], strict=True):
                rows, seen = [], 0
                for record in read_records(path):
                    rows.append(from_record(record))
                    if len(rows) == 10_000:
                        seen += len(rows)
                        yield pd.DataFrame(rows, columns=names).astype({"page_id": "Int64", "refers_to": "Int64"})
                        rows = []
                if seen + len(rows) != records:
                    raise ValueError(f"{path} holds {seen + len(rows)} records instead of {records}")
                yield pd.DataFrame(rows, columns=names).astype({"page_id": "Int64", "refers_to": "Int64"})

    return archives.select("path", "records").mapInPandas(
        read, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string"
    )

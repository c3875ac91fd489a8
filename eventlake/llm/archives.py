"""Web pages in WARC files packed as ZIP archives, read record by record without unpacking.

An archive stores two members uncompressed: ``archive/pages.warc.gz``, whose records are gzip members of their own, and
``indexes/index.cdxj``, which names the place of each record. The reader finds both through the ZIP directory at the
end of the file (also in its 64-bit form) and then fetches single records by their byte ranges.

Pages with equal content are stored once: the others are ``revisit`` records that refer to the first.
"""

from __future__ import annotations

import gzip
import hashlib
import json
import struct
import uuid
import zipfile
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.llm.common import saved, small_side
from eventlake.session import run_dir

RECORDS, INDEX = "archive/pages.warc.gz", "indexes/index.cdxj"
RECORD_ID = "urn:page:"


def plan_captures(pages: DataFrame, least_bytes: int = 100) -> DataFrame:
    """``page_id, url, payload, digest, refers_to``: of equal payloads of ``least_bytes`` or more, all but those with the smallest id refer to it."""
    payload = F.encode(F.coalesce(F.col("html"), F.lit("")), "UTF-8")
    rows = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", F.sha2("payload", 256))
    big = rows.filter(F.octet_length("payload") >= least_bytes).groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
    firsts = small_side(big.filter("n > 1").select("digest", "first"), "archive-copies")
    later = F.when(F.col("first").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first")), F.col("first"))
    return rows.join(firsts, "digest", "left").select("page_id", "url", "payload", "digest", later.alias("refers_to"))


def _record(page: tuple, captured: str) -> bytes:
    """One WARC record as a gzip member. A revisit keeps the HTTP header, so the length of its content stays known."""
    page_id, url, payload, digest, refers_to = page
    revisit = refers_to is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    head = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<{RECORD_ID}{'' if page_id is None else page_id}>",
        "WARC-Target-URI": None if url is None else quote(url, safe="!#$&'()*+,/:;=?@[]~"),
        "WARC-Date": captured,
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Refers-To": f"<{RECORD_ID}{refers_to}>" if revisit else None,
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if revisit else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items() if v is not None)
    return gzip.compress(b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n", 6, mtime=0)


class _Sink:
    """A file that can only be appended to, as on an object store."""

    def __init__(self, stream):
        self.write, self.flush = stream.write, lambda: None


def write_archives(captures: DataFrame, folder: str, captured: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write one archive per task to ``folder`` and return their paths. What a failed attempt left is never listed."""
    fs.FileSystem.from_uri(folder)[0].create_dir(fs.FileSystem.from_uri(folder)[1], recursive=True)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        path, index, offset = f"{folder}/{uuid.uuid4().hex}.wacz", [], 0
        store, place = fs.FileSystem.from_uri(path)
        with store.open_output_stream(place) as out, zipfile.ZipFile(_Sink(out), "w", zipfile.ZIP_STORED) as archive:
            with archive.open(RECORDS, "w", force_zip64=True) as member:
                for batch in batches:
                    for page in batch.astype(object).where(batch.notna(), None).itertuples(index=False, name=None):
                        record = _record(page, captured)
                        member.write(record)
                        index.append(json.dumps({"offset": offset, "length": len(record)}))
                        offset += len(record)
            archive.writestr(INDEX, "\n".join(index))
        yield pd.DataFrame({"path": [path] if index else []}, dtype=object)

    # ids travel as text, so pandas cannot round large ones where some are missing
    rows = captures.select(F.col("page_id").cast("string"), "url", "payload", "digest", F.col("refers_to").cast("string"))
    return saved(rows.mapInPandas(write, "path string"), "archive-list")


def read_range(source, offset: int, length: int) -> bytes:
    source.seek(offset)
    return source.read(length)


def find_members(source, size: int) -> dict[str, tuple[int, int]]:
    """Offset and length of the stored members of a ZIP file, from its directory alone."""
    tail = read_range(source, max(size - 65557, 0), min(size, 65557))
    at = tail.rfind(b"PK\x05\x06")
    if at < 0:
        raise ValueError("no ZIP directory found")
    count, length, start = struct.unpack_from("<HII", tail, at + 10)
    if count == 0xFFFF or length == 0xFFFFFFFF or start == 0xFFFFFFFF:
        where = struct.unpack_from("<Q", tail, at - 20 + 8)[0]
        count, length, start = struct.unpack_from("<QQQ", read_range(source, where, 56), 32)
    directory, members, at = read_range(source, start, length), {}, 0
    for _ in range(count):
        method, = struct.unpack_from("<H", directory, at + 10)
        packed, full, name_n, extra_n, note_n = struct.unpack_from("<IIHHH", directory, at + 20)
        local, = struct.unpack_from("<I", directory, at + 42)
        name = directory[at + 46 : at + 46 + name_n].decode("utf-8")
        extra = directory[at + 46 + name_n : at + 46 + name_n + extra_n]
        while len(extra) >= 4:  # values too large for 32 bits stand in field 1, in this order
            kind, n = struct.unpack_from("<HH", extra)
            if kind == 1:
                wide = iter(struct.unpack_from(f"<{n // 8}Q", extra, 4))
                full = next(wide) if full == 0xFFFFFFFF else full
                packed = next(wide) if packed == 0xFFFFFFFF else packed
                local = next(wide) if local == 0xFFFFFFFF else local
            extra = extra[4 + n :]
        if method == 0:
            name_there, extra_there = struct.unpack("<HH", read_range(source, local + 26, 4))
            members[name] = (local + 30 + name_there + extra_there, packed)
        at += 46 + name_n + extra_n + note_n
    return members


def list_records(archives: DataFrame) -> DataFrame:
    """``path, offset, length`` of every record in the archives named by ``path``."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path in batch["path"]:
                store, place = fs.FileSystem.from_uri(path)
                with store.open_input_file(place) as source:
                    members = find_members(source, source.size())
                    index = pd.DataFrame([json.loads(line) for line in read_range(source, *members[INDEX]).splitlines()])
                yield index.assign(path=path, offset=index["offset"] + members[RECORDS][0])[["path", "offset", "length"]]

    return archives.mapInPandas(read, "path string, offset long, length long")


def parse_record(data: bytes) -> dict:
    """Fields of one record; a response's payload is checked against its digest."""
    head, _, rest = gzip.decompress(data).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:])["Content-Length"])
    digest, kind = fields["WARC-Payload-Digest"].removeprefix("sha256:"), fields["WARC-Type"]
    if kind == "response" and (len(payload) != size or hashlib.sha256(payload).hexdigest() != digest):
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    refers_to, url = fields.get("WARC-Refers-To"), fields.get("WARC-Target-URI")
    return {
        "page_id": fields["WARC-Record-ID"][1:-1].removeprefix(RECORD_ID) or None, "url": None if url is None else unquote(url),
        "payload": payload if kind == "response" else None, "payload_bytes": size, "payload_digest": digest,
        "record_type": kind, "refers_to": refers_to and refers_to[1:-1].removeprefix(RECORD_ID),
    }


def read_archives(archives: DataFrame) -> DataFrame:
    """Every record: ``page_id, url, payload`` (NULL for revisits), ``payload_bytes, payload_digest, record_type, refers_to``."""

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, ranges in batch.groupby("path"):
                store, place = fs.FileSystem.from_uri(path)
                with store.open_input_file(place) as source:
                    for at in range(0, len(ranges), 256):
                        part = ranges.iloc[at : at + 256]
                        yield pd.DataFrame([parse_record(read_range(source, o, n)) for o, n in zip(part["offset"], part["length"])])

    columns = "page_id string, url string, payload binary, payload_bytes long, payload_digest string, record_type string, refers_to string"
    records = saved(list_records(archives), "archive-records").repartition("path", "offset")
    return records.mapInPandas(fetch, columns).withColumns({c: F.col(c).cast("long") for c in ("page_id", "refers_to")})


def archive_pages(pages: DataFrame) -> DataFrame:
    """Write ``pages`` (``page_id, url, html``) to new archives and read them back.

    A NULL html is an empty payload. Payloads under 100 bytes are always stored. Repeated rows of the smallest id are
    all stored; without any id among equal payloads, so is every one of them. An empty table gives no rows.
    """
    return read_archives(write_archives(plan_captures(pages), run_dir(pages.sparkSession, "archives")))

"""Web archives packaged as ZIP files, written and read record by record.

A package holds a WARC member, whose records are compressed one by one, and an
index with the place of each record; both are stored in the ZIP file as they
are.  A reader needs the ZIP directory at the end of the file, the index, and then
only the byte ranges of the records it wants: nothing is extracted.

Pages with equal payloads are stored once.  The page with the largest id is the
response; the others revisit it, and keep the payload's size and digest.
"""

from __future__ import annotations

import base64
import hashlib
import json
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quayside.llm.columns import file_system, named, stored

WARC, INDEX = "archive/pages.warc.gz", "indexes/index.cdxj"
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE = "urn:page:"
READ_AT_ONCE = 8 << 20

# ZIP structures: signature and fields, without names, extra fields and comments.
END = struct.Struct("<4s4H2LH")
END64_LOCATOR = struct.Struct("<4sLQL")
END64 = struct.Struct("<4sQ2H2L4Q")
ENTRY = struct.Struct("<4s6H3L5H2L")
LOCAL = struct.Struct("<4s5H3L2H")


def digest_of(payload: bytes) -> str:
    """The payload digest as archives state it: SHA-1 in base 32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _headers(first: str, **fields) -> bytes:
    lines = [f"{k.replace('_', '-')}: {v}" for k, v in fields.items() if v is not None]
    return "\r\n".join([first, *lines, "", ""]).encode()


def write_record(page_id, url: str | None, payload: bytes, refers_to, date: str) -> tuple[bytes, str]:
    """A compressed WARC record, and the payload digest.  ``refers_to``: the response's page, for a revisit."""
    digest, revisit = digest_of(payload), refers_to is not None
    block = _headers("HTTP/1.1 200 OK", Content_Type="text/html; charset=utf-8", Content_Length=len(payload))
    block += b"" if revisit else payload
    head = _headers(
        "WARC/1.1", WARC_Type="revisit" if revisit else "response",
        WARC_Record_ID=f"<{PAGE}{'' if page_id is None else page_id}>", WARC_Date=date,
        WARC_Target_URI=None if url is None else quote(url, safe="%/:=&?~#+!$,;'@()*[]"),
        WARC_Payload_Digest=f"sha1:{digest}", WARC_Refers_To=f"<{PAGE}{refers_to}>" if revisit else None,
        WARC_Profile=IDENTICAL if revisit else None, Content_Type="application/http; msgtype=response",
        Content_Length=len(block))
    packed = zlib.compressobj(4, wbits=31)
    return packed.compress(head + block + b"\r\n\r\n") + packed.flush(), digest


def _fields(head: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])


def read_record(data: bytes) -> dict:
    """What a record says of its page; a response's payload must match its digest."""
    head, _, block = zlib.decompress(data, wbits=31).partition(b"\r\n\r\n")
    head = _fields(head)
    http, _, payload = block[:int(head["Content-Length"])].partition(b"\r\n\r\n")
    digest, kind = head["WARC-Payload-Digest"].removeprefix("sha1:"), head["WARC-Type"]
    if kind == "response" and digest_of(payload) != digest:
        raise ValueError(f"damaged record {head['WARC-Record-ID']}")
    page = lambda name: head[name][1 + len(PAGE):-1] or None if name in head else None
    return {"page_id": page("WARC-Record-ID"), "url": head.get("WARC-Target-URI"),
            "payload_bytes": int(_fields(http)["Content-Length"]), "payload_digest": digest,
            "record_type": kind, "refers_to": page("WARC-Refers-To"),
            "payload": payload if kind == "response" else None}


@dataclass
class Member:
    """A ZIP member: how it is compressed (0: stored), its size, and where its local header begins."""

    method: int
    size: int
    header: int


class ZipPackage:
    """Reads stored members of a ZIP or ZIP64 file in place, by ranges."""

    def __init__(self, source):
        self.source = source
        size = source.size()
        tail_at = max(0, size - END.size - 0xFFFF)
        tail = self._read(tail_at, size - tail_at)
        at = tail.rfind(b"PK\5\6")
        if at < 0:
            raise ValueError("not a ZIP file: it has no end record")
        *_, count, length, start, _ = END.unpack_from(tail, at)
        if (locator := at + tail_at - END64_LOCATOR.size) >= 0:
            signature, _, end64, _ = END64_LOCATOR.unpack(self._read(locator, END64_LOCATOR.size))
            if signature == b"PK\6\7":
                *_, count, length, start = END64.unpack(self._read(end64, END64.size))
        self.members = dict(self._entries(self._read(start, length), count))

    def _read(self, start: int, length: int) -> bytes:
        self.source.seek(start)
        return self.source.read(length)

    @staticmethod
    def _entries(directory: bytes, count: int) -> Iterator[tuple[str, Member]]:
        at = 0
        for _ in range(count):
            (_, _, _, _, method, _, _, _, packed, size, n_name, n_extra, n_comment, _, _, _,
             header) = ENTRY.unpack_from(directory, at)
            at += ENTRY.size
            name, extra = directory[at:at + n_name].decode(), directory[at + n_name:at + n_name + n_extra]
            while len(extra) >= 4:
                kind, n = struct.unpack_from("<2H", extra)
                if kind == 1:  # ZIP64: 8-byte values for those fields that are filled with ones, in this order
                    values = iter(struct.unpack_from(f"<{n // 8}Q", extra, 4))
                    size, packed, header = (next(values) if x == 0xFFFFFFFF else x for x in (size, packed, header))
                extra = extra[4 + n:]
            yield name, Member(method, size, header)
            at += n_name + n_extra + n_comment

    def start(self, name: str) -> int:
        """Where a stored member's own bytes begin."""
        member = self.members[name]
        if member.method:
            raise ValueError(f"{name} is compressed; only stored members can be read in place")
        *_, n_name, n_extra = LOCAL.unpack(self._read(member.header, LOCAL.size))
        return member.header + LOCAL.size + n_name + n_extra

    def read(self, name: str, start: int = 0, length: int | None = None) -> bytes:
        return self._read(self.start(name) + start, self.members[name].size - start if length is None else length)

    def ranges(self, name: str, wanted: list[tuple[int, int]]) -> Iterator[bytes]:
        """The bytes of each (start, length), in ascending order; neighbours are read together."""
        base, held, begin = self.start(name), b"", 0
        last = self.members[name].size
        for start, length in wanted:
            if not begin <= start <= start + length <= begin + len(held):
                begin = start
                held = self._read(base + start, min(max(length, READ_AT_ONCE), last - start))
            yield held[start - begin:start - begin + length]


def find_revisits(pages: DataFrame, id_column: str, html_column: str, min_bytes: int) -> DataFrame:
    """Pages whose payload another page with a larger id has too: page_id, digest, refers_to."""
    payload = F.coalesce(named(html_column), F.lit(""))
    digests = pages.where(F.octet_length(payload) >= min_bytes).select(named(id_column).alias("page_id"),
                                                                       F.sha1(payload).alias("digest"))
    shared = digests.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n")).where("n > 1")
    return digests.join(shared.drop("n"), "digest").where(~F.col("page_id").eqNullSafe(F.col("refers_to"))).distinct()


def write_packages(pages: DataFrame, folder: str, min_bytes: int = 0, package_bytes: int = 1 << 30,
                   id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> DataFrame:
    """Write a record for every page into packages under ``folder``; returns the table of packages.

    A null html is an empty payload.  Payloads under ``min_bytes`` are never
    replaced by revisits.  Pages that share both id and payload are all written
    alike; a page without an id can only revisit others.  Each task writes under
    names of its own, and only packages named in the table count.
    """
    fs, path = file_system(folder)
    fs.create_dir(path, recursive=True)
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    revisits = stored(find_revisits(pages, id_column, html_column, min_bytes), "archive_revisits")
    html = F.coalesce(named(html_column), F.lit(""))
    rows = pages.select(named(id_column).alias("id"), named(url_column).alias("url"), html.alias("html"))
    rows = rows.join(revisits, F.col("id").eqNullSafe(F.col("page_id")) & (F.sha1("html") == F.col("digest")), "left")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = file_system(folder)
        pages = (tuple(c[i].as_py() for c in batch.columns) for batch in batches for i in range(batch.num_rows))
        page = next(pages, None)
        while page is not None:
            name, at, index = f"{uuid.uuid4().hex}.wacz", 0, []
            with fs.open_output_stream(f"{path}/{name}") as sink, zipfile.ZipFile(sink, "w") as package:
                with package.open(WARC, "w", force_zip64=True) as member:
                    while page is not None and at < package_bytes:
                        page_id, url, text, refers_to = page
                        record, digest = write_record(page_id, url, text.encode(), refers_to, date)
                        member.write(record)
                        index.append({"url": url, "digest": f"sha1:{digest}", "offset": at, "length": len(record)})
                        at, page = at + len(record), next(pages, None)
                stamp = "".join(filter(str.isdigit, date))
                lines = sorted(f"{quote(x['url'] or '-', safe='/:')} {stamp} {json.dumps(x)}\n" for x in index)
                package.writestr(INDEX, "".join(lines))
                package.writestr("datapackage.json", json.dumps({"profile": "data-package", "resources": [
                    {"name": n.rpartition("/")[2], "path": n} for n in (WARC, INDEX)]}))
            yield pa.record_batch([[name], [len(index)]], names=["package", "n_records"])

    packages = rows.select("id", "url", "html", "refers_to").mapInArrow(write, "package string, n_records long")
    return stored(packages, "archive_packages")


def read_packages(packages: DataFrame, folder: str, id_type: T.DataType) -> DataFrame:
    """Every record of the packages, by way of their directories and indexes.

    Returns page_id, payload_bytes and payload_digest (of the full payload),
    record_type and refers_to (the page a revisit stands for).
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = file_system(folder)
        for name in (n for batch in batches for n in batch["package"].to_pylist()):
            with fs.open_input_file(f"{path}/{name}") as source:
                package = ZipPackage(source)
                index = [json.loads(line.split(b" ", 2)[2]) for line in package.read(INDEX).splitlines()]
                places = sorted((x["offset"], x["length"]) for x in index)
                out = []
                for data in package.ranges(WARC, places):
                    out.append({k: v for k, v in read_record(data).items() if k in RECORD})
                    if len(out) == 1000:
                        yield pa.RecordBatch.from_pylist(out, SCHEMA)
                        out = []
                if out:
                    yield pa.RecordBatch.from_pylist(out, SCHEMA)

    n_packages = max(1, packages.count())
    records = packages.select("package").repartition(n_packages, "package").mapInArrow(
        read, "page_id string, payload_bytes long, payload_digest string, record_type string, refers_to string")
    return records.select(*[F.col(c).cast(id_type).alias(c) if c in ("page_id", "refers_to") else c for c in RECORD])


RECORD = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
SCHEMA = pa.schema([(c, pa.int64() if c == "payload_bytes" else pa.string()) for c in RECORD])

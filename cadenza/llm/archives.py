"""Web pages as WARC records in ZIP packages, written in parallel and read by byte range.

A package holds one WARC file, stored without further compression, and a CDXJ
index of its records.  Each record is a gzip member of its own.  A reader
therefore needs the end of the package (its central directory, with the ZIP64
fields of large packages), the index, and then only the bytes of the records
it wants; nothing is extracted.  Packages of other tools are read the same way,
with several WARC files, gzipped indexes and all types of records.

Packages go to a folder that all executors share, through Arrow's file
systems (local paths, ``hdfs://``, ``s3://`` and others).  Every task attempt
writes under names of its own, and only packages named in the resulting table
count, so repeated or abandoned attempts do no harm.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import re
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from itertools import chain
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.sources.tables import read_table, scratch_path, small_enough, stored

PACKAGE_BYTES = 64 << 20
# Neighbouring records are read in one range, of about this many bytes and records at most.
RANGE_BYTES, RANGE_RECORDS = 16 << 20, 500
# Digests of repeated payloads that are broadcast; beyond that the pages are shuffled to them.
MAX_REPEATED = 500_000
DATA, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
DATE = "1970-01-01T00:00:00Z"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(page_id: int | None, url: str | None, payload: bytes, digest: str, size: int, refers_to: int | None) -> bytes:
    """One gzip member with a response, or a revisit that leaves its payload out."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{'none' if page_id is None else page_id}>",
        f"WARC-Date: {DATE}",
        f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if url is not None:
        head.append("WARC-Target-URI: " + "".join(url.splitlines()))
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {SAME_PAYLOAD}"]
    pack = zlib.compressobj(1, zlib.DEFLATED, 31)
    return pack.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + pack.flush()


def index_key(url: str | None) -> str:
    """The sort key of a URL in an index: its host from right to left, then the path, all in lower case."""
    try:
        parts = urlsplit("".join((url or "").split()).lower())
        host = ",".join(reversed((parts.hostname or "").removeprefix("www.").split(".")))
        port = f":{parts.port}" if parts.port else ""
    except ValueError:  # not a valid URL
        return "".join(url.split())
    return f"{host}{port}){parts.path or '/'}" + (f"?{parts.query}" if parts.query else "")


def _write_package(records: Iterator[tuple[str | None, bytes]], system: fs.FileSystem, path: str, limit: int) -> int:
    """Write (URL, record) pairs until the package is full or they end; returns how many."""
    index, at = [], 0
    with system.open_output_stream(path) as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
        with package.open(DATA, "w", force_zip64=True) as data:
            for url, record in records:
                data.write(record)
                place = {"url": url, "filename": DATA.rpartition("/")[2], "offset": str(at), "length": str(len(record))}
                index.append(f"{index_key(url)} {re.sub('[^0-9]', '', DATE)} {json.dumps(place)}")
                at += len(record)
                if at >= limit:
                    break
        package.writestr(INDEX, "\n".join(sorted(index)))
    return len(index)


def _writer(folder: str, limit: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple[str | None, bytes]]:
            for batch in batches:
                for page_id, url, html, size, digest, refers_to in zip(*(batch[c] for c in ("page_id", "url", "html", "size", "sha1", "refers_to"))):
                    payload = (html.as_py() or "").encode()
                    name = base64.b32encode(bytes.fromhex(digest.as_py())).decode()
                    yield url.as_py(), _record(page_id.as_py(), url.as_py(), payload, name, size.as_py(), refers_to.as_py())

        system, root = fs.FileSystem.from_uri(folder)
        system.create_dir(root, recursive=True)
        records = rows()
        while (first := next(records, None)) is not None:
            name = f"{uuid.uuid4().hex}.wacz"
            n = _write_package(chain([first], records), system, f"{root}/{name}", limit)
            yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "n_records": pa.array([n], pa.int64())})

    return run


def write_packages(pages: DataFrame, folder: str, revisit_from: int = 0, package_bytes: int = PACKAGE_BYTES) -> DataFrame:
    """Write one record for each row of ``pages`` (``page_id, url, html``); returns ``path, n_records`` of the packages.

    Of pages with equal payloads of at least ``revisit_from`` bytes, the one
    with the least id is written as a response and the others as revisits of
    it.  A NULL ``html`` is an empty payload.  Rows that repeat that least id
    are responses too, and so are pages without an id if none of their copies
    has one.  Only digests are shuffled, and page bodies stay where they are read,
    up to ``MAX_REPEATED`` different payloads that occur more than once.
    """
    whole = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    whole = whole.withColumns({"size": F.octet_length("html").cast("long"), "sha1": F.sha1(F.col("html").cast("binary"))})
    first = whole.where(F.col("size") >= revisit_from).groupBy("sha1").agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n"))
    first = small_enough(stored(first.where("n > 1 AND first IS NOT NULL").select("sha1", "first"), "repeated-payloads"), MAX_REPEATED)
    refers = F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first"))
    known = whole.join(first, "sha1", "left").withColumn("refers_to", refers)
    known = known.withColumn("html", F.when(F.col("refers_to").isNull(), F.col("html")))
    return stored(known.mapInArrow(_writer(folder, package_bytes), "path string, n_records bigint"), "packages")


def members(source: pa.NativeFile) -> dict[str, tuple[int, int]]:
    """Name -> (first byte, length) of the stored members of a ZIP package.

    Reads the end record, the ZIP64 one where sizes or counts ask for it, the
    central directory, and the local header of each member.
    """
    size = source.size()
    tail_at = max(0, size - (22 + 65535 + 20))
    tail = source.read_at(size - tail_at, tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP package: no end of central directory")
    count, length, start = struct.unpack_from("<HII", tail, end + 10)
    locator = end - 20
    if locator >= 0 and tail[locator : locator + 4] == b"PK\x06\x07":
        record = source.read_at(56, struct.unpack_from("<Q", tail, locator + 8)[0])
        count, length, start = struct.unpack_from("<QQQ", record, 32)
    directory, at, found = source.read_at(length, start), 0, {}
    for _ in range(count):
        method, packed, full, n_name, n_extra, n_comment, offset = struct.unpack_from("<10xH8xIIHHH8xI", directory, at)
        name = directory[at + 46 : at + 46 + n_name].decode()
        extra, place = directory[at + 46 + n_name : at + 46 + n_name + n_extra], 0
        while place + 4 <= len(extra):
            tag, n = struct.unpack_from("<HH", extra, place)
            if tag == 1:  # ZIP64: the fields that did not fit, in this order
                wide = iter(struct.unpack_from(f"<{n // 8}Q", extra, place + 4))
                full = next(wide) if full == 0xFFFFFFFF else full
                packed = next(wide) if packed == 0xFFFFFFFF else packed
                offset = next(wide) if offset == 0xFFFFFFFF else offset
            place += 4 + n
        if method == 0:
            n_name_here, n_extra_here = struct.unpack("<HH", source.read_at(4, offset + 26))
            found[name] = (offset + 30 + n_name_here + n_extra_here, packed)
        at += 46 + n_name + n_extra + n_comment
    return found


def index_entries(source: pa.NativeFile, inside: dict[str, tuple[int, int]]) -> list[tuple[str, int, int]]:
    """(archive member, offset, length) of every record in the indexes of a package, as they follow on each other."""
    found = set()
    for name, (start, length) in inside.items():
        if not re.fullmatch(r"indexes/.*\.cdxj?(\.gz)?", name):
            continue
        data = source.read_at(length, start)
        for line in (gzip.decompress(data) if name.endswith(".gz") else data).decode().split("\n"):
            if line.strip() and not line.startswith("!"):
                entry = json.loads(line.split(" ", 2)[2])
                found.add(("archive/" + entry["filename"].removeprefix("archive/"), int(entry["offset"]), int(entry["length"])))
    return sorted(found)


def _headers(head: bytes) -> dict[str, str]:
    """Header fields by their names in lower case, without the first line."""
    lines = re.sub(r"\r?\n[ \t]+", " ", head.decode("utf-8", "replace")).split("\n")[1:]
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def _joined_chunks(body: bytes) -> bytes:
    """The content of a body sent in chunks; a body that is not in chunks stays as it is."""
    parts, at = [], 0
    while size := re.compile(rb"([0-9A-Fa-f]+)[^\r\n]*\r\n").match(body, at):
        n = int(size[1], 16)
        if not n:
            return b"".join(parts)
        parts.append(body[size.end() : size.end() + n])
        at = size.end() + n + 2
    return body


def parse_record(member: bytes) -> dict:
    """Fields of one WARC record, gzipped or not.

    ``page_id`` and ``refers_to`` are the numbers in ids that this module
    writes, and None for others; ``record_id`` and ``refers_to_id`` hold every
    id as it is.  The payload is the body of an HTTP message, with chunks joined,
    or else the whole block; its length and digest are its own.  A revisit has no
    payload, and has the length and digest that it states.  A record that is
    cut off or does not match a SHA-1 digest it states raises a ValueError.
    """
    head, _, block = (zlib.decompress(member, 31) if member[:2] == b"\x1f\x8b" else member).partition(b"\r\n\r\n")
    fields, http = _headers(head), {}
    size = int(fields["content-length"])
    payload = raw = block[:size]
    if fields.get("content-type", "").startswith("application/http"):
        head, _, payload = raw.partition(b"\r\n\r\n")
        http, raw = _headers(head), payload
        if "chunked" in http.get("transfer-encoding", "").lower():
            payload = _joined_chunks(raw)
    revisit = fields["warc-type"] == "revisit"
    kind, _, stated = fields.get("warc-payload-digest", "").partition(":")
    stated = stated.upper() if kind.lower() == "sha1" and len(stated) == 32 else None
    digest = stated if revisit else _digest(payload)
    # Some tools take the digest before the chunks are joined.
    if len(block) < size or not revisit and stated not in (None, digest) and stated != _digest(raw):
        raise ValueError(f"damaged record {fields.get('warc-record-id')}")
    length = http.get("content-length", "") if revisit else len(payload)
    ids = {name: fields.get(name, "").strip("<>") or None for name in ("warc-record-id", "warc-refers-to", "warc-target-uri")}
    numbers = {name: re.fullmatch(r"urn:page:(-?\d+)", ids[name] or "") for name in ids}
    return {
        "page_id": int(numbers["warc-record-id"][1]) if numbers["warc-record-id"] else None,
        "url": ids["warc-target-uri"],
        "record_type": fields["warc-type"],
        "payload_bytes": int(length) if str(length).isdecimal() else None,
        "payload_digest": digest,
        "refers_to": int(numbers["warc-refers-to"][1]) if numbers["warc-refers-to"] else None,
        "payload": None if revisit else payload,
        "record_id": ids["warc-record-id"],
        "refers_to_id": ids["warc-refers-to"],
    }


RECORD = pa.schema(
    [
        ("page_id", pa.int64()),
        ("url", pa.string()),
        ("record_type", pa.string()),
        ("payload_bytes", pa.int64()),
        ("payload_digest", pa.string()),
        ("refers_to", pa.int64()),
        ("payload", pa.binary()),
        ("record_id", pa.string()),
        ("refers_to_id", pa.string()),
    ]
)


def _ranges(entries: list[tuple[str, int, int]]) -> Iterator[list[tuple[str, int, int]]]:
    """The entries in stretches of one archive member that are short enough to be read at once."""
    part: list[tuple[str, int, int]] = []
    for name, at, length in entries:
        if part and (name != part[0][0] or at + length - part[0][1] > RANGE_BYTES or len(part) == RANGE_RECORDS):
            yield part
            part = []
        part.append((name, at, length))
    if part:
        yield part


def _reader(columns: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([RECORD.field(c) for c in columns])
        for path in (p.as_py() for batch in batches for p in batch["path"]):
            system, name = fs.FileSystem.from_uri(path)
            with system.open_input_file(name) as source:
                inside = members(source)
                for part in _ranges(index_entries(source, inside)):
                    member, first, _ = part[0]
                    data = source.read_at(part[-1][1] + part[-1][2] - first, inside[member][0] + first)
                    rows = [parse_record(data[at - first : at - first + length]) for _, at, length in part]
                    yield pa.RecordBatch.from_pylist([{c: r[c] for c in columns} for r in rows], schema)

    return run


def read_packages(packages: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The records of the packages named in ``path``, one task for each package where there are executors enough.

    ``columns`` are some of ``page_id, url, record_type, payload_bytes,
    payload_digest, refers_to, payload, record_id, refers_to_id``, as
    ``parse_record`` gives them.  Every payload is checked against its digest,
    and a damaged record raises an error.  ``payload`` is NULL for revisits.
    """
    columns = columns or RECORD.names
    kinds = {pa.int64(): "bigint", pa.string(): "string", pa.binary(): "binary"}
    schema = ", ".join(f"{c} {kinds[RECORD.field(c).type]}" for c in columns)
    tasks = max(1, packages.count())
    return packages.select("path").repartition(tasks, "path").mapInArrow(_reader(columns), schema)


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All pages written to packages and read back: type, size and digest of every record."""
    packages = write_packages(read_table(spark, tables_dir, "pages"), scratch_path(spark, "archives"))
    return read_packages(packages, ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"])

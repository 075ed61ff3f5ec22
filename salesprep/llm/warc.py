"""Web archives: a writer that stores equal payloads once, and a reader whose tasks share a file.

Every record is a gzip member of its own, so a file can be read from any
member on. A reading task gets a range of bytes, looks for gzip magic, takes a
member as a record only if it decodes to a WARC header, and owns the records
that start in its range.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesprep.llm.files import new_file, spread, storage
from salesprep.session import materialize, new_work_folder

MAGIC = b"\x1f\x8b\x08"
#: Bytes after which a writer starts a new file.
FILE_BYTES = 1 << 30
CHUNK = 1 << 16
HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
RECORD = "record_id string, record_type string, url string, refers_to string, digest string, payload binary"


def _digest(payload: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(record_id: str, url: str | None, payload: bytes, refers_to: str | None) -> bytes:
    kind, block = ("revisit", HTTP_HEADER) if refers_to else ("response", HTTP_HEADER + payload)
    lines = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <{record_id}>", "WARC-Date: 1970-01-01T00:00:00Z"]
    if url is not None:
        lines.append("WARC-Target-URI: " + " ".join(url.splitlines()))
    if refers_to:
        lines.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
        lines.append(f"WARC-Refers-To: <{refers_to}>")
    lines += [f"WARC-Payload-Digest: {_digest(payload)}", "Content-Type: application/http;msgtype=response"]
    head = "\r\n".join([*lines, f"Content-Length: {len(block)}", "", ""]).encode()
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(head + block + b"\r\n\r\n") + packer.flush()


def link_equal_payloads(pages: DataFrame, least_bytes: int = 1000) -> DataFrame:
    """Adds ``refers_to`` to pages (``record_id``, ``payload``): the page that holds the payload for this one.

    Of pages with equal payloads of at least ``least_bytes`` bytes, the one
    with the greatest id holds it, and has null as all other pages have. Only
    digests and ids are grouped; the payloads stay where they are unless the
    repeated ones are too many to send to every task.
    """
    long = F.octet_length("payload") >= least_bytes
    pages = pages.withColumn("_digest", F.when(long, F.sha1("payload")))
    groups = pages.where("_digest is not null").groupBy(F.col("_digest").alias("_of"))
    held = groups.agg(F.max("record_id").alias("_holder"), F.count("*").alias("_n")).where("_n > 1")
    found = pages.join(held, F.col("_digest") == F.col("_of"), "left")
    return found.withColumn("refers_to", F.nullif("_holder", "record_id")).drop("_digest", "_of", "_holder", "_n")


def write(pages: DataFrame, prefix: str = "urn:page:", folder: str | None = None) -> DataFrame:
    """Writes a record for each page (``record_id, url, payload, refers_to``); returns ``path, n_bytes`` per file.

    Records are named ``prefix`` and the id. A page with ``refers_to`` becomes
    a revisit without payload. A null payload is an empty one, a null url
    leaves the header out, line ends in a url become spaces. Files go to
    ``folder`` or to a new one in the shared work folder. An empty table gives no file.
    """
    folder = folder or new_work_folder(pages.sparkSession, "warc")

    def write_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, stream, size = None, None, 0

        def close() -> pa.RecordBatch:
            stream.close()
            return pa.RecordBatch.from_pydict({"path": [path], "n_bytes": pa.array([size], pa.int64())})

        for row in (row for batch in batches for row in zip(*batch.columns, strict=True)):
            record_id, url, payload, refers_to = (value.as_py() for value in row)
            if stream is None:
                path, stream = new_file(folder, ".warc.gz")
            data = _record(f"{prefix}{record_id}", url, payload or b"", None if refers_to is None else f"{prefix}{refers_to}")
            stream.write(data)
            size += len(data)
            if size >= FILE_BYTES:
                yield close()
                stream, size = None, 0
        if stream is not None:
            yield close()

    columns = pages.select("record_id", "url", F.col("payload").cast("binary"), "refers_to")
    return materialize(columns.mapInArrow(write_rows, "path string, n_bytes long"), f"{folder}/files")


def _parsed(data: bytes) -> tuple | None:
    """The record in a decoded member, or None if it isn't one."""
    head, found, block = data.partition(b"\r\n\r\n")
    first, *lines = head.decode("utf-8", "replace").split("\r\n")
    if not found or not first.startswith("WARC/"):
        return None
    fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
    block = block[: int(fields.get("content-length", len(block)))]
    kind = fields.get("warc-type")
    payload = block.partition(b"\r\n\r\n")[2] if "http" in fields.get("content-type", "") else block
    names = [fields.get(k, "").strip("<>") or None for k in ("warc-record-id", "warc-refers-to")]
    digest = fields.get("warc-payload-digest", "").removeprefix("sha1:")
    digest = base64.b32decode(digest).hex() if len(digest) == 32 else digest.lower() or None
    return names[0], kind, fields.get("warc-target-uri"), names[1], digest, None if kind == "revisit" else payload


def records(stream, start: int, stop: int) -> Iterator[tuple]:
    """The records of a seekable stream whose first byte lies from ``start`` to before ``stop``."""
    stream.seek(start)
    at, data = start, b""  # data holds the bytes from ``at`` on

    def more() -> bool:
        nonlocal data
        got = stream.read(CHUNK)
        data += got
        return bool(got)

    while at < stop:
        found = data.find(MAGIC)
        if found < 0:
            at, data = at + max(0, len(data) - 2), data[-2:]
            if not more():
                return
            continue
        at, data = at + found, data[found:]
        if at >= stop:
            return
        unpacker, parts, fed = zlib.decompressobj(31), [], data
        try:
            while not unpacker.eof:
                parts.append(unpacker.decompress(fed))
                if len(parts) < 3 and not b"WARC/".startswith(b"".join(parts)[:5]):
                    raise zlib.error("not a record")
                fed = b"" if unpacker.eof else stream.read(CHUNK)
                if not fed and not unpacker.eof:
                    raise zlib.error("cut short")
            record = _parsed(b"".join(parts))
        except zlib.error:
            record = None
        if record is None:
            at, data = at + 1, data[1:]
            stream.seek(at + len(data))
            continue
        yield record
        data = unpacker.unused_data
        at = stream.tell() - len(data)


def read(files: DataFrame, split_bytes: int = 16 << 20) -> DataFrame:
    """The records of archives listed as ``path, n_bytes``, read in ranges of ``split_bytes``.

    Returns ``record_id, record_type, url, refers_to, digest`` (lower-case
    hex) and ``payload`` (null for revisits). Bytes that belong to no record,
    damaged members and a last member that is cut short are passed over.
    """

    def read_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [field.split()[0] for field in RECORD.split(", ")]
        kinds = [pa.string()] * 5 + [pa.binary()]
        rows, size = [], 0

        def out() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)

        for part in (part for batch in batches for part in batch.to_pylist()):
            system, path = storage(part["path"])
            with system.open_input_file(path) as stream:
                for record in records(stream, part["start"], min(part["start"] + split_bytes, part["n_bytes"])):
                    rows.append(record)
                    size += len(record[-1] or b"")
                    if size > 4 << 20 or len(rows) >= 5000:
                        yield out()
                        rows, size = [], 0
        if rows:
            yield out()

    starts = F.sequence(F.lit(0).cast("long"), F.greatest(F.col("n_bytes") - 1, F.lit(0)), F.lit(split_bytes).cast("long"))
    ranges = files.select("path", "n_bytes", F.explode(starts).alias("start"))
    return spread(ranges, "path", "start").mapInArrow(read_rows, RECORD)

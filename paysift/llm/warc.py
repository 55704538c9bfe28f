"""WARC archives: write pages with repeated payloads as revisits, and read archives in splits.

Every record is a gzip member of its own, so a reader can start anywhere: it
looks for the gzip magic, takes a place as a record's start only if it inflates
to a WARC header, and reads on from record to record. A task owns the records
that start in its byte range and reads the last one to its end.
"""

from __future__ import annotations

import base64
import re
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysift.operators.joins import BROADCAST_MAX_ROWS
from paysift.session import materialize, scratch_path, spread
from paysift.sources.tables import read_table

MAGIC = b"\x1f\x8b\x08"
SPLIT_BYTES = 32 << 20
CHUNK = 1 << 20
SALTS = 64
HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def open_store(path: str) -> tuple[FileSystem, str]:
    """The file system and the path in it, for a local path or a URI such as ``file:``, ``hdfs:`` or ``s3:``."""
    if re.match(r"[a-z][a-z0-9+.-]*:", path):
        return FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path))
    return FileSystem.from_uri(f"file://{path}")


def _record(page_id: int | None, url: str | None, payload: bytes, sha1: str, first: int | None, date: str) -> bytes:
    """One WARC record; a revisit of page ``first`` if that is given."""
    body = HTTP + payload if first is None else HTTP
    head = {
        "WARC-Type": "response" if first is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "", safe=";/?:@&=+$,#%[]!'()*~"),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(sha1)).decode()}",
        "Content-Type": "application/http; msgtype=response",
    }
    if first is not None:
        head |= {"WARC-Profile": SAME_PAYLOAD, "WARC-Refers-To": f"<urn:page:{first}>", "X-Payload-Length": str(len(payload))}
    head["Content-Length"] = str(len(body))
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items())
    return f"WARC/1.1\r\n{lines}\r\n".encode() + body + b"\r\n\r\n"


def _with_response(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Add ``sha1`` of the payload and ``first``, the page whose record a revisit refers to.

    Only payloads that occur more than once are joined back. When there are too
    many of these to broadcast, each is copied to several salts, so that the
    copies of a very common payload spread over tasks.
    """
    html = F.coalesce("html", F.lit(""))
    hashed = pages.select("page_id", "url", html.alias("html"), F.sha1(F.encode(html, "UTF-8")).alias("sha1"))
    repeated = materialize(
        hashed.where(F.octet_length("html") >= min_bytes)
        .groupBy("sha1")
        .agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n"))
        .where("n > 1 and first is not null")
        .select("sha1", "first")
    )
    if repeated.count() <= BROADCAST_MAX_ROWS:
        joined = hashed.join(F.broadcast(repeated), "sha1", "left")
    else:
        salt = F.pmod(F.xxhash64("page_id"), F.lit(SALTS))
        salted = repeated.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
        joined = hashed.withColumn("salt", salt).join(salted, ["sha1", "salt"], "left").drop("salt")
    return joined.withColumn("first", F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first")))


def write_archives(
    pages: DataFrame, folder: str, min_bytes: int = 0, date: str = "2000-01-01T00:00:00Z"
) -> DataFrame:
    """Write one WARC record per row of ``page_id, url, html`` into ``folder``; returns ``path, bytes`` per file.

    Of equal payloads of at least ``min_bytes`` bytes, the one with the smallest
    page id is written as a response and the others as revisits of it. A null
    html is an empty payload. Rows that repeat the id of a response are
    responses too, and a null id never is the one others refer to. Each task
    attempt writes a file under a new name, and only files of finished tasks are
    in the returned list, so a lost executor leaves no half-written archive in it.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = open_store(folder)
        path = f"{base}/{uuid.uuid4().hex}.warc.gz"
        store.create_dir(base, recursive=True)
        size = 0
        with store.open_output_stream(path, compression=None) as out:
            for batch in batches:
                columns = (batch.column(c) for c in ("page_id", "url", "html", "sha1", "first"))
                for page_id, url, html, sha1, first in zip(*columns, strict=True):
                    first = first.as_py()
                    record = _record(page_id.as_py(), url.as_py(), html.as_py().encode(), sha1.as_py(), first, date)
                    packer = zlib.compressobj(wbits=31)
                    member = packer.compress(record) + packer.flush()
                    out.write(member)
                    size += len(member)
        yield pa.RecordBatch.from_pydict({"path": [path.rpartition("/")[2]], "bytes": pa.array([size], pa.int64())})

    written = _with_response(spread(pages.select("page_id", "url", "html")), min_bytes)
    columns = written.select("page_id", "url", "html", "sha1", "first")
    files = materialize(columns.mapInArrow(write, "path string, bytes long"))
    return files.where("bytes > 0").select(F.concat(F.lit(folder.rstrip("/") + "/"), "path").alias("path"), "bytes")


def _inflate(file, start: int, most: int = -1) -> tuple[bytes, int]:
    """Inflate the gzip member at ``start``, or its first ``most`` bytes; also where the next one begins."""
    unpacker, out, read = zlib.decompressobj(wbits=31), [], start
    file.seek(start)
    while not unpacker.eof:
        data = file.read(CHUNK if most < 0 else 1024)
        if not data:
            raise EOFError("a record is cut off")
        read += len(data)
        out.append(unpacker.decompress(data, max(most, 0)))
        if 0 <= most <= sum(map(len, out)):
            break
    return b"".join(out), read - len(unpacker.unused_data)


def _is_record(file, start: int) -> bool:
    try:
        return _inflate(file, start, 7)[0].startswith(b"WARC/1.")
    except (zlib.error, EOFError):
        return False


def first_record(file, start: int, end: int) -> int | None:
    """Where the first record that starts in ``[start, end)`` begins."""
    while start < end:
        file.seek(start)
        data = file.read(min(CHUNK, end - start) + len(MAGIC) - 1)
        at = data.find(MAGIC)
        while at >= 0:
            if _is_record(file, start + at):
                return start + at
            at = data.find(MAGIC, at + 1)
        start += CHUNK
    return None


def records(file, start: int, end: int) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and body of every record that starts in ``[start, end)``."""
    end = min(end, file.size())
    at = first_record(file, start, end)
    while at is not None and at < end:
        data, at = _inflate(file, at)
        head, _, rest = data.partition(b"\r\n\r\n")
        fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        yield fields, rest[: int(fields["Content-Length"])]


def _page(reference: str | None) -> int | None:
    number = re.fullmatch(r"<urn:page:(-?\d+)>", reference or "")
    return int(number[1]) if number else None


def read_archives(files: DataFrame, split_bytes: int = SPLIT_BYTES, keep_payload: bool = True) -> DataFrame:
    """Read the records of the WARC files listed as ``path, bytes``, in splits of ``split_bytes``.

    Returns ``page_id, url, record_type, refers_to, payload_bytes, payload_digest``
    and, with ``keep_payload``, ``payload`` (null for revisits). Size and digest
    of a response are taken from the payload itself, those of a revisit from its
    header. Any split size gives the same records.
    """
    ranges = files.select(
        "path", F.explode(F.sequence(F.lit(0).cast("long"), F.col("bytes") - 1, F.lit(split_bytes).cast("long"))).alias("start")
    )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from hashlib import sha1

        schema = pa.schema(
            {"page_id": pa.int64(), "url": pa.string(), "record_type": pa.string(), "refers_to": pa.int64(),
             "payload_bytes": pa.int64(), "payload_digest": pa.string()}
            | ({"payload": pa.binary()} if keep_payload else {})
        )
        for batch in batches:
            for path, start in zip(batch.column("path").to_pylist(), batch.column("start").to_pylist(), strict=True):
                store, inner = open_store(path)
                rows, held = [], 0
                with store.open_input_file(inner) as file:
                    for fields, body in records(file, start, start + split_bytes):
                        row = {
                            "page_id": _page(fields["WARC-Record-ID"]),
                            "url": fields["WARC-Target-URI"],
                            "record_type": fields["WARC-Type"],
                            "refers_to": _page(fields.get("WARC-Refers-To")),
                        }
                        if row["record_type"] == "revisit":
                            size = int(fields["X-Payload-Length"])
                            digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
                        else:
                            payload = body.partition(b"\r\n\r\n")[2]
                            size, digest = len(payload), base64.b32encode(sha1(payload).digest()).decode()
                            row["payload"] = payload
                            held += size if keep_payload else 0
                        rows.append(row | {"payload_bytes": size, "payload_digest": digest})
                        if len(rows) >= 10_000 or held >= 16 * CHUNK:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema)

    schema = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string"
    splits = materialize(ranges)
    n = max(1, min(splits.count(), 10_000))
    return splits.repartition(n, "path", "start").mapInArrow(read, schema + ", payload binary" * keep_payload)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as WARC archives in the shared folder and read them back."""
    files = write_archives(read_table(spark, data_dir, "pages"), scratch_path(spark, "warc"))
    return read_archives(files, keep_payload=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )

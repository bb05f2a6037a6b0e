"""Web archives in the ``.warc.zst`` format: written and read record by record.

An archive starts with a skippable Zstandard frame that holds the compression
dictionary, which may itself be compressed; every record is a frame of its own.
Pages with equal payloads are stored once: the first is a ``response``, the others
are ``revisit`` records that refer to it. Archives of other crawlers can be read
too, with records of any type.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from canasta.llm.batches import map_batches

DICTIONARY_MAGIC = 0x184D2A5D
DICTIONARY_BYTES = 64 << 10
# Pages used to train the dictionary, at most, and how much of each.
SAMPLE_PAGES = 500
SAMPLE_CHARS = 8192
# An archive is closed once it holds this much.
ARCHIVE_BYTES = 256 << 20
_READ_BYTES = 1 << 20
# Archives are read one to a task, or several if there are more than this.
READ_TASKS = 20_000

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def train_dictionary(pages: DataFrame) -> bytes:
    """A compression dictionary from a bounded sample; empty if there is too little text to train one."""
    sample = pages.where("html <> ''").select(F.substring("html", 1, SAMPLE_CHARS).alias("html")).limit(SAMPLE_PAGES).collect()
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, [row.html.encode() for row in sample]).as_bytes()
    except zstandard.ZstdError:
        return b""


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record with its HTTP response; a revisit has the headers but not the payload."""
    revisit = refers_to is not None
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    headers = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "urn:page:unknown", safe=":/?#[]@!$&'()*+,;=%-._~"),
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
    }
    if revisit:
        headers |= {"WARC-Profile": PROFILE, "WARC-Refers-To": f"<urn:page:{refers_to}>"}
    else:
        block += payload
    lines = "".join(f"{k}: {v}\r\n" for k, v in (headers | {"Content-Length": str(len(block))}).items())
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def frames(archive: BinaryIO) -> Iterator[bytes]:
    """The content of each frame after the dictionary frame, one at a time."""
    data = archive.read(8)
    dictionary = None
    if len(data) == 8 and struct.unpack("<I", data[:4])[0] == DICTIONARY_MAGIC:
        size = struct.unpack("<I", data[4:])[0]
        content = archive.read(size)
        if len(content) != size:
            raise ValueError("the dictionary frame is cut short")
        if content.startswith(zstandard.FRAME_HEADER):
            content = zstandard.ZstdDecompressor().decompressobj().decompress(content)
        dictionary, data = zstandard.ZstdCompressionDict(content), b""
    reader = zstandard.ZstdDecompressor(dict_data=dictionary)
    while data or (data := archive.read(_READ_BYTES)):
        frame, parts = reader.decompressobj(), []
        while not frame.eof:
            if not data and not (data := archive.read(_READ_BYTES)):
                raise ValueError("the last frame is cut short")
            parts.append(frame.decompress(data))
            data = b"" if not frame.eof else frame.unused_data
        yield b"".join(parts)


class Record(NamedTuple):
    headers: dict[str, str]  # by name in lower case
    size: int | None  # of the payload; None for a revisit that does not tell
    payload: bytes | None  # without transfer encoding; None for a revisit
    encoding: str  # how the payload itself is compressed; empty if it is not

    @property
    def text(self) -> str | None:
        """The payload as UTF-8 text; None if there is none or its compression is neither gzip nor absent."""
        if self.payload is None or self.encoding not in ("", "identity", "gzip", "x-gzip"):
            return None
        packed = self.encoding.endswith("gzip")
        return (zlib.decompressobj(31).decompress(self.payload) if packed else self.payload).decode(errors="replace")


MANDATORY = {"warc-type", "warc-record-id", "warc-date", "content-length"}


def parse(content: bytes) -> Record:
    """A record of any type; raises ValueError if its lengths or digests disagree with its content.

    The payload is the body of an HTTP message, or else the whole block.
    """
    head, gap, rest = content.partition(b"\r\n\r\n")
    version, _, lines = head.decode(errors="replace").partition("\r\n")
    headers = _fields(lines)
    if not gap or not version.startswith("WARC/1.") or not MANDATORY <= set(headers):
        raise ValueError("not a WARC record, or one without its mandatory headers")
    name, length = headers["warc-record-id"], int(headers["content-length"])
    if len(rest) != length + 4 or rest[length:] != b"\r\n\r\n":
        raise ValueError(f"{name}: the content is not as long as its header says")
    http, body = {}, rest[:length]
    if not _has_digest(headers.get("warc-block-digest"), body):
        raise ValueError(f"{name}: the content does not match its digest")
    if headers.get("content-type", "").lower().startswith("application/http"):
        start, _, body = body.partition(b"\r\n\r\n")
        http = _fields(start.decode("latin-1").partition("\r\n")[2])
    size = int(http["content-length"]) if http.get("content-length", "").isdecimal() else None
    if headers["warc-type"] == "revisit":
        return Record(headers, size, None, "")
    payload = body
    if http.get("transfer-encoding", "").lower() == "chunked":
        payload, size = _joined_chunks(body), None
    if "warc-truncated" not in headers:
        # Crawlers differ in whether the digest is that of the chunks or of what they hold.
        digest = headers.get("warc-payload-digest")
        if size not in (None, len(payload)) or not (_has_digest(digest, payload) or _has_digest(digest, body)):
            raise ValueError(f"{name}: the payload does not match its length or digest")
    return Record(headers, len(payload), payload, http.get("content-encoding", "").lower())


def _fields(lines: str) -> dict[str, str]:
    """Header fields by name in lower case; a line that starts with white space continues the one before."""
    pairs = (line.partition(":") for line in re.sub(r"\r\n[ \t]+", " ", lines).split("\r\n"))
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def _has_digest(label: str | None, content: bytes) -> bool:
    """Whether ``label`` (algorithm:value, in base 32 or 16) fits; so does none, or one of an unknown algorithm."""
    algorithm, _, value = (label or "").partition(":")
    algorithm = algorithm.lower().replace("-", "")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return True
    digest = hashlib.new(algorithm, content).digest()
    return value.lower() == digest.hex() or value.upper().rstrip("=") == base64.b32encode(digest).decode().rstrip("=")


def _joined_chunks(body: bytes) -> bytes:
    """What the chunks of an HTTP body hold; a body that is not in chunks, in spite of its header, as it is."""
    parts, at = [], 0
    while found := re.compile(rb"([0-9A-Fa-f]+)[^\r\n]*\r\n").match(body, at):
        size = int(found[1], 16)
        if not size:
            return b"".join(parts)
        parts.append(body[found.end() : found.end() + size])
        at = found.end() + size + 2
    return body


def _open(folder: str) -> tuple[fs.FileSystem, str]:
    scheme, _, path = folder.partition(":")
    return fs.FileSystem.from_uri(f"file://{path}" if scheme == "file" and not path.startswith("//") else folder)


def write_archives(pages: DataFrame, folder: str, date: str, revisit_from: int = 0) -> DataFrame:
    """Write ``pages`` (page_id, url, html) as archives below ``folder``, on storage that all executors share.

    Returns (path, records): the finished archives. Of pages with equal payloads of
    at least ``revisit_from`` bytes, the one with the smallest id is the response.
    NULL html is an empty payload, a NULL url becomes ``urn:page:unknown``; repeated
    rows give repeated records, and a page without id is never referred to.
    A task that is run again writes new files, and only those of its last run are listed.
    """
    spark = pages.sparkSession
    dictionary = spark.sparkContext.broadcast(train_dictionary(pages))
    html = F.coalesce("html", F.lit(""))
    stored = pages.select("page_id", "url", html.alias("html"), F.sha1(html.cast("binary")).alias("digest"))
    first = stored.where(F.octet_length("html") >= revisit_from).groupBy("digest").agg(F.min("page_id").alias("first"))
    records = stored.join(first.hint("merge"), "digest", "left").select(
        "page_id", "url", "html", F.when(~F.col("first").eqNullSafe(F.col("page_id")), F.col("first")).alias("refers_to")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, base = _open(folder)
        files.create_dir(base, recursive=True)
        content = dictionary.value
        packer = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(content) if content else None)
        out, name, written = None, "", 0
        for batch in batches:
            for page_id, url, text, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                if out is None:
                    name, written = f"{uuid.uuid4().hex}.warc.zst", 0
                    out = files.open_output_stream(f"{base}/{name}", compression=None)
                    if content:
                        out.write(struct.pack("<II", DICTIONARY_MAGIC, len(content)) + content)
                out.write(packer.compress(record(page_id, url, text.encode(), refers_to, date)))
                written += 1
                if out.tell() >= ARCHIVE_BYTES:
                    out.close()
                    out = None
                    yield _listed(folder, name, written)
        if out is not None:
            out.close()
            yield _listed(folder, name, written)

    map_batches(records, run, "path string, records long").write.parquet(f"{folder}/finished")
    return spark.read.parquet(f"{folder}/finished")


def _listed(folder: str, name: str, records: int) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "records": [records]})


READ = pa.schema([
    ("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()),
    ("refers_to", pa.int64()), ("record_id", pa.string()), ("refers_to_id", pa.string()), ("url", pa.string()), ("html", pa.string()),
])


def _row(record: Record) -> dict:
    get = record.headers.get
    page = lambda name: int(found[1]) if (found := re.fullmatch(r"<urn:page:(-?\d+)>", get(name, ""))) else None
    stated = get("warc-payload-digest", "")
    return {
        "page_id": page("warc-record-id"), "payload_bytes": record.size,
        "payload_digest": stated.partition(":")[2] or None if record.payload is None else payload_digest(record.payload),
        "record_type": get("warc-type"), "refers_to": page("warc-refers-to"),
        "record_id": get("warc-record-id"), "refers_to_id": get("warc-refers-to"),
        "url": get("warc-target-uri", "").strip("<>") or None, "html": record.text,
    }


def read_archives(archives: DataFrame) -> DataFrame:
    """One row per record of ``archives`` (path), of whatever type, each validated.

    ``html`` is the payload as text, NULL for revisits. ``page_id`` and ``refers_to``
    are NULL for records that ``write_archives`` did not write; ``record_id`` and
    ``refers_to_id`` name those.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for batch in batches:
            for path in batch.column(0).to_pylist():
                files, place = _open(path)
                with files.open_input_stream(place, compression=None) as archive:
                    for content in frames(archive):
                        rows.append(_row(parse(content)))
                        size += len(content)
                        if size >= _READ_BYTES:
                            yield pa.RecordBatch.from_pylist(rows, READ)
                            rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, READ)

    # A stated number of partitions is kept, whereas Spark would merge partitions as small as a few paths into one task.
    tasks = min(max(archives.count(), 1), READ_TASKS)
    return map_batches(archives.select("path").repartition(tasks), run, from_arrow_schema(READ))

"""Web archives: writing, normalising and reading WARC files.

Archives often arrive as one gzip stream over a whole file, which can only be
read from the start. The normaliser inflates such a stream once, rewrites every
record as a gzip member of its own and writes an index of offsets beside it, so
that any record can then be read alone.
"""

from __future__ import annotations

import base64
import hashlib
import io
import json
import zlib
from collections.abc import Iterable, Iterator

import pandas as pd
import pyarrow.fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellwatch.llm.storage import Scratch, stored
from cellwatch.session import run_folder

CHUNK = 1 << 20
GZIP = 31  # zlib's window setting for a gzip header
LEVEL = 3
WRITTEN_AT = "2024-01-01T00:00:00Z"


def payload_digest(payload: bytes) -> str:
    """SHA-1 in base 32, as WARC headers carry it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def format_record(url: str | None, record_id: str, payload: bytes, refers_to: str | None = None) -> bytes:
    """One WARC record around an HTTP response.

    With ``refers_to`` it is a revisit: the HTTP headers alone, the payload being
    that of the record named.
    """
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to else http + payload
    target = "".join(c if c.isprintable() else f"%{ord(c):02X}" for c in url or "")
    fields = [
        ("WARC-Type", "revisit" if refers_to else "response"),
        ("WARC-Record-ID", f"<{record_id}>"),
        ("WARC-Date", WRITTEN_AT),
        ("WARC-Target-URI", target),
        ("WARC-Payload-Digest", f"sha1:{payload_digest(payload)}"),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", str(len(block))),
    ]
    if refers_to:
        fields[3:3] = [
            ("WARC-Refers-To", f"<{refers_to}>"),
            ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        ]
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def inflate(stream: io.RawIOBase) -> Iterator[bytes]:
    """The content of a gzip stream, whatever its number of members, piece by piece."""
    member = zlib.decompressobj(GZIP)
    while data := stream.read(CHUNK):
        while data:
            if member.eof:
                member = zlib.decompressobj(GZIP)
            piece = member.decompress(data, CHUNK)
            yield piece
            data = member.unused_data if member.eof else member.unconsumed_tail
    while not member.eof and (piece := member.decompress(member.unconsumed_tail, CHUNK)):
        yield piece


def parse_head(head: bytes) -> dict[str, str]:
    """Header fields by lower-case name."""
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines) if k.strip()}


def split_records(pieces: Iterable[bytes]) -> Iterator[bytes]:
    """The records of an inflated stream; at most one record and one piece are held."""
    held, pieces = bytearray(), iter(pieces)

    def fill(size: int) -> bool:
        while len(held) < size:
            piece = next(pieces, None)
            if piece is None:
                return False
            held.extend(piece)
        return True

    while fill(1):
        searched = 0
        while (end := held.find(b"\r\n\r\n", max(0, searched - 3))) < 0:
            searched = len(held)
            if not fill(len(held) + 1):
                raise ValueError("the archive ends within a record's header")
        size = end + 4 + int(parse_head(bytes(held[:end]))["content-length"]) + 4
        if not fill(size):
            raise ValueError("the archive ends within a record")
        yield bytes(held[:size])
        del held[:size]


def deflate(record: bytes) -> bytes:
    """A gzip member of its own for one record."""
    member = zlib.compressobj(LEVEL, zlib.DEFLATED, GZIP)
    return member.compress(record) + member.flush()


def _open(uri: str, mode: str):
    system, path = pafs.FileSystem.from_uri(uri)
    if mode == "w":
        system.create_dir(path.rpartition("/")[0], recursive=True)
        return system.open_output_stream(path, compression=None)
    return system.open_input_file(path)


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write pages to WARC files under ``folder``, one gzip stream per partition.

    Of pages with equal payloads the one with the smallest page_id (nulls last) is
    stored as a response; the others become revisits that refer to it. A null html
    is an empty payload. Returns the files written (column ``archive``). A task
    that runs again writes a file of its own, and only files of finished tasks are
    returned.
    """
    numbered = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"), F.monotonically_increasing_id().alias("row_key"))
    # Stored once: numbers given anew could fall to other rows when the input is split differently.
    scratch = Scratch()
    rows = scratch.store(numbered, "numbered-pages").withColumn("digest", F.sha1(F.encode("html", "UTF-8")))
    order = F.struct(F.col("page_id").isNull().alias("none"), "page_id", "row_key")
    repeated = rows.groupBy("digest").agg(F.min(order).alias("first"), F.count("*").alias("n")).where("n > 1")
    repeated = stored(repeated.select("digest", "first.page_id", "first.row_key"), "repeated-payloads").toDF(
        "digest", "first_page", "first_key"
    )
    # Stored first, so that Spark knows the table's size and ships it only if it is small.
    # Numbers go to Python as text: beside nulls they would become floats there.
    ids = [F.col(c).cast("string").alias(c) for c in ("page_id", "row_key", "first_page", "first_key")]
    records = rows.join(repeated, "digest", "left").select("url", "html", *ids)

    def write(batches: Iterable[pd.DataFrame]) -> Iterable[pd.DataFrame]:
        task = TaskContext.get()
        uri = f"{folder}/raw/part-{task.partitionId():05d}-{task.taskAttemptId()}.warc.gz"
        out, stream, n = None, zlib.compressobj(LEVEL, zlib.DEFLATED, GZIP), 0
        for batch in batches:
            for url, html, page, key, first_page, first_key in zip(*(batch[c].array for c in batch), strict=True):
                out = out or _open(uri, "w")
                name = "urn:page:{}:{}".format
                refers = None if pd.isna(first_key) or first_key == key else name(_id(first_page), first_key)
                out.write(stream.compress(format_record(url, name(_id(page), key), html.encode(), refers)))
                n += 1
        if out:
            out.write(stream.flush())
            out.close()
            yield pd.DataFrame({"archive": [uri], "records": [n]})

    archives = stored(records.mapInPandas(write, "archive string, records long"), "archives")
    scratch.drop()
    return archives


def _id(page_id: str | None) -> str:
    return "" if pd.isna(page_id) else page_id


def normalise_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Rewrite archives so that each record is a gzip member of its own.

    Takes the files in column ``archive``, whatever their gzip layout. Beside each
    new file lies an index, ``.idx``: a JSON line for every record with its offset,
    length, type and id. Returns the files written (``archive``, ``index``).
    """

    def rewrite(batches: Iterable[pd.DataFrame]) -> Iterable[pd.DataFrame]:
        attempt = TaskContext.get().taskAttemptId()
        for uri in (u for batch in batches for u in batch["archive"]):
            name = uri.rpartition("/")[2].removesuffix(".warc.gz")
            to = f"{folder}/members/{name}-{attempt}.warc.gz"
            offset = 0
            with _open(uri, "r") as source, _open(to, "w") as out, _open(f"{to}.idx", "w") as index:
                for record in split_records(inflate(source)):
                    head = parse_head(record[: record.index(b"\r\n\r\n")])
                    member = deflate(record)
                    out.write(member)
                    line = {"offset": offset, "length": len(member), "type": head["warc-type"], "id": head["warc-record-id"]}
                    index.write(json.dumps(line).encode() + b"\n")
                    offset += len(member)
            yield pd.DataFrame({"archive": [to], "index": [f"{to}.idx"]})

    files = archives.select("archive").repartition(max(1, archives.count()), "archive")
    return stored(files.mapInPandas(rewrite, "archive string, index string"), "members")


def read_archives(archives: DataFrame) -> DataFrame:
    """Read every record that the indexes of normalised archives list.

    Returns record_id, url, record_type, refers_to (ids as in the archive),
    payload_bytes, payload_digest and payload (null for revisits, whose length and
    digest are those of the full payload).
    """

    def read(batches: Iterable[pd.DataFrame]) -> Iterable[pd.DataFrame]:
        for batch in batches:
            for uri, index in zip(batch["archive"], batch["index"], strict=True):
                with _open(index, "r") as lines:
                    entries = [json.loads(line) for line in lines.read().splitlines()]
                with _open(uri, "r") as source:
                    for at in range(0, len(entries), 64):
                        yield pd.DataFrame([_read_member(source, e) for e in entries[at : at + 64]])

    kind = (
        "record_id string, url string, record_type string, refers_to string, payload_bytes long, "
        "payload_digest string, payload binary"
    )
    return archives.repartition(max(1, archives.count()), "archive").mapInPandas(read, kind)


def _read_member(source, entry: dict) -> dict:
    source.seek(entry["offset"])
    record = zlib.decompress(source.read(entry["length"]), GZIP)
    end = record.index(b"\r\n\r\n")
    head, block = parse_head(record[:end]), record[end + 4 : -4]
    http, _, payload = block.partition(b"\r\n\r\n")
    revisit = head["warc-type"] == "revisit"
    digest = head["warc-payload-digest"].removeprefix("sha1:")
    if not revisit and payload_digest(payload) != digest:
        raise ValueError(f"{head['warc-record-id']}: the payload doesn't match its digest")
    return {
        "record_id": head["warc-record-id"].strip("<>"),
        "url": head["warc-target-uri"],
        "record_type": head["warc-type"],
        "refers_to": head.get("warc-refers-to", "").strip("<>") or None,
        "payload_bytes": int(parse_head(http)["content-length"]),
        "payload_digest": digest,
        "payload": None if revisit else payload,
    }


def archive_round_trip(pages: DataFrame) -> DataFrame:
    """Write pages as web archives, normalise these, and report the records read back.

    Returns page_id, payload_bytes, payload_digest, record_type (response or
    revisit) and refers_to (for revisits the page_id of the response), one row per
    row of ``pages``. Other columns are ignored.
    """
    folder = run_folder(pages.sparkSession, "warc")
    if "://" not in folder and not folder.startswith("/"):
        raise ValueError("spark.checkpoint.dir must be an absolute path or a URI")
    records = read_archives(normalise_archives(write_archives(pages, folder), folder))
    page = "try_cast(split({}, ':')[2] as bigint)".format
    return records.select(
        F.expr(page("record_id")).alias("page_id"), "payload_bytes", "payload_digest", "record_type", F.expr(page("refers_to")).alias("refers_to")
    )

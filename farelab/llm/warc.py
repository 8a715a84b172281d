"""WARC archives in seekable Zstandard bundles.

A bundle is a file of independent Zstandard frames, each with the records of
about a megabyte, and ends in a seek table: a skippable frame that lists the
sizes of all others. Any Zstandard reader can unpack the whole file, while an
index of records (bundle, frame, place in the frame) lets a reader fetch one
record by unpacking one frame.

Bundles are written by tasks under names that no other attempt uses. The index
that Spark commits names only the bundles of attempts that succeeded, so a
repeated or lost task leaves at most an unused file behind.
"""

from __future__ import annotations

import hashlib
import struct
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime

import pandas as pd
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelab.llm.store import stored

#: Bytes of records in a frame and of frames in a bundle, roughly: a record is never split.
FRAME_BYTES, BUNDLE_BYTES = 1 << 20, 1 << 28
#: Frames that a task reads.
TASK_FRAMES = 32
#: Payloads below this many bytes are stored again rather than referred to.
REVISIT_BYTES = 100

_SKIPPABLE_MAGIC, _SEEKABLE_MAGIC = 0x184D2A5E, 0x8F92EAB1
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX_SCHEMA = (
    "record_id long, bundle string, frame int, frame_start long, frame_bytes long, record_start long, record_bytes long"
)


def http_response(payload: bytes) -> bytes:
    """A page as a server would send it; pages come without the head that they were sent with."""
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    return head.encode("ascii") + payload


def warc_record(
    record_id: int, url: str | None, payload: bytes, length: int, digest: str, refers_to: int | None, date: str
) -> bytes:
    """A response record, or a revisit record with an empty block if `refers_to` is given."""
    block = http_response(payload) if refers_to is None else b""
    head = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:record:{record_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": " ".join((url or "").split()),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "X-Payload-Length": str(length),
    }
    if refers_to is not None:
        head |= {"WARC-Refers-To": f"<urn:record:{refers_to}>", "WARC-Profile": _PROFILE}
    head |= {"Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    lines = "".join(f"{name}: {value}\r\n" for name, value in head.items())
    return b"WARC/1.1\r\n" + lines.encode("utf-8", "replace") + b"\r\n" + block + b"\r\n\r\n"


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """The header fields and the payload of one record."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8").split("\r\n")[1:])
    return fields, rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")[2]


def seek_table(frames: list[tuple[int, int]]) -> bytes:
    """The skippable frame that lists the packed and unpacked size of every frame."""
    body = b"".join(struct.pack("<II", *sizes) for sizes in frames)
    body += struct.pack("<IBI", len(frames), 0, _SEEKABLE_MAGIC)
    return struct.pack("<II", _SKIPPABLE_MAGIC, len(body)) + body


def read_seek_table(source) -> list[tuple[int, int]]:
    """The start and packed size of every frame of a bundle, from an open file."""
    end = source.seek(0, 2)
    source.seek(end - 9)
    count, _, magic = struct.unpack("<IBI", source.read(9))
    if magic != _SEEKABLE_MAGIC:
        raise ValueError("no seek table at the end of the file")
    source.seek(end - 9 - 8 * count)
    sizes = [packed for packed, _ in struct.iter_unpack("<II", source.read(8 * count))]
    starts = [0]
    for packed in sizes:
        starts.append(starts[-1] + packed)
    return list(zip(starts, sizes))


class BundleWriter:
    """Writes records to one bundle and keeps the index of what it wrote."""

    def __init__(self, folder: str, frame_bytes: int) -> None:
        store, path = _file_system(folder)
        store.create_dir(path, recursive=True)
        name = f"{uuid.uuid4().hex}.warc.zst"
        self.bundle, self.frame_bytes = f"{folder}/{name}", frame_bytes
        self.out = store.open_output_stream(f"{path}/{name}", compression=None)
        self.packer = zstandard.ZstdCompressor(level=3, write_content_size=True)
        self.frames: list[tuple[int, int]] = []
        self.size = self.held = 0
        self.records: list[tuple[int, bytes]] = []

    def add(self, record_id: int, record: bytes) -> pd.DataFrame | None:
        self.records.append((record_id, record))
        self.held += len(record)
        return self.end_frame() if self.held >= self.frame_bytes else None

    def end_frame(self) -> pd.DataFrame:
        """Write the records held as a frame; returns their index rows."""
        packed = self.packer.compress(b"".join(r for _, r in self.records))
        self.out.write(packed)
        rows, at = [], 0
        for record_id, record in self.records:
            rows.append((record_id, self.bundle, len(self.frames), self.size, len(packed), at, len(record)))
            at += len(record)
        self.frames.append((len(packed), at))
        self.size, self.held, self.records = self.size + len(packed), 0, []
        return pd.DataFrame(rows, columns=[c.split()[0] for c in INDEX_SCHEMA.split(", ")])

    def close(self) -> pd.DataFrame | None:
        rows = self.end_frame() if self.records else None
        self.out.write(seek_table(self.frames))
        self.out.close()
        return rows


def _file_system(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path) if "://" in path or path.startswith("file:") else (fs.LocalFileSystem(), path)


def with_revisits(pages: DataFrame, least: int = REVISIT_BYTES) -> DataFrame:
    """Add payload, payload_bytes, payload_digest and refers_to to pages.

    Of pages with equal payloads of at least `least` bytes, all but the one
    with the smallest page_id refer to that one.
    """
    pages = pages.withColumn("payload", F.coalesce(F.col("html"), F.lit("")).cast("binary"))
    pages = pages.withColumn("payload_digest", F.sha2("payload", 256)).withColumn(
        "payload_bytes", F.octet_length("payload").cast("long")
    )
    repeated = (
        pages.where(F.col("payload_bytes") >= least)
        .groupBy("payload_digest")
        .agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n"))
        .where("n > 1")
    )
    return pages.join(
        stored(repeated.select("payload_digest", "refers_to"), "repeated_payloads"), "payload_digest", "left"
    ).withColumn("refers_to", F.when(F.col("page_id") != F.col("refers_to"), F.col("refers_to")))


def write_archives(
    pages: DataFrame,
    folder: str,
    frame_bytes: int = FRAME_BYTES,
    bundle_bytes: int = BUNDLE_BYTES,
    captured: datetime | None = None,
) -> DataFrame:
    """Write a WARC record for every page to bundles in `folder`; returns the index of records.

    Takes page_id (long), url and html (null: empty); other columns are
    ignored. `folder` must be one that all executors share. Pages with equal
    payloads are stored once, see `with_revisits`. Repeated rows with one
    page_id each get a response record. An empty table writes no bundle.
    `captured` is when the pages were fetched, by default now.
    """
    date = (captured or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        writer = None
        for batch in batches:
            for page_id, url, payload, length, digest, refers_to in zip(*(batch[c] for c in names)):
                writer = writer or BundleWriter(folder, frame_bytes)
                refers_to = None if pd.isna(refers_to) else int(refers_to)
                record = warc_record(page_id, url, payload or b"", length, digest, refers_to, date)
                if (rows := writer.add(page_id, record)) is not None:
                    yield rows
                if writer.size >= bundle_bytes:
                    if (rows := writer.close()) is not None:
                        yield rows
                    writer = None
        if writer and (rows := writer.close()) is not None:
            yield rows

    names = ["page_id", "url", "payload", "payload_bytes", "payload_digest", "refers_to"]
    ready = with_revisits(pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html"))
    body = F.when(F.col("refers_to").isNull(), F.col("payload")).alias("payload")
    slim = ready.select("page_id", "url", body, "payload_bytes", "payload_digest", "refers_to")
    return stored(slim.mapInPandas(write, INDEX_SCHEMA), "archive_index")


def read_archives(index: DataFrame, with_payload: bool = True) -> DataFrame:
    """Read the records of an index back, unpacking each frame once.

    Returns record_id, url, record_type, payload (null for a revisit,
    or if `with_payload` is false),
    payload_bytes and payload_digest (both computed from the payload of a
    response and checked against its header) and refers_to.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        unpacker = zstandard.ZstdDecompressor()
        for batch in batches:
            for bundle, frame_start, frame_bytes, records in batch.itertuples(index=False, name=None):
                store, path = _file_system(bundle)
                with store.open_input_file(path) as source:
                    source.seek(frame_start)
                    frame = unpacker.decompress(source.read(frame_bytes))
                rows = []
                for r in records:
                    fields, payload = parse_record(frame[r["record_start"] : r["record_start"] + r["record_bytes"]])
                    length, digest = int(fields["X-Payload-Length"]), fields["WARC-Payload-Digest"][7:]
                    kind, refers_to = fields["WARC-Type"], fields.get("WARC-Refers-To")
                    if kind == "response" and (length, digest) != (len(payload), hashlib.sha256(payload).hexdigest()):
                        raise ValueError(f"record {r['record_id']} of {bundle} is damaged")
                    rows.append(
                        (
                            r["record_id"],
                            fields["WARC-Target-URI"],
                            kind,
                            payload if with_payload and kind == "response" else None,
                            length,
                            digest,
                            refers_to and int(refers_to[12:-1]),
                        )
                    )
                names = ["record_id", "url", "record_type", "payload", "payload_bytes", "payload_digest", "refers_to"]
                found = pd.DataFrame(rows, columns=names)
                yield found.assign(refers_to=found["refers_to"].astype("Int64"))

    frames = index.groupBy("bundle", "frame_start", "frame_bytes").agg(
        F.collect_list(F.struct("record_id", "record_start", "record_bytes")).alias("records")
    )
    # A frame's row is small but stands for a megabyte, so the number of frames decides on the tasks.
    tasks = max(1, index.select("bundle", "frame_start").distinct().count() // TASK_FRAMES)
    return frames.repartition(tasks, "bundle", "frame_start").mapInPandas(
        read,
        "record_id long, url string, record_type string, payload binary, payload_bytes long, "
        "payload_digest string, refers_to long",
    )


def read_record(index: DataFrame, record_id: int) -> DataFrame:
    """One record, by unpacking only its frame."""
    return read_archives(index.where(F.col("record_id") == record_id))


def list_frames(spark: SparkSession, bundle: str) -> DataFrame:
    """The frames of a bundle by its own seek table, for use without the index."""
    store, path = _file_system(bundle)
    with store.open_input_file(path) as source:
        frames = read_seek_table(source)
    return spark.createDataFrame([(bundle, *f) for f in frames], "bundle string, frame_start long, frame_bytes long")

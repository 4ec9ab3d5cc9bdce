"""Web archives as seekable Zstandard bundles.

Each task packs its WARC records into frames that are compressed one by one, and
ends the bundle with a seek table in a skippable frame, so any Zstandard reader
still sees plain WARC. An index maps each record to its bundle, its frame and
its offset within the frame: one record costs one frame to read.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pandas as pd
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopscope.llm.text import read_table
from shopscope.session import new_work_dir, write_once

# Numbers of the seekable format: a skippable frame, and the mark at its end.
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

INDEX_SCHEMA = "record_id string, bundle string, frame int, offset int, length int"


def _record(row, captured: str) -> bytes:
    """One WARC record; a revisit holds the HTTP header but no payload."""
    name = lambda value: f"<urn:page:{quote(str(value), safe='')}>"
    payload = b"" if row.is_revisit else (row.payload or "").encode("utf-8", "surrogatepass")
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row.payload_bytes}\r\n\r\n"
    block = http.encode() + payload
    fields = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if row.is_revisit else 'response'}",
        f"WARC-Record-ID: {name(row.record_id)}",
        f"WARC-Date: {captured}",
        f"WARC-Target-URI: {quote(row.url or '', safe=':/?#[]@!$&()*+,;=%~')}",
        f"WARC-Payload-Digest: sha1:{row.digest}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if row.is_revisit:
        fields += [f"WARC-Refers-To: {name(row.refers_to)}", f"WARC-Profile: {REVISIT_PROFILE}"]
    return "\r\n".join(fields).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


class _BundleWriter:
    """Writes records to one file, frame by frame."""

    def __init__(self, path: str, frame_bytes: int, level: int):
        system, inner = FileSystem.from_uri(path)
        self.path, self.file = path, system.open_output_stream(inner, compression=None)
        self.compressor = zstandard.ZstdCompressor(level=level)
        self.frame_bytes, self.frame, self.size = frame_bytes, bytearray(), 0
        self.sizes: list[tuple[int, int]] = []

    def add(self, record: bytes) -> tuple[str, int, int, int]:
        if self.frame and len(self.frame) + len(record) > self.frame_bytes:
            self._end_frame()
        place = (self.path, len(self.sizes), len(self.frame), len(record))
        self.frame += record
        return place

    def _end_frame(self) -> None:
        packed = self.compressor.compress(bytes(self.frame))
        self.file.write(packed)
        self.sizes.append((len(packed), len(self.frame)))
        self.size += len(packed)
        self.frame.clear()

    def close(self) -> None:
        if self.frame:
            self._end_frame()
        table = b"".join(struct.pack("<II", *sizes) for sizes in self.sizes)
        table += struct.pack("<IBI", len(self.sizes), 0, SEEKABLE)
        self.file.write(struct.pack("<II", SKIPPABLE, len(table)) + table)
        self.file.close()


def write_bundles(
    pages: DataFrame,
    folder: str,
    id_col: str = "page_id",
    url_col: str = "url",
    payload_col: str = "html",
    captured: str = "1970-01-01T00:00:00Z",
    min_revisit_bytes: int = 1000,
    frame_bytes: int = 1 << 18,
    bundle_bytes: int = 1 << 30,
    level: int = 3,
) -> DataFrame:
    """Write one record per row of ``pages`` to bundles in ``folder``, which all
    machines must share, and return their index.

    Of equal payloads of ``min_revisit_bytes`` or more, only that with the largest
    id is stored; the others become revisits of it. A null payload is an empty
    one. Repeated rows give a record each. Rows without an id are written under an
    empty name and are never the one stored for others. A task that runs again
    writes new files, and the index names only those of the run that counted.
    """
    payload = F.coalesce(payload_col, F.lit(""))
    rows = pages.select(
        F.col(id_col).alias("id"), F.col(url_col).cast("string").alias("url"), payload.alias("payload")
    ).withColumns({"digest": F.sha1("payload"), "payload_bytes": F.octet_length("payload")})
    large = rows.where(F.col("payload_bytes") >= min_revisit_bytes)
    stored = (
        large.groupBy("digest").agg(F.max("id").alias("stored_id"), F.count("*").alias("n")).where("n > 1 and stored_id is not null")
    )
    is_revisit = F.coalesce(~F.col("id").eqNullSafe(F.col("stored_id")) & F.col("stored_id").isNotNull(), F.lit(False))
    records = rows.join(
        stored.select(F.col("digest").alias("stored_digest"), "stored_id"),
        (F.col("digest") == F.col("stored_digest")) & (F.col("payload_bytes") >= min_revisit_bytes),
        "left",
    ).select(
        F.coalesce(F.col("id").cast("string"), F.lit("")).alias("record_id"),
        "url",
        F.when(~is_revisit, F.col("payload")).alias("payload"),
        "digest",
        "payload_bytes",
        is_revisit.alias("is_revisit"),
        F.col("stored_id").cast("string").alias("refers_to"),
    )

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, inner = FileSystem.from_uri(folder)
        system.create_dir(inner, recursive=True)
        task, number, writer = TaskContext.get(), 0, None
        for batch in batches:
            places = []
            for row in batch.itertuples(index=False):
                if writer is None or writer.size > bundle_bytes:
                    if writer:
                        writer.close()
                    name = f"{task.partitionId():06d}-{number:04d}-{task.taskAttemptId()}.warc.zst"
                    writer, number = _BundleWriter(f"{folder}/{name}", frame_bytes, level), number + 1
                places.append((row.record_id, *writer.add(_record(row, captured))))
            yield pd.DataFrame(places, columns=["record_id", "bundle", "frame", "offset", "length"])
        if writer:
            writer.close()

    return write_once(records.mapInPandas(write, INDEX_SCHEMA), "warc-index")


class _BundleReader:
    """Reads frames of one bundle by its seek table and keeps the last."""

    def __init__(self, path: str):
        system, inner = FileSystem.from_uri(path)
        self.path, self.file = path, system.open_input_file(inner)
        end = self.file.size()
        n, _, mark = struct.unpack("<IBI", self.file.read_at(9, end - 9))
        if mark != SEEKABLE:
            raise ValueError(f"{path} has no seek table")
        table = self.file.read_at(8 * n, end - 9 - 8 * n)
        self.starts, start = [], 0
        for packed, size in struct.iter_unpack("<II", table):
            self.starts.append((start, packed, size))
            start += packed
        self.number, self.frame = -1, b""

    def read(self, frame: int, offset: int, length: int) -> bytes:
        if frame != self.number:
            start, packed, size = self.starts[frame]
            self.frame = zstandard.ZstdDecompressor().decompress(self.file.read_at(packed, start), max_output_size=size)
            self.number = frame
        return self.frame[offset : offset + length]


def _parse(record: bytes) -> tuple:
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    name = lambda field: unquote(fields[field].removeprefix("<urn:page:").removesuffix(">")) if field in fields else None
    revisit = fields["WARC-Type"] == "revisit"
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if not revisit and hashlib.sha1(payload).hexdigest() != digest:
        raise ValueError(f"record {fields['WARC-Record-ID']} is damaged")
    size = int(http.rpartition(b"Content-Length: ")[2].split(b"\r\n")[0])
    return name("WARC-Record-ID"), fields["WARC-Type"], size, digest, name("WARC-Refers-To"), None if revisit else payload


def read_records(index: DataFrame) -> DataFrame:
    """The records that the rows of ``index`` name: record_id, record_type,
    payload_bytes, payload_digest, refers_to and payload (null for revisits).

    Payloads are checked against their digests. Rows in the order in which
    ``write_bundles`` returned them read each frame once.
    """
    columns = ["record_id", "record_type", "payload_bytes", "payload_digest", "refers_to", "payload"]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        reader = None
        for batch in batches:
            for start in range(0, len(batch), 1000):
                rows = []
                for place in batch[start : start + 1000].itertuples(index=False):
                    if reader is None or reader.path != place.bundle:
                        reader = _BundleReader(place.bundle)
                    rows.append(_parse(reader.read(place.frame, place.offset, place.length)))
                yield pd.DataFrame(rows, columns=columns)

    return index.mapInPandas(
        read,
        "record_id string, record_type string, payload_bytes long, payload_digest string, refers_to string, payload binary",
    )


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archives every page and lists the records as read back."""
    pages = read_table(spark, folder, "pages")
    id_type = pages.schema["page_id"].dataType
    records = read_records(write_bundles(pages, new_work_dir(spark, "warc")))
    return records.select(
        F.when(F.col("record_id") != "", F.col("record_id")).cast(id_type).alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("refers_to").cast(id_type).alias("refers_to"),
    )

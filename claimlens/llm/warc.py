"""WARC archives as seekable Zstandard bundles.

A bundle is a file of independent Zstandard frames with whole WARC records, followed by a seek table in a skippable frame
(the public "seekable format"), so ``zstd -d`` turns it into a plain WARC file and a reader can go straight to a
frame.  A table beside the bundles, written last by Spark, maps every record's identifier to its frame and its
place in the unpacked frame.  It names only bundles of tasks that succeeded: what a lost task left behind is never read.

A payload is stored once.  Other records with the same payload are revisits, which keep its digest and length and refer to the
record that has it.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote, unquote

import pyarrow as pa
import pyarrow.fs
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_SKIPPABLE, _SEEKABLE = 0x184D2A5E, 0x8F92EAB1
_FOOTER = struct.Struct("<IBI")
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX = "file string, frame_start long, frame_bytes long, record_id string, offset long, length long"
_FRAME = ["file", "frame_start", "frame_bytes"]
RECORD = "record_id string, url string, record_type string, payload_bytes long, payload_digest string, refers_to string, payload binary"
_FRAME_BYTES, _BUNDLE_BYTES = 1 << 20, 1 << 30


def _store(path: str) -> tuple[pa.fs.FileSystem, str]:
    """The file system of a path or URI, as tasks open it."""
    uri = re.sub(r"^file:/+", "/", path)
    return pa.fs.FileSystem.from_uri(uri)


def _identifier(record_id: str | None) -> str:
    return "<urn:record>" if record_id is None else f"<urn:record:{quote(record_id, safe='')}>"


def _record_id(identifier: str | None) -> str | None:
    return unquote(identifier[12:-1]) if identifier and identifier.startswith("<urn:record:") else None


def warc_record(row: dict, date: str) -> bytes:
    """A record as text of a WARC file; white space and control characters of its URL are percent-encoded."""
    payload = row["payload"]
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % row["payload_bytes"]
    fields = [("WARC-Type", "revisit" if payload is None else "response"), ("WARC-Record-ID", _identifier(row["record_id"])),
              ("WARC-Date", date), ("Content-Type", "application/http; msgtype=response"),
              ("WARC-Payload-Digest", "sha1:" + base64.b32encode(bytes.fromhex(row["digest"])).decode())]
    if row["url"] is not None:
        fields.append(("WARC-Target-URI", re.sub(r"[\x00-\x20\x7f]", lambda c: quote(c[0]), row["url"])))
    if payload is None:
        fields += [("WARC-Profile", _REVISIT), ("WARC-Refers-To", _identifier(row["refers_to"]))]
    else:
        block += payload
    fields.append(("Content-Length", str(len(block))))
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields).encode() + b"\r\n" + block + b"\r\n\r\n"


def parse_record(data: memoryview) -> tuple[dict, int]:
    """The record at the start of ``data``, with the digest of the payload it holds, and its length."""
    end = bytes(data[:1 << 16]).find(b"\r\n\r\n")
    end = end if end >= 0 else bytes(data).index(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in bytes(data[:end]).decode().split("\r\n")[1:])
    start, size = end + 4, int(fields["Content-Length"])
    block = bytes(data[start:start + size])
    head, payload = block.split(b"\r\n\r\n", 1)
    revisit = fields["WARC-Type"] == "revisit"
    digest = fields["WARC-Payload-Digest"][5:] if revisit else base64.b32encode(hashlib.sha1(payload).digest()).decode()
    length = int(re.search(rb"Content-Length: (\d+)", head)[1]) if revisit else len(payload)
    return {"record_id": _record_id(fields["WARC-Record-ID"]), "url": fields.get("WARC-Target-URI"), "record_type": fields["WARC-Type"],
            "payload_bytes": length, "payload_digest": digest, "refers_to": _record_id(fields.get("WARC-Refers-To")),
            "payload": None if revisit else payload}, start + size + 4


class Bundle:
    """Writes records into frames of about ``frame_bytes`` and the seek table behind them."""

    def __init__(self, folder: str, frame_bytes: int):
        store, path = _store(folder)
        store.create_dir(path, recursive=True)
        self.name = f"{uuid.uuid4().hex}.warc.zst"  # a task that runs again writes another file
        self.out = store.open_output_stream(f"{path}/{self.name}", compression=None)
        self.packer, self.frame_bytes = zstandard.ZstdCompressor(level=3), frame_bytes
        self.start, self.frames, self.records, self.buffer = 0, [], [], bytearray()

    def add(self, record_id: str | None, record: bytes) -> list[tuple]:
        """The index rows of the frame that this record fills, if it does."""
        self.records.append((record_id, len(self.buffer), len(record)))
        self.buffer += record
        return self.flush() if len(self.buffer) >= self.frame_bytes else []

    def flush(self) -> list[tuple]:
        if not self.records:
            return []
        packed = self.packer.compress(bytes(self.buffer))
        self.out.write(packed)
        rows = [(self.name, self.start, len(packed), *record) for record in self.records]
        self.frames.append((len(packed), len(self.buffer)))
        self.start, self.records, self.buffer = self.start + len(packed), [], bytearray()
        return rows

    def close(self) -> list[tuple]:
        rows = self.flush()
        entries = b"".join(struct.pack("<II", *frame) for frame in self.frames)
        self.out.write(struct.pack("<II", _SKIPPABLE, len(entries) + _FOOTER.size) + entries
                       + _FOOTER.pack(len(self.frames), 0, _SEEKABLE))
        self.out.close()
        return rows


def seek_table(file: pa.NativeFile) -> list[tuple[int, int]]:
    """Start and packed size of every frame, from the end of a bundle."""
    size = file.size()
    count, _, magic = _FOOTER.unpack(file.read_at(_FOOTER.size, size - _FOOTER.size))
    if magic != _SEEKABLE:
        raise ValueError("not a seekable Zstandard file")
    entries = file.read_at(8 * count, size - _FOOTER.size - 8 * count)
    frames, start = [], 0
    for packed, _ in struct.iter_unpack("<II", entries):
        frames.append((start, packed))
        start += packed
    return frames


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
    names, types = zip(*(field.split() for field in schema.split(", ")))
    columns = zip(*rows) if rows else [[] for _ in names]
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[t]) for c, t in zip(columns, types)], list(names))


def _records(pages: DataFrame, id_col: str, url_col: str, payload_col: str) -> DataFrame:
    """Every page as a response with its payload or as a revisit without one."""
    payload = F.coalesce(F.col(payload_col).cast("binary"), F.lit(b""))
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).cast("string").alias("url"), F.sha1(payload).alias("digest"),
                        F.octet_length(payload).cast("long").alias("payload_bytes"), payload.alias("payload"))
    same = ["digest", "payload_bytes"]
    newest = F.max(F.struct("id", "url"))
    # Copies meet in the task that reads them, so a common payload is sent once by each.
    responses = rows.groupBy(*same).agg(newest.alias("_page"), F.any_value("payload").alias("payload"))
    pages_ = rows.groupBy(*same, "id", "url").agg(F.count("*").alias("_times"))
    kept = pages_.groupBy(*same).agg(newest.alias("_page"), F.sum("_times").alias("_all")).where("_all > 1")
    kept_one = F.col("id").eqNullSafe(F.col("_page.id")) & F.col("url").eqNullSafe(F.col("_page.url"))
    revisits = pages_.join(kept, same).withColumn("_times", F.col("_times") - kept_one.cast("long")).where("_times > 0")
    revisits = revisits.withColumn("_time", F.explode(F.sequence(F.lit(1), F.col("_times"))))

    def shaped(df: DataFrame, id_: Column, url: Column, refers_to: Column, payload: Column) -> DataFrame:
        return df.select(id_.cast("string").alias("record_id"), url.alias("url"), "digest", "payload_bytes",
                         refers_to.cast("string").alias("refers_to"), payload.cast("binary").alias("payload"))

    return shaped(responses, F.col("_page.id"), F.col("_page.url"), F.lit(None), F.col("payload")).unionByName(
        shaped(revisits, F.col("id"), F.col("url"), F.col("_page.id"), F.lit(None)))


def write_archives(pages: DataFrame, folder: str, id_col: str, url_col: str, payload_col: str, date: datetime | None = None,
                   frame_bytes: int = _FRAME_BYTES, bundle_bytes: int = _BUNDLE_BYTES) -> DataFrame:
    """Write one WARC record per row of ``pages`` into the new folder ``folder``, which all tasks must reach, and return its index.

    The payload is the column's text in UTF-8 or its bytes, a null counting as empty.  Of records with equal payloads that with
    the largest id is a response and the others revisit it.  Equal ids are told apart by their URL; of rows that are equal in all
    three columns one can be the response.  Null ids and URLs come back as null; an empty table gives archives without records."""
    stamp = (date or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundle = None
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: column[i].as_py() for name, column in zip(batch.schema.names, batch.columns)}
                bundle = bundle or Bundle(f"{folder}/bundles", frame_bytes)
                if found := bundle.add(row["record_id"], warc_record(row, stamp)):
                    yield _batch(found, INDEX)
                    if bundle.start >= bundle_bytes:
                        bundle.close()
                        bundle = None
        if bundle:
            yield _batch(bundle.close(), INDEX)

    _records(pages, id_col, url_col, payload_col).mapInArrow(write, INDEX).write.mode("errorifexists").parquet(f"{folder}/index")
    return archive_index(pages.sparkSession, folder)


def archive_index(spark: SparkSession, folder: str) -> DataFrame:
    """Where each record lies: bundle, frame (start and packed size) and place in the unpacked frame."""
    return spark.read.schema(INDEX).parquet(f"{folder}/index")


def _unpacked(folder: str, opened: dict, name: str, start: int, size: int) -> memoryview:
    if name not in opened:
        opened.clear()  # one open file at a time
        store, path = _store(f"{folder}/bundles/{name}")
        opened[name] = store.open_input_file(path)
    return memoryview(zstandard.ZstdDecompressor().decompress(opened[name].read_at(size, start)))


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the archives in ``folder``, read frame by frame as the seek tables say; digests and lengths
    are those of the payloads found, and for revisits those that they state."""
    def frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name in batch.column(0).to_pylist():
                store, path = _store(f"{folder}/bundles/{name}")
                with store.open_input_file(path) as file:
                    yield _batch([(name, *frame) for frame in seek_table(file)], "file string, start long, size long")

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened: dict = {}
        for batch in batches:
            for frame in batch.to_pylist():
                data, rows = _unpacked(folder, opened, frame["file"], frame["start"], frame["size"]), []
                while data:
                    record, length = parse_record(data)
                    rows.append(tuple(record.values()))
                    data = data[length:]
                yield _batch(rows, RECORD)

    files = archive_index(spark, folder).select("file").distinct()
    found = files.mapInArrow(frames, "file string, start long, size long")
    return found.repartition("file", "start").mapInArrow(records, RECORD)


def read_records(spark: SparkSession, folder: str, ids: DataFrame, id_col: str) -> DataFrame:
    """The records with the given ids: only their frames are read.  Ids that have no record, and nulls, find nothing."""
    wanted = ids.select(F.col(id_col).cast("string").alias("record_id")).distinct()
    found = archive_index(spark, folder).join(wanted, "record_id", "left_semi")
    places = found.groupBy(*_FRAME).agg(F.collect_list("offset").alias("offsets"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened: dict = {}
        for batch in batches:
            for frame in batch.to_pylist():
                data = _unpacked(folder, opened, *(frame[name] for name in _FRAME))
                yield _batch([tuple(parse_record(data[offset:])[0].values()) for offset in frame["offsets"]], RECORD)

    return places.mapInArrow(read, RECORD)

"""Web pages as WARC records in seekable Zstandard bundles.

Records are grouped into frames of about ``FRAME_BYTES`` that decompress on their
own, and each bundle ends with a seek table of its frames, in a skippable frame
that ordinary Zstandard readers pass over. The table ``records`` maps every record
to its bundle, frame and offset within the frame, so one record is read without
the rest of its bundle.

Of pages with the same payload, the one with the largest id is stored as a
response and the others as revisits that refer to it; payloads under ``least``
bytes are always stored. A null page is an empty payload, a null address is left
out, and rows that repeat a page's id and payload are stored alike. An empty table
gives no bundle and no records.

A task writes a bundle under a name of its own attempt and reports its records
only when it is whole, so lost or repeated tasks leave nothing that ``records``
names.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterable, Iterator

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termbill.llm.spans import blocks
from termbill.sources.tables import bounded_broadcast

FRAME_BYTES = 1 << 20
#: Magic numbers of the Zstandard seekable format.
SKIPPABLE_FRAME, SEEK_TABLE = 0x184D2A5E, 0x8F92EAB1
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Record ids are this and the page's id.
RECORD_ID = "urn:page:"


def make_record(page_id, url: str | None, payload: bytes, refers_to, date: str) -> bytes:
    """One WARC record; with ``refers_to`` a revisit without its payload."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{RECORD_ID}{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if url is not None:
        fields["WARC-Target-URI"] = " ".join(url.split())
    if refers_to is not None:
        fields |= {"WARC-Profile": REVISIT_PROFILE, "WARC-Refers-To": f"<{RECORD_ID}{refers_to}>"}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def parse_record(data: bytes, at: int = 0) -> tuple[dict[str, str], bytes, bytes, int]:
    """The fields, HTTP head and payload of the record at ``at``, and its end."""
    body = data.index(b"\r\n\r\n", at) + 4
    fields = dict(line.split(": ", 1) for line in data[at : body - 4].decode().split("\r\n")[1:])
    end = body + int(fields["Content-Length"])
    http, _, payload = data[body:end].partition(b"\r\n\r\n")
    return fields, http, payload, end + 4


def seek_table(frames: list[tuple[int, int]]) -> bytes:
    """The closing frame, from each frame's compressed and whole size."""
    entries = b"".join(struct.pack("<II", *sizes) for sizes in frames)
    footer = struct.pack("<IBI", len(frames), 0, SEEK_TABLE)
    return struct.pack("<II", SKIPPABLE_FRAME, len(entries) + len(footer)) + entries + footer


def read_seek_table(source) -> list[tuple[int, int]]:
    """``(start, compressed size)`` of every frame of an open bundle."""
    size = source.size()
    source.seek(size - 9)
    count, _, magic = struct.unpack("<IBI", source.read(9))
    if magic != SEEK_TABLE:
        raise ValueError("the file does not end with a seek table")
    source.seek(size - 9 - 8 * count)
    frames, start = [], 0
    for compressed, _ in struct.iter_unpack("<II", source.read(8 * count)):
        frames.append((start, compressed))
        start += compressed
    return frames


def read_frame(source, start: int, size: int) -> bytes:
    source.seek(start)
    return zstandard.ZstdDecompressor().decompressobj().decompress(source.read(size))


def with_originals(pages: DataFrame, least: int = 0) -> DataFrame:
    """``page_id, url, html, refers_to``; the last is null for responses."""
    digest = F.sha1(F.coalesce("html", F.lit("")).cast("binary"))
    rows = pages.select("page_id", "url", "html", digest.alias("digest"))
    repeats = (
        pages.where(F.octet_length(F.coalesce("html", F.lit(""))) >= least)
        .groupBy(digest.alias("repeated"))
        .agg(F.max("page_id").alias("latest"), F.count(F.lit(1)).alias("n"))
        .where("n > 1")
        .select("repeated", "latest")
    )
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("latest")), F.col("latest"))
    joined = rows.join(bounded_broadcast(repeats.checkpoint(), 1_000_000), F.col("digest") == F.col("repeated"), "left")
    return joined.select("page_id", "url", "html", refers_to.alias("refers_to"))


def write_archives(pages: DataFrame, folder: str, date: str, least: int = 0) -> None:
    """Write ``page_id, url, html`` rows into a new folder; ``date`` is the time
    of the capture, such as ``2025-01-31T00:00:00Z``."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        name = f"pages-{task.partitionId():06d}-{task.taskAttemptId()}.warc.zst"
        store, place = fs.FileSystem.from_uri(folder)
        store.create_dir(place, recursive=True)
        packer, frames, frame, size, sink = zstandard.ZstdCompressor(level=3), [], [], 0, None

        def close_frame() -> None:
            data = packer.compress(b"".join(frame))
            sink.write(data)
            frames.append((len(data), size))

        for block in blocks(batches, "html"):
            listed = []
            for page in block.to_pylist():
                if sink is None:
                    sink = store.open_output_stream(f"{place}/{name}", compression=None)
                record = make_record(page["page_id"], page["url"], (page["html"] or "").encode(), page["refers_to"], date)
                if frame and size + len(record) > FRAME_BYTES:
                    close_frame()
                    frame, size = [], 0
                listed.append((page["page_id"], name, len(frames), size, len(record)))
                frame.append(record)
                size += len(record)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*listed), kinds)], names)
        if sink is not None:
            close_frame()
            sink.write(seek_table(frames))
            sink.close()

    names = ["page_id", "name", "frame", "offset", "length"]
    kind = pages.schema["page_id"].dataType.simpleString()
    kinds = [pa.int32() if kind == "int" else pa.int64() if kind == "bigint" else pa.string(), pa.string(), pa.int64(), pa.int64(), pa.int64()]
    rows = with_originals(pages, least).mapInArrow(run, f"page_id {kind}, name string, frame long, offset long, length long")
    rows.write.parquet(f"{folder}/records")


def read_archives(spark: SparkSession, folder: str, id_type: str = "long") -> DataFrame:
    """``page_id, payload_bytes, payload_digest, record_type, refers_to`` of every
    record, from the bundles."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, place = fs.FileSystem.from_uri(folder)
        for name in (n for b in batches for n in b.column("name").to_pylist()):
            with store.open_input_file(f"{place}/{name}") as source:
                for start, size in read_seek_table(source):
                    data, at, found = read_frame(source, start, size), 0, []
                    while at < len(data):
                        fields, http, payload, at = parse_record(data, at)
                        page, original = (
                            fields.get(k, "").strip("<>").removeprefix(RECORD_ID) or None for k in ("WARC-Record-ID", "WARC-Refers-To")
                        )
                        if original is None:
                            digest, length = base64.b32encode(hashlib.sha1(payload).digest()).decode(), len(payload)
                        else:
                            digest, length = fields["WARC-Payload-Digest"].removeprefix("sha1:"), int(http.rsplit(b": ", 1)[1])
                        found.append((page, length, digest, fields["WARC-Type"], original))
                    columns = [pa.array(c, pa.int64() if k == 1 else pa.string()) for k, c in enumerate(zip(*found))]
                    yield pa.RecordBatch.from_arrays(columns, names)

    names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    bundles = spark.read.parquet(f"{folder}/records").select("name").distinct()
    rows = bundles.repartition(max(1, bundles.count()), "name").mapInArrow(
        run, "page_id string, payload_bytes long, payload_digest string, record_type string, refers_to string"
    )
    return rows.withColumns({k: F.col(k).cast(id_type) for k in ("page_id", "refers_to")})


def read_page(spark: SparkSession, folder: str, page_id) -> tuple[dict[str, str], bytes]:
    """The fields and the payload of one page's record, by reading its frame only."""
    row = spark.read.parquet(f"{folder}/records").where(F.col("page_id") == page_id).first()
    if row is None:
        raise KeyError(page_id)
    store, place = fs.FileSystem.from_uri(folder)
    with store.open_input_file(f"{place}/{row['name']}") as source:
        data = read_frame(source, *read_seek_table(source)[row["frame"]])
    fields, _, payload, _ = parse_record(data, row["offset"])
    return fields, payload

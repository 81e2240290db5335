"""WARC archives as seekable Zstandard bundles.

Records are grouped into frames that decompress on their own. Each bundle ends
with a seek table (a skippable frame in the seekable Zstandard format), and an
index maps every record to its bundle, frame and place in the frame, so one
record is read without decompressing the rest.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.fs as pafs
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FRAME_BYTES = 1 << 18
BUNDLE_BYTES = 1 << 30
# Frames that are read by one task in a row.
RUN_FRAMES = 16
REVISIT_FROM = 1000

# Numbers of the seekable Zstandard format: skippable frame, and end of file.
_SKIPPABLE, _SEEKABLE = 0x184D2A5E, 0x8F92EAB1
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

INDEX = "record long, bundle string, frame int, offset int, length int"
RECORDS = ("page_id long, url string, record_type string, refers_to long, payload_bytes long, "
           "payload_digest string, payload binary")


def with_revisits(pages: DataFrame, key: str = "page_id", html: str = "html",
                  smallest: int = REVISIT_FROM) -> DataFrame:
    """Add ``payload_digest`` (SHA-1, hex) and ``refers_to``.

    Of the rows whose payloads are equal and have ``smallest`` bytes or more, the
    one with the largest key holds the payload and the others refer to it. Only
    digests that occur twice take part in the join, which splits a digest that
    very many pages share.
    """
    payload = F.coalesce(F.col(html), F.lit("")).cast("binary")
    rows = pages.withColumns({"payload_digest": F.sha1(payload), "long_enough": F.octet_length(payload) >= smallest})
    holders = (rows.filter("long_enough").groupBy("payload_digest")
               .agg(F.max(key).alias("holder"), F.count(F.lit(1)).alias("n")).filter("n > 1")
               .select(F.col("payload_digest").alias("shared"), "holder"))
    refers = F.when(F.col("holder") != F.col(key), F.col("holder"))
    return (rows.join(holders, (F.col("payload_digest") == F.col("shared")) & F.col("long_enough"), "left")
            .withColumn("refers_to", refers).drop("long_enough", "shared", "holder"))


def record_bytes(page: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record: a response with its payload, or a revisit without it."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n").encode()
    name = "" if page is None else page
    fields = [("WARC-Type", "response" if refers_to is None else "revisit"), ("WARC-Record-ID", f"<urn:page:{name}>"),
              ("WARC-Date", date), ("WARC-Payload-Digest", "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode())]
    if url is not None:
        fields.append(("WARC-Target-URI", "".join(url.splitlines())))
    if refers_to is not None:
        fields += [("WARC-Refers-To", f"<urn:page:{refers_to}>"), ("WARC-Profile", _PROFILE)]
    block = http + payload if refers_to is None else http
    fields += [("Content-Type", "application/http; msgtype=response"), ("Content-Length", len(block))]
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def parse_record(record: bytes) -> dict:
    """The fields of :data:`RECORDS` from one record's bytes; checks a response's digest."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(http.rpartition(b": ")[2])
    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    response = fields["WARC-Type"] == "response"
    if response and (len(payload) != size or hashlib.sha1(payload).hexdigest() != digest):
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")

    def page(name: str) -> int | None:
        digits = fields.get(name, "")[len("<urn:page:"):-1]
        return int(digits) if digits else None

    return {"page_id": page("WARC-Record-ID"), "url": fields.get("WARC-Target-URI"), "record_type": fields["WARC-Type"],
            "refers_to": page("WARC-Refers-To"), "payload_bytes": size, "payload_digest": digest,
            "payload": payload if response else None}


class BundleWriter:
    """Writes records into frames of about :data:`FRAME_BYTES` and the seek table after them."""

    def __init__(self, stream):
        self.stream, self.frames, self.open, self.written = stream, [], bytearray(), 0
        self.compressor = zstandard.ZstdCompressor(level=3, write_content_size=True)

    def add(self, record: bytes) -> tuple[int, int, int]:
        """Frame, offset in the frame, and length of the record."""
        if self.open and len(self.open) + len(record) > FRAME_BYTES:
            self._end_frame()
        at = len(self.frames), len(self.open), len(record)
        self.open += record
        return at

    def _end_frame(self) -> None:
        packed = self.compressor.compress(bytes(self.open))
        self.stream.write(packed)
        self.frames.append((len(packed), len(self.open)))
        self.written += len(packed)
        self.open.clear()

    def close(self) -> None:
        if self.open:
            self._end_frame()
        table = b"".join(struct.pack("<II", *f) for f in self.frames) + struct.pack("<IBI", len(self.frames), 0, _SEEKABLE)
        self.stream.write(struct.pack("<II", _SKIPPABLE, len(table)) + table)
        self.stream.close()


def seek_table(file) -> list[tuple[int, int]]:
    """Start and compressed size of each frame, from the footer of an open bundle."""
    end = file.size()
    file.seek(end - 9)
    n, _, magic = struct.unpack("<IBI", file.read(9))
    if magic != _SEEKABLE:
        raise ValueError("no seek table")
    file.seek(end - 9 - 8 * n)
    sizes = [a for a, _ in struct.iter_unpack("<II", file.read(8 * n))]
    starts = [0]
    for size in sizes:
        starts.append(starts[-1] + size)
    return list(zip(starts, sizes))


def write_archives(pages: DataFrame, folder: str, date: str, key: str = "page_id", url: str = "url",
                   html: str = "html") -> DataFrame:
    """Write the rows of :func:`with_revisits` as bundles into ``folder``; return their index.

    ``folder`` must be shared by all executors and is a path or address that
    ``pyarrow.fs`` opens. Each task writes its own bundles, named after the
    attempt, and the stored index lists those of successful attempts only, so a
    lost executor never leaves a record twice or half written. A null page is an
    empty payload; a null url is left out. An empty table gives an empty index.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = pafs.FileSystem.from_uri(folder)
        files.create_dir(root)
        task, made, writer = TaskContext.get(), 0, None
        for batch in batches:
            rows = []
            for page, link, body, digest, refers in zip(*(c.to_pylist() for c in batch.columns)):
                if writer is None:
                    name = f"{task.partitionId():06d}-{task.taskAttemptId()}-{made:04d}.warc.zst"
                    writer, made = BundleWriter(files.open_output_stream(f"{root}/{name}", compression=None)), made + 1
                record = record_bytes(page, link, (body or "").encode(), digest, refers, date)
                rows.append((page, name, *writer.add(record)))
                if writer.written > BUNDLE_BYTES:
                    writer.close()
                    writer = None
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.string(), pa.int32(), pa.int32(), pa.int32()))],
                ["record", "bundle", "frame", "offset", "length"])
        if writer:
            writer.close()

    index = f"{folder}/index.parquet"
    (pages.select(F.col(key).cast("long"), F.col(url).cast("string"), html, "payload_digest", F.col("refers_to").cast("long"))
     .mapInArrow(write, INDEX).write.parquet(index))
    return pages.sparkSession.read.schema(INDEX).parquet(index)


def read_archives(index: DataFrame, folder: str) -> DataFrame:
    """Read the records an index lists, whole or filtered: columns of :data:`RECORDS`.

    Each frame is found through its bundle's seek table and decompressed once.
    Runs of frames are dealt to as many tasks as the records behind the index are
    large, not the index itself. A revisit has no payload of its own.
    """
    spark = index.sparkSession
    runs = max(1, (index.agg(F.sum("length")).first()[0] or 0) // (RUN_FRAMES * FRAME_BYTES))
    tasks = min(runs, max(int(spark.conf.get("spark.sql.shuffle.partitions")), runs // 64))
    places = (index.select("bundle", "frame", "offset", "length", F.floor(F.col("frame") / RUN_FRAMES).alias("run"))
              .repartition(tasks, "bundle", "run").sortWithinPartitions("bundle", "frame", "offset"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = pafs.FileSystem.from_uri(folder)
        unpack = zstandard.ZstdDecompressor()
        schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                            ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())])
        opened = unpacked = None
        for batch in batches:
            rows = zip(*(batch.column(c).to_pylist() for c in ("bundle", "frame", "offset", "length")))
            for (bundle, frame), records in groupby(rows, key=itemgetter(0, 1)):
                if bundle != opened:
                    file, opened = files.open_input_file(f"{root}/{bundle}"), bundle
                    table = seek_table(file)
                if (bundle, frame) != unpacked:
                    start, size = table[frame]
                    file.seek(start)
                    block, unpacked = unpack.decompress(file.read(size)), (bundle, frame)
                yield pa.RecordBatch.from_pylist([parse_record(block[at:at + n]) for _, _, at, n in records], schema)

    return places.mapInArrow(read, RECORDS)

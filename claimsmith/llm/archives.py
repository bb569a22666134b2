"""Web archives (WARC 1.1) as seekable Zstandard bundles.

Records are grouped into Zstandard frames that can be read on their own.  A
bundle ends with a seek table in a skippable frame, so any Zstandard tool can
still unpack the whole file.  An index maps each record to its bundle, frame
and place within the unpacked frame; reading a record touches one frame.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsmith.llm.staging import ship_package, staged
from claimsmith.session import work_dir

#: Bytes of records that share a frame, at least (one record is never split).
FRAME_BYTES = 1 << 20
#: Packed bytes after which a writing task starts another bundle.
BUNDLE_BYTES = 1 << 30
_SKIPPABLE, _SEEKABLE = 0x184D2A5E, 0x8F92EAB1
INDEX = "record_id string, page_id bigint, bundle string, frame int, frame_start bigint, frame_bytes bigint, offset bigint, length bigint"
RECORD = "page_id bigint, record_type string, refers_to bigint, target_uri string, payload_digest string, payload binary"


def digest(payload: bytes) -> str:
    """The bare base32 SHA-1 of a payload, as WARC headers carry it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int, url: str | None, payload: bytes, payload_digest: str, refers_to: int | None) -> tuple[str, bytes]:
    """A record's id and bytes.  A revisit leaves its payload out and names the record that holds it.

    The digest is part of the id, since a page stored again with other content keeps its page id.
    """
    record_id = f"urn:page:{page_id}:{payload_digest}"
    uri = "".join(c if c > " " else f"%{ord(c):02X}" for c in url or "")
    headers = [
        "WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <{record_id}>",
        "WARC-Date: 1970-01-01T00:00:00Z", f"WARC-Target-URI: {uri}", f"WARC-Payload-Digest: sha1:{payload_digest}",
    ]
    if refers_to is not None:
        headers += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: <urn:page:{refers_to}:{payload_digest}>"]
        payload = b""
    headers += ["Content-Type: text/html", f"Content-Length: {len(payload)}", "", ""]
    return record_id, "\r\n".join(headers).encode("utf-8", "surrogatepass") + payload + b"\r\n\r\n"


def parse_record(data: bytes) -> tuple[dict[str, str], bytes]:
    """The headers and the payload of one record."""
    head, _, rest = data.partition(b"\r\n\r\n")
    lines = head.decode("utf-8", "surrogatepass").split("\r\n")
    headers = dict(line.split(": ", 1) if ": " in line else (line.rstrip(":"), "") for line in lines[1:])
    return headers, rest[: int(headers["Content-Length"])]


class Bundle:
    """Writes one archive file: frames of records, then the seek table."""

    def __init__(self, folder: str):
        self.name = f"{uuid.uuid4().hex}.warc.zst"
        system, path = pa.fs.FileSystem.from_uri(folder)
        system.create_dir(path)
        self.out = system.open_output_stream(f"{path}/{self.name}", compression=None)
        self.packer = zstandard.ZstdCompressor(level=3, write_checksum=True)
        self.frames: list[tuple[int, int]] = []
        self.packed = 0
        self.records: list[tuple] = []
        self.buffer = bytearray()

    def add(self, page_id: int, record_id: str, data: bytes) -> Iterator[tuple]:
        self.records.append((record_id, page_id, len(self.buffer), len(data)))
        self.buffer += data
        if len(self.buffer) >= FRAME_BYTES:
            yield from self.end_frame()

    def end_frame(self) -> Iterator[tuple]:
        """Pack what has gathered; gives the index rows of its records."""
        if self.records:
            frame = self.packer.compress(bytes(self.buffer))
            self.out.write(frame)
            for record_id, page_id, offset, length in self.records:
                yield record_id, page_id, self.name, len(self.frames), self.packed, len(frame), offset, length
            self.frames.append((len(frame), len(self.buffer)))
            self.packed += len(frame)
            self.records, self.buffer = [], bytearray()

    def close(self) -> Iterator[tuple]:
        yield from self.end_frame()
        table = b"".join(struct.pack("<II", *f) for f in self.frames) + struct.pack("<IBI", len(self.frames), 0, _SEEKABLE)
        self.out.write(struct.pack("<II", _SKIPPABLE, len(table)) + table)
        self.out.close()


def seek_table(data: bytes) -> list[tuple[int, int]]:
    """Packed and unpacked size of each frame, from the end of a bundle."""
    frames, _, magic = struct.unpack("<IBI", data[-9:])
    if magic != _SEEKABLE:
        raise ValueError("the bundle has no seek table")
    return list(struct.iter_unpack("<II", data[-9 - 8 * frames : -9]))


def first_copies(pages: DataFrame, id_col: str = "page_id", html_col: str = "html", least_bytes: int = 0) -> DataFrame:
    """``pages`` plus ``refers_to``: the least id of the pages with an equal payload, or null where that is the page itself.

    Payloads below ``least_bytes`` refer to nothing.  Copies are told by
    their SHA-256; each task first reduces its copies to one row, so a page
    stored a million times burdens no single task.  Where rows repeat the
    least id itself, none of them refers to another.
    """
    payload = F.coalesce(F.col(html_col), F.lit(""))
    keyed = pages.withColumn("__payload", F.sha2(payload, 256))
    firsts = keyed.where(F.octet_length(payload) >= least_bytes).groupBy("__payload").agg(F.min(id_col).alias("__first"), F.count("*").alias("__n"))
    firsts = staged(firsts.where("__n > 1").drop("__n"), "first-copies")
    refers_to = F.when(F.col("__first") < F.col(id_col), F.col("__first"))
    return keyed.join(firsts, "__payload", "left").withColumn("refers_to", refers_to).drop("__payload", "__first")


def write_archives(pages: DataFrame, folder: str | None = None, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Write a record for each page into bundles in ``folder`` and return the index.

    ``folder`` must be shared storage; by default it is a new one below the
    session's checkpoint folder.  ``pages`` needs the column ``refers_to`` of
    ``first_copies``.  A null html is an empty payload, a null url an empty
    target; a page without an id is a response of its own.  Every row gets a
    record, repeated or not.  A page is held in memory whole.  Files of a task
    that failed or ran twice stay unmentioned in the index and so are never read.
    """
    spark = pages.sparkSession
    ship_package(spark)
    folder = folder or work_dir(spark, "archives")
    columns = [F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"), "refers_to"]

    def write(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = INDEX.replace(",", "").split()[::2]
        bundle, rows = None, []
        for part in parts:
            for page_id, url, html, refers_to in zip(*(part.column(i) for i in range(4))):
                payload = (html.as_py() or "").encode("utf-8", "surrogatepass")
                page = page_id.as_py()
                bundle = bundle or Bundle(folder)
                rows += bundle.add(page, *record(page, url.as_py(), payload, digest(payload), refers_to.as_py()))
                if bundle.packed >= BUNDLE_BYTES:
                    rows += bundle.close()
                    bundle = None
            if rows:
                yield _rows(rows, names)
                rows = []
        if bundle:
            rows += bundle.close()
            if rows:
                yield _rows(rows, names)

    index = staged(pages.select(*columns).mapInArrow(write, INDEX), "archive-index")
    return index.withColumn("bundle", F.concat(F.lit(f"{folder}/"), "bundle"))


def _rows(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    kinds = [pa.string(), pa.int64(), pa.string(), pa.int32(), *[pa.int64()] * 4]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)


def read_records(index: DataFrame) -> DataFrame:
    """The records that ``index`` names, read back from their bundles.

    Any part of an index will do.  Rows of a frame are read together, so each
    frame is fetched and unpacked once.  A revisit has an empty payload here,
    the digest of the full one, and in ``refers_to`` the page that holds it.
    """
    ship_package(index.sparkSession)

    def read(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor()
        held, frame = None, b""
        for part in parts:
            out = []
            for row in part.to_pylist():
                if held != (row["bundle"], row["frame"]):
                    system, path = pa.fs.FileSystem.from_uri(row["bundle"])
                    with system.open_input_file(path) as f:
                        frame = unpack.decompress(f.read_at(row["frame_bytes"], row["frame_start"]))
                    held = row["bundle"], row["frame"]
                headers, payload = parse_record(frame[row["offset"] : row["offset"] + row["length"]])
                refers_to = headers["WARC-Refers-To"].split(":")[2] if "WARC-Refers-To" in headers else None
                payload_digest = headers["WARC-Payload-Digest"].rpartition(":")[2]
                out.append((row["page_id"], headers["WARC-Type"], refers_to and int(refers_to), headers["WARC-Target-URI"], payload_digest, payload))
            if out:
                kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)], RECORD.replace(",", "").split()[::2])

    rows = index.repartition("bundle", "frame").sortWithinPartitions("bundle", "frame", "offset")
    return rows.mapInArrow(read, RECORD)

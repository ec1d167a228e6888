"""Web pages as WARC records in seekable Zstandard bundles.

A bundle is a run of independent Zstandard frames, each with a group of records,
followed by a seek table in a skippable frame, so that any tool can decompress
it as a whole and a reader can jump to one frame. The index maps each record's id to
its frame and to its offset in that frame's content.
"""

from __future__ import annotations

import hashlib
import struct
import uuid
from collections.abc import Iterator

import pandas as pd
import pyarrow.fs
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatline.llm.common import staged, utf8
from beatline.settings import new_run_dir

# Bytes of records in one frame, and frames' compressed bytes in one bundle.
FRAME_BYTES = 1 << 20
BUNDLE_BYTES = 256 << 20
# Compressed bytes that a task reads.
TASK_BYTES = 64 << 20
# Shorter payloads are always stored in full.
LEAST_SHARED = 1_000
# The seekable format's skippable frame and footer marks.
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
EPOCH = "1970-01-01T00:00:00Z"
INDEX = "page_id long, bundle string, frame int, frame_start long, frame_bytes long, record_start long, record_bytes long"
RECORDS = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"


def record(page_id, url, payload: bytes | None, size: int, digest: str, refers_to) -> bytes:
    """One WARC record; without ``payload`` it is a revisit of record ``refers_to``."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http + (payload or b"")
    kind = "response" if refers_to is None else "revisit"
    head = [
        "WARC/1.1",
        f"WARC-Type: {kind}",
        f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
        f"WARC-Date: {EPOCH}",
        f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if url is not None:  # a line break in a URL would end the header
        head.append("WARC-Target-URI: " + url.replace("%", "%25").replace("\r", "%0D").replace("\n", "%0A"))
    if refers_to is not None:
        head.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
        head.append(f"WARC-Refers-To: <urn:page:{refers_to}>")
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(data: bytes, start: int = 0) -> tuple[tuple, int]:
    """The record at ``start`` as a row of RECORDS, and where the next one begins."""
    cut = data.index(b"\r\n\r\n", start)
    head = dict(line.split(": ", 1) for line in data[start:cut].decode().split("\r\n")[1:])
    end = cut + 4 + int(head["Content-Length"])
    http = data.index(b"\r\n\r\n", cut + 4)
    size = int(data[cut + 4 : http].rpartition(b": ")[2])
    page = lambda name: int(text) if (text := head.get(name, "").removeprefix("<urn:page:").rstrip(">")) else None
    payload = data[http + 4 : end] if head["WARC-Type"] == "response" else None
    digest = head["WARC-Payload-Digest"].removeprefix("sha1:")
    if payload is not None and (len(payload) != size or hashlib.sha1(payload).hexdigest() != digest):
        raise ValueError(f"record {head['WARC-Record-ID']} is damaged")
    url = head.get("WARC-Target-URI")
    url = url and url.replace("%0A", "\n").replace("%0D", "\r").replace("%25", "%")
    return (page("WARC-Record-ID"), url, head["WARC-Type"], page("WARC-Refers-To"), size, digest, payload), end + 4


def seek_table(frames: list[tuple[int, int]]) -> bytes:
    """Compressed and plain size of every frame, as the seekable format's last frame."""
    entries = b"".join(struct.pack("<II", *f) for f in frames)
    return struct.pack("<II", SKIPPABLE, len(entries) + 9) + entries + struct.pack("<IBI", len(frames), 0, SEEKABLE)


def read_seek_table(file, size: int) -> list[tuple[int, int]]:
    """(start, compressed size) of every frame of a bundle of ``size`` bytes."""
    file.seek(size - 9)
    count, _, mark = struct.unpack("<IBI", file.read(9))
    if mark != SEEKABLE:
        raise ValueError("not a seekable bundle")
    file.seek(size - 9 - 8 * count)
    frames, start = [], 0
    for packed, _ in struct.iter_unpack("<II", file.read(8 * count)):
        frames.append((start, packed))
        start += packed
    return frames


def _storage(path: str):
    return pyarrow.fs.FileSystem.from_uri(path if "://" in path or path.startswith("file:") else f"file://{path}")


def _uri(path: str) -> str:
    """``file:/x``, as Hadoop writes it, in the form that other readers know."""
    return "file:///" + path[5:].lstrip("/") if path.startswith("file:") else path


def revisits(pages: DataFrame, html: str = "html") -> DataFrame:
    """``page_id``, ``digest``, ``refers_to`` of the rows whose payload another row stores."""
    payload = utf8(html)
    rows = pages.select("page_id", F.sha1(payload).alias("digest"), F.octet_length(payload).alias("payload_bytes"))
    rows = staged(rows.where(F.col("payload_bytes") >= LEAST_SHARED), "payload-digests")
    sums = rows.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n"))
    shared = staged(sums.where("n > 1 AND refers_to IS NOT NULL").drop("n"), "shared-payloads")
    return rows.join(shared, "digest").where(~F.col("page_id").eqNullSafe(F.col("refers_to"))).select(
        "page_id", "digest", "refers_to"
    ).distinct()


def write_bundles(pages: DataFrame, folder: str, html: str = "html", url: str = "url") -> DataFrame:
    """Write a record for every row of ``pages`` below ``folder``; returns the index.

    Each task writes the bundles of the rows it reads under a name of their own,
    so a task that runs twice leaves whole files, and only those named in the index count.
    """
    folder = _uri(folder)
    rows = pages.select("page_id", F.col(url).alias("url"), utf8(html).alias("payload"), F.sha1(utf8(html)).alias("digest"))
    # never broadcast: the plan, and so the disk it needs, stay the same at every size
    again = staged(revisits(pages, html), "page-revisits").hint("merge").alias("again")
    same = F.col("rows.page_id").eqNullSafe(F.col("again.page_id")) & (F.col("rows.digest") == F.col("again.digest"))
    rows = rows.alias("rows").join(again, same, "left").select(
        F.col("rows.page_id").cast("long").alias("page_id"), "url", "payload", "rows.digest", F.col("refers_to").cast("long").alias("refers_to")
    )

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, base = _storage(folder)
        store.create_dir(base, recursive=True)
        packer = zstandard.ZstdCompressor(level=3)
        file, name, written, index = None, "", [], []
        held, records, at = [], [], 0

        def close_frame() -> None:
            nonlocal file, name, written, records, held, at
            if file is None:
                name, written = f"{uuid.uuid4().hex}.warc.zst", []
                file = store.open_output_stream(f"{base}/{name}", compression=None)
            data = packer.compress(b"".join(held))
            start = sum(size for size, _ in written)
            for page_id, record_start, record_bytes in records:
                index.append((page_id, f"{folder}/{name}", len(written), start, len(data), record_start, record_bytes))
            file.write(data)
            written.append((len(data), at))
            held, records, at = [], [], 0

        def close_bundle() -> pd.DataFrame:
            nonlocal file, index
            file.write(seek_table(written))
            file.close()
            file, done = None, pd.DataFrame(index, columns=[c.split()[0] for c in INDEX.split(", ")])
            index = []
            return done.astype({"page_id": "Int64"})

        for frame in frames:
            for page_id, url, payload, digest, refers_to in frame.astype({"page_id": "Int64", "refers_to": "Int64"}).itertuples(index=False):
                page_id, refers_to = (None if pd.isna(x) else int(x) for x in (page_id, refers_to))
                data = record(page_id, url, payload if refers_to is None else None, len(payload), digest, refers_to)
                records.append((page_id, at, len(data)))
                held.append(data)
                at += len(data)
                if at >= FRAME_BYTES:
                    close_frame()
                    if sum(size for size, _ in written) >= BUNDLE_BYTES:
                        yield close_bundle()
        if held:
            close_frame()
        if file is not None:
            yield close_bundle()

    return staged(rows.mapInPandas(run, INDEX), "record-index")


def read_bundles(index: DataFrame) -> DataFrame:
    """Every record of the bundles that ``index`` names; see RECORDS for the columns.

    Frames are read one by one, found through the seek table of their bundle.
    """
    frames = index.groupBy("bundle", "frame").agg(F.count("*").alias("records"), F.max("frame_bytes").alias("size"))
    # a frame's row is tiny, its content is not: tasks are dealt by what they will read
    size = frames.agg(F.sum("size")).first()[0] or 0
    tasks = max(int(index.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-size // TASK_BYTES))
    # by a hash of both: by the columns themselves, the grouping above would count as dealt already
    frames = frames.select("bundle", "frame", "records").repartition(tasks, F.xxhash64("bundle", "frame"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for bundle, part in batch.groupby("bundle"):
                store, path = _storage(bundle)
                with store.open_input_file(path) as file:
                    table = read_seek_table(file, file.size())
                    for number, records in zip(part["frame"], part["records"]):
                        start, size = table[number]
                        file.seek(start)
                        data = zstandard.ZstdDecompressor().decompressobj().decompress(file.read(size))
                        rows, at = [], 0
                        while at < len(data):
                            row, at = parse_record(data, at)
                            rows.append(row)
                        if len(rows) != records:
                            raise ValueError(f"{bundle}: frame {number} holds {len(rows)} records, not {records}")
                        found = pd.DataFrame(rows, columns=[c.split()[0] for c in RECORDS.split(", ")])
                        yield found.astype({"page_id": "Int64", "refers_to": "Int64"})

    return frames.mapInPandas(run, RECORDS)


def read_record(index_row) -> tuple:
    """One record, by its row of the index: only its frame is read and decompressed."""
    store, path = _storage(index_row["bundle"])
    with store.open_input_file(path) as file:
        file.seek(index_row["frame_start"])
        data = zstandard.ZstdDecompressor().decompressobj().decompress(file.read(index_row["frame_bytes"]))
    return parse_record(data, index_row["record_start"])[0]


def archive(pages: DataFrame, folder: str | None = None, html: str = "html", url: str = "url") -> DataFrame:
    """Write ``pages`` to bundles, read them back and return their records.

    Of rows with equal payloads of at least 1000 bytes, the one with the largest
    ``page_id`` is stored; the others are revisits that refer to it. A null
    payload counts as empty, a null URL leaves its header out, and rows with a
    null id are stored without one. Rows that repeat the id to store are all stored.
    An empty table gives no records; other columns are ignored. ``folder``
    must be shared by all machines; the default is a new one for this run.
    """
    return read_bundles(write_bundles(pages, folder or new_run_dir(pages.sparkSession, "page-bundles"), html, url))

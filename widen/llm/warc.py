"""Write pages as WARC records into seekable Zstandard bundles, and read them back.

Equal payloads are stored once: the record with the smallest id is a response and carries the payload,
the others are revisit records that name it. Every task writes one bundle under a name of its own
and reports it in the manifest, a table that Spark commits; files of failed or repeated attempts are in
no manifest and are never read. The index maps each record to its bundle, frame and offset.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from widen.llm.staging import split_join
from widen.llm.zstd_bundle import BundleReader, BundleWriter

INDEX_SCHEMA = "bundle string, bundle_bytes long, frame int, offset long, record_id long, record_type string"
RECORD_SCHEMA = ("record_id long, record_type string, refers_to long, url string, payload_bytes long, "
                 "payload_digest string, payload binary")


def _file_system(uri: str) -> tuple[fs.FileSystem, str]:
    if "://" in uri or uri.startswith("file:"):
        return fs.FileSystem.from_uri(uri.replace("file:/", "file:///", 1) if not uri.startswith("file://") else uri)
    return fs.LocalFileSystem(), uri


def _line(value: str | None) -> str:
    """A header value on one line: percent signs and line ends are percent-encoded."""
    return (value or "").replace("%", "%25").replace("\r", "%0D").replace("\n", "%0A")


def record(record_id: int | None, kind: str, refers_to: int | None, url: str | None, size: int, digest: str,
           payload: bytes) -> bytes:
    """One WARC 1.1 record."""
    head = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:page:{'' if record_id is None else record_id}>",
            f"WARC-Payload-Digest: sha256:{digest}", f"X-Payload-Length: {size}", "Content-Type: text/html"]
    if url is not None:
        head.append(f"WARC-Target-URI: {_line(url)}")
    if refers_to is not None:
        head.append(f"WARC-Refers-To: <urn:page:{refers_to}>")
    head.append(f"Content-Length: {len(payload)}")
    return "\r\n".join(head).encode() + b"\r\n\r\n" + payload + b"\r\n\r\n"


def parse(frame: bytes, at: int = 0) -> tuple[dict, int]:
    """The record at ``at`` in a decompressed frame, and where the next one begins."""
    end = frame.index(b"\r\n\r\n", at)
    lines = frame[at:end].decode().split("\r\n")[1:]
    fields = dict(line.split(": ", 1) for line in lines)

    def number(name: str) -> int | None:
        text = fields.get(name, "").removeprefix("<urn:page:").removesuffix(">")
        return int(text) if text else None

    size = int(fields["Content-Length"])
    url = fields.get("WARC-Target-URI")
    if url is not None:
        url = url.replace("%0A", "\n").replace("%0D", "\r").replace("%25", "%")
    return {"record_id": number("WARC-Record-ID"), "record_type": fields["WARC-Type"],
            "refers_to": number("WARC-Refers-To"), "url": url, "payload_bytes": int(fields["X-Payload-Length"]),
            "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha256:"),
            "payload": frame[end + 4:end + 4 + size]}, end + 8 + size


def with_revisits(pages: DataFrame, least_bytes: int = 100, id_col: str = "page_id", url_col: str = "url",
                  html_col: str = "html") -> DataFrame:
    """Decide for every page whether its payload is stored or refers to an equal one.

    Returns ``id``, ``url``, ``payload``, ``digest`` and ``refers_to``. A NULL payload is empty. Payloads
    below ``least_bytes`` are always stored. Rows that share the smallest id of a payload are all stored; a page
    without an id refers to another if there is one with an id."""
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"),
                        F.coalesce(F.col(html_col), F.lit("")).cast("binary").alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    large = F.length("payload") >= least_bytes
    first = (rows.where(large).groupBy("digest").agg(F.min("id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
             .where("copies > 1").drop("copies"))
    refers_to = F.when(large & ~F.col("first_id").eqNullSafe(F.col("id")), F.col("first_id"))
    return split_join(rows, first, ["digest"], "left").withColumn("refers_to", refers_to).drop("first_id")


def write_archive(pages: DataFrame, folder: str, frame_bytes: int = 1 << 20, least_bytes: int = 100,
                  id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Write ``pages`` as bundles under ``folder`` and return the index of all records.

    ``folder`` must be storage that all executors reach. The index (a row per record: bundle, its size,
    frame, offset in the frame, record id and type) is kept in ``folder/index``. An empty table has
    an empty index. See :func:`with_revisits` for NULLs and repeated rows."""
    marked = with_revisits(pages, least_bytes, id_col, url_col, html_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = _file_system(folder)
        name = f"{uuid.uuid4().hex}.warc.zst"
        places: list[tuple] = []
        out = writer = None
        for batch in batches:
            for row in batch.to_pylist():
                if writer is None:
                    store.create_dir(f"{base}/bundles", recursive=True)
                    out = store.open_output_stream(f"{base}/bundles/{name}", compression=None)
                    writer = BundleWriter(out, frame_bytes)
                kind = "response" if row["refers_to"] is None else "revisit"
                payload = row["payload"]
                places.append((*writer.add(record(row["id"], kind, row["refers_to"], row["url"], len(payload), row["digest"],
                                                  payload if kind == "response" else b"")), row["id"], kind))
        if writer is None:
            return
        writer.finish()
        out.close()
        size = store.get_file_info(f"{base}/bundles/{name}").size
        for start in range(0, len(places), 10_000):
            frame, offset, ids, kinds = zip(*places[start:start + 10_000])
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(frame)), pa.array([size] * len(frame)), pa.array(frame, pa.int32()),
                 pa.array(offset, pa.int64()), pa.array(ids, pa.int64()), pa.array(kinds)],
                [c.split()[0] for c in INDEX_SCHEMA.split(", ")])

    index = marked.select("id", "url", "payload", "digest", "refers_to").mapInArrow(run, INDEX_SCHEMA)
    index.write.parquet(f"{folder}/index")
    return pages.sparkSession.read.schema(INDEX_SCHEMA).parquet(f"{folder}/index")


def read_archive(spark: SparkSession, folder: str, index: DataFrame | None = None, frames_per_task: int = 16) -> DataFrame:
    """The records that ``index`` names, or all of the archive under ``folder``.

    Tasks share out frames, not files: each opens a bundle, finds the frame through the seek table and
    decompresses that frame only. Revisit records have an empty payload and the length and digest of the full one."""
    index = spark.read.schema(INDEX_SCHEMA).parquet(f"{folder}/index") if index is None else index
    frames = index.groupBy("bundle", "bundle_bytes", "frame").agg(F.array_sort(F.collect_list("offset")).alias("offsets"))
    # The index rows are small, but each stands for a whole frame.
    tasks = -(-index.select("bundle", "frame").distinct().count() // frames_per_task) or 1
    frames = frames.repartition(tasks, "bundle", "frame")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = _file_system(folder)
        for batch in batches:
            for row in batch.to_pylist():
                with store.open_input_file(f"{base}/bundles/{row['bundle']}") as file:
                    frame = BundleReader(file, row["bundle_bytes"]).frame(row["frame"])
                yield pa.RecordBatch.from_pylist([parse(frame, at)[0] for at in row["offsets"]], _ARROW)

    return frames.mapInArrow(run, RECORD_SCHEMA)


_ARROW = pa.schema([("record_id", pa.int64()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("url", pa.string()),
                    ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())])

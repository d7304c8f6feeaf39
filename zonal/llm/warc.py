"""WARC archives: write crawled pages, make whole-stream archives seekable, read records by offset.

Crawlers often leave archives compressed as one gzip stream, which can only be
read from the start. The normaliser inflates such a stream once and writes every
record as a gzip member of its own, with a sidecar index of offsets, so that any
task can then read any record. Files are opened through Arrow's file systems, so
the folder may be on local, HDFS or object storage that all executors reach.
"""

from __future__ import annotations

import gzip
import json
import re
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonal.session import work_dir

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_CHUNK = 1 << 20
_END = b"\r\n\r\n"


def with_record_types(pages: DataFrame, key: str = "page_id", html: str = "html", least_bytes: int = 100) -> DataFrame:
    """Add ``payload``, its SHA-256 ``digest`` and ``refers_to`` to every page.

    Of pages with equal payloads of at least ``least_bytes`` bytes, the one with the
    smallest key holds the payload and the others refer to it. A null page is an empty payload.
    """
    made = pages.drop("payload", "digest", "refers_to", "_first").withColumn(
        "payload", F.coalesce(F.col(html), F.lit("")).cast("binary"))
    made = made.withColumn("digest", F.sha2("payload", 256))
    firsts = made.where(F.octet_length("payload") >= least_bytes).groupBy("digest").agg(F.min(key).alias("_first"))
    return made.join(firsts, "digest", "left").withColumn(
        "refers_to", F.when(F.col("_first") != F.col(key), F.col("_first"))).drop("_first")


def warc_record(name: str, url: str | None, payload: bytes, digest: str, refers_to: str | None, date: str) -> bytes:
    """One record: a response with its payload, or a revisit that names the record that holds it."""
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if refers_to else 'response'}", f"WARC-Record-ID: <{name}>", f"WARC-Date: {date}"]
    if url is not None:
        head.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url))
    head.append(f"WARC-Payload-Digest: sha256:{digest}")
    if refers_to:
        head += [f"WARC-Refers-To: <{refers_to}>", f"WARC-Profile: {REVISIT_PROFILE}"]
    else:
        block += payload
    head += ["Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode("utf-8") + _END + block + _END


def write_archives(
    pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", date: str = "1970-01-01T00:00:00Z",
    most_bytes: int = 1 << 30,
) -> DataFrame:
    """Write pages prepared by :func:`with_record_types` as whole-stream archives; return the lazily written files' paths.

    An archive is closed once it holds ``most_bytes`` of records. File names are new on every attempt: the returned table lists those of
    the attempts that succeeded, so it must be stored before it is used.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, base = FileSystem.from_uri(folder)
        out, paths, size = None, [], 0
        for b in batches:
            for k, u, payload, digest, first in zip(b["k"], b["u"], b["payload"], b["digest"], b["refers_to"]):
                if out is None:
                    paths.append(f"{base}/{uuid.uuid4().hex}.warc.gz")
                    raw, size = files.open_output_stream(paths[-1], compression=None), 0
                    out = gzip.GzipFile(fileobj=raw, mode="wb", mtime=0)
                size += out.write(warc_record(
                    f"urn:page:{k}", u, payload, digest, f"urn:page:{first}" if first is not None else None, date))
                if size >= most_bytes:
                    out.close()
                    raw.close()
                    out = None
        if out is not None:
            out.close()
            raw.close()
        yield pd.DataFrame({"path": paths}, dtype=object)

    return pages.select(
        F.col(key).cast("string").alias("k"), F.col(url).alias("u"), "payload", "digest",
        F.col("refers_to").cast("string").alias("refers_to")).mapInPandas(run, "path string")


def normalise_archive(source, target) -> Iterator[tuple[str, int, int]]:
    """Copy the records of an open gzip stream to ``target``, each as its own member; yield (record id, offset, length).

    Memory use does not depend on the size of records. A stream that ends inside a record raises EOFError.
    """
    at = 0
    with gzip.GzipFile(fileobj=source) as records:
        while line := records.readline():
            if not line.strip():
                continue
            head = [line]
            while (line := records.readline()).strip():
                head.append(line)
            fields = record_fields(b"".join(head))
            left = int(fields["content-length"])
            member = zlib.compressobj(wbits=31)
            size = target.write(member.compress(b"".join(head) + b"\r\n"))
            while left:
                part = records.read(min(left, _CHUNK))
                if not part:
                    raise EOFError(f"the archive ends inside record {fields.get('warc-record-id')}")
                left -= len(part)
                size += target.write(member.compress(part))
            size += target.write(member.compress(_END) + member.flush())
            yield fields["warc-record-id"].strip("<>"), at, size
            at += size


def record_fields(head: bytes) -> dict[str, str]:
    """Header fields of a record by lower-case name."""
    lines = head.decode("utf-8", "replace").split("\r\n")
    return {name.lower(): value.strip() for name, mid, value in (x.partition(":") for x in lines) if mid}


def normalise_archives(archives: DataFrame) -> DataFrame:
    """Rewrite every archive of ``path`` with one member per record; return the lazily written ``path`` and ``index_path``.

    The new files lie beside the old ones, which stay. An index holds a JSON line
    with ``path``, ``record``, ``offset`` and ``length`` for each record.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            made = []
            for uri in b["path"]:
                files, path = FileSystem.from_uri(uri)
                new = f"{uri.removesuffix('.warc.gz')}-{uuid.uuid4().hex[:8]}"
                _, base = FileSystem.from_uri(new)
                with (files.open_input_stream(path, compression=None) as source,
                      files.open_output_stream(f"{base}.warc.gz", compression=None) as target,
                      files.open_output_stream(f"{base}.index.jsonl") as index):
                    for record, offset, length in normalise_archive(source, target):
                        line = {"path": f"{new}.warc.gz", "record": record, "offset": offset, "length": length}
                        index.write(json.dumps(line).encode() + b"\n")
                made.append((f"{new}.warc.gz", f"{new}.index.jsonl"))
            yield pd.DataFrame(made, columns=["path", "index_path"], dtype=object)

    return archives.mapInPandas(run, "path string, index_path string")


def read_records(index: DataFrame) -> DataFrame:
    """Read the records that ``index`` (path, offset, length) lists, in any selection and order.

    Returns ``record``, ``type``, ``url``, ``refers_to``, ``payload`` (null for revisits), and
    ``payload_bytes`` and ``payload_digest`` as the record's header states them.
    """
    schema = ("record string, type string, url string, refers_to string, payload binary, "
              "payload_bytes long, payload_digest string")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        opened, source = None, None
        for b in batches:
            rows = []
            for uri, offset, length in zip(b["path"], b["offset"], b["length"]):
                if uri != opened:
                    if source:
                        source.close()
                    files, path = FileSystem.from_uri(uri)
                    opened, source = uri, files.open_input_file(path)
                source.seek(offset)
                head, _, rest = zlib.decompress(source.read(length), wbits=31).partition(_END)
                fields = record_fields(head)
                http, _, payload = rest[:int(fields["content-length"])].partition(_END)
                revisit = fields["warc-type"] == "revisit"
                rows.append((
                    fields["warc-record-id"].strip("<>"), fields["warc-type"], fields.get("warc-target-uri"),
                    fields["warc-refers-to"].strip("<>") if revisit else None, None if revisit else payload,
                    int(record_fields(http)["content-length"]), fields["warc-payload-digest"].removeprefix("sha256:")))
            yield pd.DataFrame(rows, columns=[x.split()[0] for x in schema.split(", ")], dtype=object)
        if source:
            source.close()

    parts = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = index.repartition(parts, "path", F.floor(F.col("offset") / (64 << 20))).sortWithinPartitions("path", "offset")
    return ordered.select("path", "offset", "length").mapInPandas(run, schema)


def archive_pages(pages: DataFrame, folder: str, key: str = "page_id", html: str = "html", url: str = "url") -> DataFrame:
    """Archive all pages in ``folder`` (a URI all executors reach) and return the offset index of the seekable archives.

    Pages with a repeated key are all archived; other columns play no part; an empty
    table gives an empty index. Null keys are archived under the name ``None``.
    """
    spark = pages.sparkSession
    run = f"{folder}/{uuid.uuid4().hex}"
    files, path = FileSystem.from_uri(run)
    files.create_dir(f"{path}/records", recursive=True)
    records = with_record_types(pages.select(key, url, html), key, html)
    write_archives(records, f"{run}/records", key, url).write.parquet(f"{run}/written")
    written = spark.read.schema("path string").parquet(f"{run}/written")
    each = written.repartition(max(1, written.count()))  # a task for every archive; a number keeps Spark from merging them
    normalise_archives(each).write.parquet(f"{run}/normalised")
    indexes = spark.read.schema("path string, index_path string").parquet(f"{run}/normalised")
    if indexes.isEmpty():
        return spark.createDataFrame([], "path string, record string, offset long, length long")
    return spark.read.schema("path string, record string, offset long, length long").json(
        f"{run}/records/*.index.jsonl").join(indexes.select("path"), "path", "left_semi")


def archived_pages(spark, data_dir: str) -> DataFrame:
    """Archive every crawled page under the work folder and report what reading the archives back gives.

    A page without an id is reported without one.
    """
    folder = work_dir(spark, "zonal", "llm", "archives")
    folder = folder if "://" in folder or folder.startswith("file:") else f"file://{folder}"
    number = lambda name: F.substring_index(name, ":", -1).try_cast("long")
    records = read_records(archive_pages(spark.read.parquet(f"{data_dir}/pages.parquet"), folder))
    return records.select(
        number("record").alias("page_id"), F.coalesce(F.octet_length("payload").cast("long"), "payload_bytes").alias("payload_bytes"),
        F.coalesce(F.sha2("payload", 256), "payload_digest").alias("payload_digest"), F.col("type").alias("record_type"),
        number("refers_to").alias("refers_to"))

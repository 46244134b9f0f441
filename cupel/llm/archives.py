"""Convert a crawl's legacy ARC files to WARC, and read WARC files.

Tasks stream files one record at a time, and payloads are never shuffled: the first pass indexes payload digests,
Spark finds duplicates across all files, and the second pass converts each ARC file to one WARC file.
The folders must be on storage that every executor can access through Arrow: a shared disk, HDFS, S3 or GCS.
"""

import gzip
import io
import posixpath
import uuid
import zlib
from collections.abc import Iterable, Iterator
from contextlib import contextmanager, suppress
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, min_by, struct
from pyspark.sql.pandas.types import from_arrow_schema

from cupel.llm.archive_formats import (
    ArcRecord,
    CorruptArchiveError,
    read_arc,
    read_warc,
    sha256_label,
    serialize_warc_record,
)
from cupel.llm.tasks import WIDE_SLICE_BYTES, Batches, map_batches, map_groups
from cupel.operators.joins import lookup_join
from cupel.sources.location import Location, escape_glob
from cupel.sources.scratch import materialize

# The standard WARC profile for revisit records with an identical payload digest.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_CORRUPTION_ERRORS = (CorruptArchiveError, EOFError, gzip.BadGzipFile, zlib.error)
_ROWS_PER_BATCH = 5_000

_CAPTURE_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "record_id": pa.string(),
        "url": pa.string(),
        "date": pa.string(),
        "http_headers": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
    }
)
_WARC_RECORD_SCHEMA = pa.schema(
    [
        *_CAPTURE_SCHEMA,
        ("type", pa.string()),
        ("refers_to", pa.string()),
        ("intact", pa.bool_()),
        ("payload", pa.binary()),
    ]
)
_REPORT_SCHEMA = pa.schema(
    {
        "source": pa.string(),
        "target": pa.string(),
        "captures": pa.int64(),
        "revisits": pa.int64(),
        "damage": pa.string(),
    }
)


def convert_arc_files(
    spark: SparkSession,
    source: str,
    target: str,
    min_revisit_bytes: int = 100,
    precedence: Column | None = None,
    compression_level: int = 4,
) -> DataFrame:
    """Convert each ``.arc`` or ``.arc.gz`` file in ``source`` to a ``.warc.gz`` file in the empty folder ``target``.

    A ``filedesc`` record becomes ``warcinfo``, an HTTP capture ``response`` and any other capture ``resource``.
    Responses with identical payloads of at least ``min_revisit_bytes`` are deduplicated: the first by ``precedence``
    is kept and the rest become ``revisit`` records that refer to it. ``precedence`` may use ``url``, ``date`` (the
    default) and ``http_headers``; nulls sort last, and record ids break ties. Record ids are derived from the file
    name, record position and content, so reruns are byte-identical and duplicate captures get distinct ids.

    Returns one row per file: ``source``, ``target``, the ``captures`` and ``revisits`` counts, and any corruption
    error in ``damage``. A corrupt file is converted up to the first error. Each file is written atomically, and a
    failed task's files are rewritten on retry.
    """
    source_root = Location(spark, source).absolute_path()
    target_folder = Location(spark, target)
    if target_folder.names("*"):
        raise FileExistsError(f"{target} is not empty")
    target_folder.make_folder()
    target_root = target_folder.file_system.makeQualified(
        target_folder.hadoop_path
    ).toString()

    def get_relative_path(path: str) -> str:
        return path.partition(source_root)[2].lstrip("/") or posixpath.basename(path)

    def index_captures(batches: Batches) -> Batches:
        return _batch_rows(
            (
                row
                for path in _iter_paths(batches)
                for row in _read_captures(path, get_relative_path(path))
            ),
            _CAPTURE_SCHEMA,
        )

    def convert_group(group: pa.Table) -> pa.Table:
        path = group["path"][0].as_py()
        originals = dict(
            zip(group["record_id"].to_pylist(), group["original"].to_pylist())
        )
        report = _convert_file(
            path, get_relative_path(path), target_root, originals, compression_level
        )
        return pa.Table.from_pylist([report], _REPORT_SCHEMA)

    files = _distribute_files(spark, source, "*.{arc,arc.gz}")
    captures = materialize(map_batches(files, index_captures, _to_ddl(_CAPTURE_SCHEMA)))
    revisits = _find_revisits(
        captures, min_revisit_bytes, col("date") if precedence is None else precedence
    )
    # Set the partition count explicitly: these small rows represent whole files, so Spark must not size tasks by them.
    work_items = files.unionByName(revisits, allowMissingColumns=True).repartition(
        max(files.count(), 1), "path"
    )
    return materialize(
        map_groups(work_items.groupBy("path"), convert_group, _to_ddl(_REPORT_SCHEMA))
    )


def read_warc_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read ``.warc`` and ``.warc.gz`` files into one row per record. A corrupt file fails the job.

    The columns are ``path``, ``record_id``, ``url``, ``date``, ``http_headers``, ``payload_bytes``,
    ``payload_digest``, ``type``, ``refers_to``, ``intact`` and ``payload``. A revisit record has no payload and
    reports its declared digest. ``intact`` is false if a declared SHA-256 digest doesn't match the computed one.
    """

    def read_partition(batches: Batches) -> Batches:
        return _batch_rows(
            (row for path in _iter_paths(batches) for row in _read_warc_rows(path)),
            _WARC_RECORD_SCHEMA,
        )

    return map_batches(
        _distribute_files(spark, folder, "*.{warc,warc.gz}"),
        read_partition,
        _to_ddl(_WARC_RECORD_SCHEMA),
    )


def _find_revisits(
    captures: DataFrame, min_bytes: int, precedence: Column
) -> DataFrame:
    eligible = captures.where(
        (col("payload_bytes") >= min_bytes) & (col("http_headers") != "")
    )
    original = min_by(
        struct("record_id", "url", "date"),
        struct(precedence.isNull(), precedence, "record_id"),
    )
    payloads = eligible.groupBy("payload_digest").agg(
        original.alias("original"), count("*").alias("copies")
    )
    duplicate_payloads = payloads.where(col("copies") > 1)
    duplicates = lookup_join(
        eligible.select("payload_digest", "path", "record_id"),
        duplicate_payloads,
        "payload_digest",
        "inner",
    )
    return duplicates.where(col("record_id") != col("original.record_id")).select(
        "path", "record_id", "original"
    )


def _read_arc_with_ids(
    path: str, relative_path: str
) -> Iterator[tuple[str, str, ArcRecord]]:
    """Yield ``(WARC record id, payload digest, record)`` for each record of an ARC file."""
    with _open_archive(path) as stream:
        for index, record in enumerate(read_arc(stream)):
            digest = sha256_label(record.block.payload)
            record_uuid = uuid.uuid5(
                uuid.NAMESPACE_URL,
                f"{relative_path} {index} {record.url} {record.date} {digest}",
            )
            yield f"<{record_uuid.urn}>", digest, record


def _read_captures(path: str, relative_path: str) -> Iterator[tuple]:
    # Safe to suppress: the second pass hits the same error and reports it.
    with suppress(*_CORRUPTION_ERRORS):
        for record_id, digest, record in _read_arc_with_ids(path, relative_path):
            headers = record.block.http_headers.decode("latin-1")
            yield path, record_id, record.url, record.date, headers, len(
                record.block.payload
            ), digest


def _convert_file(
    path: str,
    relative_path: str,
    target_root: str,
    originals: dict[str, dict],
    compression_level: int,
) -> dict:
    target = f"{target_root}/{relative_path}.warc.gz"
    report = {
        "source": path,
        "target": target,
        "captures": 0,
        "revisits": 0,
        "damage": None,
    }
    with created_file(target) as output:
        try:
            for record_id, digest, record in _read_arc_with_ids(path, relative_path):
                headers, content = _arc_to_warc(
                    record, digest, originals.get(record_id)
                )
                all_headers = {
                    "WARC-Record-ID": record_id,
                    "WARC-Date": record.date,
                    **headers,
                }
                output.write(
                    gzip.compress(
                        serialize_warc_record(all_headers, content),
                        compression_level,
                        mtime=0,
                    )
                )
                report["captures"] += headers["WARC-Type"] != "warcinfo"
                report["revisits"] += headers["WARC-Type"] == "revisit"
        except _CORRUPTION_ERRORS as error:
            report["damage"] = str(error)
    return report


def _arc_to_warc(
    record: ArcRecord, payload_digest: str, original: dict | None
) -> tuple[dict[str, str | None], bytes]:
    """Convert an ARC record to the headers and content of a WARC record."""
    block = record.block
    if record.url.startswith("filedesc:") and not block.http_headers:
        return {
            "WARC-Type": "warcinfo",
            "Content-Type": record.content_type,
        }, block.content
    headers = {
        "WARC-Type": "response" if block.http_headers else "resource",
        "WARC-Target-URI": record.url,
        "WARC-IP-Address": (
            None if record.address in ("0.0.0.0", "-") else record.address
        ),
        "WARC-Payload-Digest": payload_digest,
        "Content-Type": (
            "application/http; msgtype=response"
            if block.http_headers
            else record.content_type
        ),
    }
    if original is None:
        return headers, block.content
    revisit_headers = {
        "WARC-Type": "revisit",
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": original["record_id"],
        "WARC-Refers-To-Target-URI": original["url"],
        "WARC-Refers-To-Date": original["date"],
    }
    return headers | revisit_headers, block.http_headers


def _read_warc_rows(path: str) -> Iterator[tuple]:
    with _open_archive(path) as stream:
        for headers, block in read_warc(stream):
            record_type, declared_digest = headers.get("warc-type"), headers.get(
                "warc-payload-digest", ""
            )
            digest = (
                declared_digest
                if record_type == "revisit"
                else sha256_label(block.payload)
            )
            digest_pairs = [
                (declared_digest, digest),
                (headers.get("warc-block-digest", ""), sha256_label(block.content)),
            ]
            intact = all(
                expected == actual
                for expected, actual in digest_pairs
                if len(expected) == len(actual)
            )
            id_fields = [
                headers.get(name)
                for name in ("warc-record-id", "warc-target-uri", "warc-date")
            ]
            capture = (
                path,
                *id_fields,
                block.http_headers.decode("latin-1"),
                len(block.payload),
                digest,
            )
            yield *capture, record_type, headers.get(
                "warc-refers-to"
            ), intact, block.payload


def _distribute_files(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """Return the paths of the files matching ``pattern``, with partitions balanced by file size."""
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter=pattern, recursiveFileLookup=True
    )
    return reader.load(escape_glob(folder)).select("path")


def _iter_paths(batches: Batches) -> Iterator[str]:
    return (path for batch in batches for path in batch["path"].to_pylist())


def _to_ddl(schema: pa.Schema) -> str:
    return from_arrow_schema(schema).toDDL()


def _batch_rows(rows: Iterable[tuple], schema: pa.Schema) -> Batches:
    """Batch rows by count and size. Only the last field is measured, so any large value must come last."""
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += len(row[-1])
        if buffered_bytes >= WIDE_SLICE_BYTES or len(buffer) >= _ROWS_PER_BATCH:
            yield pa.record_batch(list(zip(*buffer)), schema)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.record_batch(list(zip(*buffer)), schema)


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(path.replace("s3a://", "s3://", 1), safe=":/@"))


@contextmanager
def _open_archive(path: str) -> Iterator[io.BufferedIOBase]:
    file_system, fs_path = _resolve_filesystem(path)
    with io.BufferedReader(
        file_system.open_input_stream(fs_path, compression=None), 1 << 20
    ) as stream:
        yield (
            gzip.GzipFile(fileobj=stream, mode="rb") if path.endswith(".gz") else stream
        )


@contextmanager
def created_file(path: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically from a task, using a hidden per-attempt temp file that is renamed on success."""
    file_system, fs_path = _resolve_filesystem(path)
    folder, name = posixpath.split(fs_path)
    file_system.create_dir(folder)
    temp_path = f"{folder}/.{name}.{uuid.uuid4().hex}"
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as output:
        yield output
    file_system.move(temp_path, fs_path)

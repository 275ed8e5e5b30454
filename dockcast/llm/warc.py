"""WARC deduplication: convert duplicate payloads to revisit records, and resolve revisits back to their payloads.

Duplicates are identified from the headers alone, shuffled by payload digest. Payloads are shuffled once, by record id,
so a payload shared by a third of the crawl does not cause partition skew. To merge archives::

    write_archives(deduplicate(read_archives(spark, "crawls/*")), "merged")
"""

import gzip
import zlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    format_string,
    length,
    lit,
    make_valid_utf8,
    md5,
    regexp_replace,
    sha1,
    struct,
    to_json,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dockcast.frames import join_large
from dockcast.llm.batches import SLICE_BYTES, slice_by_size
from dockcast.llm.columns import join_lookup
from dockcast.llm.warc_format import format_record, parse_archive
from dockcast.sources import files
from dockcast.sources.scratch import materialize

# A revisit has no payload; ``original`` references the response that stores it. Digests are unprefixed SHA-1 hex.
RECORD_SCHEMA = """
    record_id string, record_type string, page_id long, url string, date string, payload_digest string,
    original struct<record_id: string, url: string, date: string>, http_headers binary, payload binary
"""
UNKNOWN_DATE = "1970-01-01T00:00:00Z"
ARCHIVE_SUFFIX = ".warc.gz"
_HTTP_HEADERS = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def build_response_records(
    pages: DataFrame, captured_at: str = UNKNOWN_DATE
) -> DataFrame:
    """Build a response record for each row of ``page_id``, ``url`` and ``html``, with the UTF-8 HTML as its payload.

    Null HTML becomes an empty payload; null ids and URLs stay null. The record id is a hash of the row, so it is
    stable across task retries and identical rows share the same id.
    """
    payload = coalesce(col("html").cast("string"), lit("")).cast("binary")
    responses = pages.select(
        lit("response").alias("record_type"),
        col("page_id").cast("long"),
        make_valid_utf8(col("url").cast("string")).alias("url"),
        lit(captured_at).alias("date"),
        sha1(payload).alias("payload_digest"),
        lit(None).cast(_record_struct_type()["original"].dataType).alias("original"),
        format_string(_HTTP_HEADERS, length(payload))
        .cast("binary")
        .alias("http_headers"),
        payload.alias("payload"),
    )
    row_hash = md5(to_json(struct("page_id", "url", "date", "payload_digest")))
    uuid = regexp_replace(
        row_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "urn:uuid:$1-$2-3$3-8$4-$5"
    )
    return responses.select(uuid.alias("record_id"), "*")


def deduplicate(records: DataFrame, min_payload_bytes: int = 1000) -> DataFrame:
    """Deduplicate by record id, and convert duplicate payloads of at least ``min_payload_bytes`` to revisits.

    Among responses with the same payload, the one with the largest ``page_id`` is kept as the canonical response; null
    ids rank lowest, and the record id breaks ties. Smaller payloads are always kept, since a revisit's headers would
    cancel out the savings. Existing revisits are updated to reference the canonical response, or left unchanged if no
    record contains their payload.
    """
    headers = _materialize_headers(records)
    is_duplicate = (col("payload_bytes") >= min_payload_bytes) & (
        col("record_id") != col("source.record_id")
    )
    revisits = _join_payload_sources(headers).where(
        (col("record_type") == "revisit") | is_duplicate
    )
    pointers = revisits.select(
        "record_id",
        struct("source.record_id", "source.url", "source.date").alias("pointer"),
    )
    unique_records = records.select(_record_struct_type().names).dropDuplicates(
        ["record_id"]
    )
    is_unchanged = col("pointer").isNull()
    updates = {
        "record_type": when(is_unchanged, col("record_type")).otherwise("revisit"),
        "original": coalesce("pointer", "original"),
        "payload": when(is_unchanged, col("payload")),
    }
    return (
        join_large(unique_records, pointers.distinct(), "record_id", "left")
        .withColumns(updates)
        .drop("pointer")
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return every record's header with ``payload_bytes``, ``refers_to`` and ``payload_record_id``.

    Each revisit is joined by payload digest to its canonical response, chosen as in ``deduplicate``. ``payload_bytes``
    is the size of the full payload. ``refers_to`` is the canonical response's ``page_id``, and is null for responses.
    ``payload_record_id`` identifies the record that stores the payload. All three are null for an unmatched revisit.
    """
    headers = _materialize_headers(records)
    revisits = _join_payload_sources(headers, "left").where(
        col("record_type") == "revisit"
    )
    resolved_columns = {
        "payload_bytes": col("source.payload_bytes"),
        "refers_to": col("source.page_id"),
        "payload_record_id": col("source.record_id"),
    }
    responses = headers.where(col("record_type") == "response").withColumn(
        "payload_record_id", col("record_id")
    )
    return (
        revisits.withColumns(resolved_columns)
        .drop("source")
        .unionByName(responses, allowMissingColumns=True)
    )


def restore_payloads(records: DataFrame) -> DataFrame:
    """Return the rows of ``resolve_revisits`` with their full ``payload``, which is null if no record contains it."""
    responses = records.where(col("record_type") == "response").dropDuplicates(
        ["record_id"]
    )
    payloads = responses.select(col("record_id").alias("payload_record_id"), "payload")
    return join_lookup(resolve_revisits(records), payloads, "payload_record_id", "left")


def write_archives(
    records: DataFrame,
    folder: str,
    archive_bytes: int = 64 * 2**20,
    gzip_level: int = 4,
) -> None:
    """Write records to a new folder as ``.warc.gz`` files of up to roughly ``archive_bytes`` each.

    Each record is a separate gzip member with regenerated headers; URL characters that would break a header line are
    percent-encoded. The bytes are written through Spark's text sink, so any file system is supported and only the
    output of successful tasks is committed.
    """
    chunk_bytes = min(archive_bytes, SLICE_BYTES)

    def compress_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = bytearray()
        for record in _iter_records(batches):
            buffer += gzip.compress(format_record(record), gzip_level, mtime=0)
            if len(buffer) >= chunk_bytes:
                yield _to_text_sink_batch(buffer)
                buffer = bytearray()
        if buffer:
            yield _to_text_sink_batch(buffer)

    chunks = records.select(_record_struct_type().names).mapInArrow(
        compress_records, "value binary"
    )
    writer = chunks.select(col("value").cast("string")).write
    writer.option("maxRecordsPerFile", archive_bytes // chunk_bytes).text(
        folder, compression="none", lineSep="\0"
    )
    spark = records.sparkSession
    for name in files.list_names(spark, folder):
        if name.startswith("part-") and name.endswith(".txt"):
            files.rename(
                spark,
                f"{folder}/{name}",
                f"{folder}/{name.removesuffix('.txt')}{ARCHIVE_SUFFIX}",
            )


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read response and revisit records from the ``.warc`` and ``.warc.gz`` files at a path or glob pattern.

    Each task loads the raw bytes of one file at a time, so files must fit in executor memory and be under 2 GB.
    A corrupt file fails the job with an error that includes its path.
    """
    arrow_schema = to_arrow_schema(_record_struct_type())

    def parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_path, content in zip(batch["path"], batch["content"], strict=True):
                try:
                    yield from _to_record_batches(
                        parse_archive(content.as_py()), arrow_schema
                    )
                except (ValueError, OSError, EOFError, zlib.error) as error:
                    raise ValueError(
                        f"{file_path} is not a whole archive: {error}"
                    ) from error

    archives = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(path)
    )
    return archives.select("path", "content").mapInArrow(parse_files, RECORD_SCHEMA)


def _record_struct_type() -> StructType:
    return StructType.fromDDL(RECORD_SCHEMA)


def _materialize_headers(records: DataFrame) -> DataFrame:
    size = length("payload").cast("long").alias("payload_bytes")
    return materialize(
        records.select(
            "record_id", "record_type", "page_id", "url", "date", "payload_digest", size
        )
    )


def _join_payload_sources(headers: DataFrame, how: str = "inner") -> DataFrame:
    """Add a ``source`` struct with the canonical response for each header's payload digest."""
    responses_by_digest = headers.where(col("record_type") == "response").groupBy(
        "payload_digest"
    )
    source = F.max(struct("page_id", "record_id", "url", "date", "payload_bytes"))
    return join_lookup(
        headers, responses_by_digest.agg(source.alias("source")), "payload_digest", how
    )


def _iter_records(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for row_slice in slice_by_size(
            pc.binary_length(batch["payload"]).fill_null(0).to_numpy()
        ):
            yield from batch[row_slice].to_pylist()


def _to_text_sink_batch(gzip_members: bytearray) -> pa.RecordBatch:
    """Wrap gzip members in a batch, dropping the trailing zero byte that the text sink restores as its line separator.

    That byte is the most significant byte of the last record's uncompressed length. If it is nonzero, an empty gzip
    member is appended first.
    """
    terminated = (
        gzip_members
        if gzip_members.endswith(b"\0")
        else gzip_members + gzip.compress(b"", mtime=0)
    )
    return pa.record_batch({"value": pa.array([terminated[:-1]], pa.binary())})


def _to_record_batches(
    records: Iterator[dict], arrow_schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    buffer, n_bytes = [], 0
    for record in records:
        buffer.append(record)
        n_bytes += (
            len(record["record_id"])
            + len(record["http_headers"])
            + len(record["payload"] or b"")
        )
        if n_bytes >= SLICE_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
            buffer, n_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
